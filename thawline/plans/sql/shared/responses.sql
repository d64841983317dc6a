responses AS (
    SELECT * EXCLUDE (body), json_extract(if(json_valid(body), body, NULL), '$.value.timeSeries') AS time_series
    FROM (SELECT DISTINCT * FROM service_responses) LEFT JOIN series_kinds USING (param_cd, service)
),
listed_series AS (
    SELECT response_id, service, unnest(items) AS item, generate_subscripts(items, 1)::INT AS series_no
    FROM (
        SELECT response_id, service, json_transform(time_series, '[{"values": [{"method": [{"methodID": "BIGINT"}],
            "value": [{"value": "VARCHAR", "qualifiers": ["VARCHAR"], "dateTime": "VARCHAR"}]}]}]') AS items
        FROM responses WHERE http_status = 200
    )
),
blocks AS (
    SELECT response_id, service, series_no,
        unnest(item['values']) AS block, generate_subscripts(item['values'], 1)::INT AS block_no
    FROM listed_series
),
all_records AS (
    SELECT response_id, series_no, block_no, record_no, method_id, entry.value AS text, entry.qualifiers,
        CASE WHEN regexp_full_match(entry.dateTime,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
            THEN make_timestamp(epoch_us(TRY_CAST(
                entry.dateTime || if(regexp_matches(entry.dateTime[20:], '[Z+-]'), '', 'Z') AS TIMESTAMPTZ))) END
                    AS utc,
        if(service = 'dv', utc::DATE + INTERVAL 12 HOUR, utc) AS ts
    FROM (
        SELECT * EXCLUDE (block), block.method[1].methodID AS method_id,
            unnest(block.value) AS entry, generate_subscripts(block.value, 1)::INT AS record_no
        FROM blocks
    )
),
records AS (
    SELECT response_id, site_no, series_type, param_cd, service, fetched_at, ts,
        row_number() OVER (PARTITION BY response_id ORDER BY series_no, all_records.record_no)::INT AS record_no,
        if(param_cd = '00060' AND text = '-999999', 'Ice', text) AS raw_value,
        CASE WHEN regexp_full_match(raw_value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(trim(raw_value) AS DOUBLE)) THEN TRY_CAST(trim(raw_value) AS DOUBLE) END AS value
    FROM all_records JOIN responses USING (response_id)
    WHERE block_no = 1 AND series_type IS NOT NULL
    QUALIFY bool_and(ts IS NOT NULL) OVER (PARTITION BY response_id)
),
downloaded AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (
        PARTITION BY site_no, series_type, ts ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
)
