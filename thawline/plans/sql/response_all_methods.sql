WITH $responses
SELECT response_id, series_no, block_no, record_no, site_no, param_cd, method_id, ts, text AS raw_value,
    coalesce(qualifiers, []) AS qualifiers, coalesce(list_contains(qualifiers, 'P'), false) AS provisional
FROM all_records JOIN responses USING (response_id)
