import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    sample_data_dir,
    table,
    split_on_whitespace,
)
from thawline.llm.__main__ import main
from thawline.llm.frames import checkpoint_to_scratch

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = set(range(40))
ODD = set(range(50, 50 + len(EDGE_CASE_TEXTS)))
TOXIC, COPY, NEAR_COPY, LEAKED, LIKE_THE_TOXIC = range(100, 105)


def make_filter_test_rows() -> list[tuple]:
    """Build synthetic documents with a case for each filter. The insults exist only to trigger the toxicity filter."""
    rng = random.Random(18)
    texts = {doc_id: prose(rng, 200) for doc_id in CLEAN} | dict(
        zip(sorted(ODD), EDGE_CASE_TEXTS)
    )
    benchmark_text = pq.read_table(f"{sample_data_dir()}/benchmark.parquet")["text"][
        0
    ].as_py()
    benign_text = prose(rng, 60)
    texts |= {
        TOXIC: f"idiot {benign_text} worthless scum",
        LIKE_THE_TOXIC: benign_text,
        LEAKED: f"{prose(rng, 50)} {benchmark_text}",
    }
    texts |= {COPY: texts[0], NEAR_COPY: f"{texts[1]} and more"}
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    return [*rows, rows[2], (None, "no id", None, None, None)]


@pytest.fixture(scope="module")
def results(spark) -> list:
    stage_dfs = [table(spark, make_filter_test_rows(), SCHEMA)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            checkpoint_to_scratch(stage(spark, stage_dfs[-1], sample_data_dir()), name)
        )
    return stage_dfs


def test_each_filter_drops_expected_documents_from_previous_stage_output(results):
    remaining_ids = CLEAN | ODD | {TOXIC, COPY, NEAR_COPY, LEAKED, LIKE_THE_TOXIC}
    for stage_df, dropped_ids in zip(
        results[1:], [{TOXIC}, {COPY, NEAR_COPY}, {LEAKED}]
    ):
        remaining_ids -= dropped_ids
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(remaining_ids)


def test_all_stages_except_last_preserve_schema(results):
    assert all(stage_df.dtypes == results[0].dtypes for stage_df in results[:-1])


def test_mixing_meets_word_budget_and_all_mixed_rows_are_written(results):
    filtered_rows, mixed_rows, index_rows = (
        stage_df.collect() for stage_df in results[-3:]
    )
    n_filtered_words, n_mixed_words = (
        sum(len(split_on_whitespace(row.text)) for row in rows)
        for rows in (filtered_rows, mixed_rows)
    )
    assert n_mixed_words == pytest.approx(1.5 * n_filtered_words, abs=2)
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    assert Counter(row.doc_id for row in index_rows) == Counter(
        row.doc_id for row in mixed_rows
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    schemas = {
        "documents": SCHEMA,
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        table(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []


def test_cli_runs_query(spark, tmp_path):
    main(
        [
            "benchmark_contamination",
            "--data",
            sample_data_dir("sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    assert (
        pq.read_table(tmp_path / "v000001/benchmark_contamination")["contaminated"]
        .to_pylist()
        .count(True)
        > 0
    )
