import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_key,
    prose,
    table,
    split_on_whitespace,
)
from thawline.llm.mixing import mix_sources, build_mixed_corpus
from thawline.llm.queries import build_standard_mix

SCHEMA = "doc_id long, source string, text string"


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["B", "a", "～", "🌊", "", None]
    rows = [
        (doc_id, rng.choice(sources), prose(rng, rng.randint(1, 60)))
        for doc_id in range(300)
    ]
    return (
        rows
        + [(300 + i, "hot", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
        + [(400, "hollow", None)]
    )


def redistributed_targets(rows: list[tuple]) -> dict:
    word_counts = Counter()
    for _, source, text in rows:
        word_counts[source] += len(split_on_whitespace(text))
    weights = {
        s: (5, 2, 1)[i % 3]
        for i, s in enumerate(sorted(word_counts, key=lambda s: (s is None, s)))
    }
    capped = {}
    while True:
        uncapped = [source for source in word_counts if source not in capped]
        words_per_weight = (1.5 * word_counts.total() - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 2 * word_counts[source]
            for source in uncapped
            if words_per_weight * weights[source] > 2 * word_counts[source]
        }
        if not newly_capped:
            return capped | {
                source: words_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(spark):
    rows = make_corpus()
    return build_standard_mix(
        table(spark, [*rows, *rows[:5], (None, "a", "no id")], SCHEMA)
    )


def test_each_source_meets_target_with_at_most_one_truncated_document(mix):
    rows = index_by_key(mix)
    targets = redistributed_targets(make_corpus())
    assert {doc_id: row.size for doc_id, row in rows.items()} == {
        doc_id: len(split_on_whitespace(text)) for doc_id, _, text in make_corpus()
    }
    for source, target in targets.items():
        source_rows = [row for row in rows.values() if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(row.taken <= 2 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def test_mix_is_independent_of_row_order_partitioning_and_join_strategy(
    spark, mix, as_if_huge
):
    assert index_by_key(
        build_standard_mix(table(spark, make_corpus()[::-1], SCHEMA).repartition(7))
    ) == index_by_key(mix)


def test_mixed_corpus_contains_sampled_words(spark, mix):
    docs_df = table(spark, make_corpus(), SCHEMA)
    texts = {doc_id: text for doc_id, _, text in make_corpus()}
    mixed_df = build_mixed_corpus(docs_df, mix)
    word_counts = Counter()
    for row in mixed_df.collect():
        assert texts[row.doc_id].startswith(row.text)
        word_counts[row.doc_id] += len(split_on_whitespace(row.text))
    assert mixed_df.columns == docs_df.columns
    assert word_counts == {
        doc_id: row.taken for doc_id, row in index_by_key(mix).items() if row.taken
    }


def test_skips_unweighted_sources_and_caps_others_at_max_epochs(spark):
    sizes_df = table(
        spark,
        [(1, "a", 10), (2, "b", 90), (3, "a", None)],
        "doc_id long, source string, size long",
    )
    weights_df = table(
        spark,
        [("a", 1.0), ("absent", 9.0), ("b", None)],
        "source string, weight double",
    )
    assert {
        doc_id: row.taken
        for doc_id, row in index_by_key(
            mix_sources(sizes_df, weights_df, max_epochs=3)
        ).items()
    } == {1: 30, 2: 0, 3: 0}


def test_empty_input_returns_no_rows(spark):
    assert build_standard_mix(table(spark, [], SCHEMA)).collect() == []
