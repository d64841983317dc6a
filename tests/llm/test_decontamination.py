import random
import re

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    index_by_key,
    ascii_lower,
    prose,
    sample_data_dir,
    table,
)
from thawline.llm.decontamination import compute_contamination
from thawline.llm.queries import benchmark_contamination
from thawline.llm.specifications import BENCHMARK_CONTAMINATION_SQL

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    doc_tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(len(item_tokens), 13)
        ngrams = {
            tuple(item_tokens[i : i + ngram_size])
            for i in range(len(item_tokens) - ngram_size + 1)
            if ngram_size
        }
        for start in (
            i
            for i in range(len(doc_tokens))
            if tuple(doc_tokens[i : i + ngram_size]) in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    return (
        len(doc_tokens),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_tokens),
    )


def test_detects_all_matching_ngrams_for_items_of_any_length(spark, as_if_huge):
    rng = random.Random(2)
    items = [(n, prose(rng, n, "qu ze xi wy")) for n in range(1, 31)]
    items += [
        (31, "echo " * 20),
        (32, None),
        (33, "?!"),
        (None, prose(rng, 14)),
        items[20],
        (25, prose(rng, 15)),
    ]
    texts = [*EDGE_CASE_TEXTS, "echo " * 12, "echo " * 400]
    for _, item_text in items * 4:
        item_tokens = tokenize(item_text)
        passage = item_tokens[
            rng.choice([0, 0, 1, 3]) : len(item_tokens) - rng.choice([0, 0, 1, 3])
        ]
        padding = [prose(rng, rng.choice([0, 5, 200])) for _ in range(2)]
        texts.append(
            f"{padding[0]} {rng.choice([' ', ', ', '_']).join(passage).upper()} {padding[1]}"
        )
    tokens_to_split = tokenize(items[15][1])
    texts += [" ".join(tokens_to_split[:8]), " ".join(tokens_to_split[8:])]
    texts += [f"{items[12][1]} {prose(rng, n_words - 13)}" for n_words in (260, 261)]
    rows = list(enumerate(texts))

    actual = index_by_key(
        compute_contamination(
            table(spark, [*rows, rows[9], (None, "no id")]),
            table(spark, items, ITEMS_SCHEMA),
        )
    )
    assert {
        doc_id: (row.n_words, row.hit_words, row.item_ids, row.contaminated)
        for doc_id, row in actual.items()
    } == {doc_id: brute_force_contamination(text, items) for doc_id, text in rows}
    assert [actual[doc_id].contaminated for doc_id, _ in rows[-2:]] == [True, False]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        compute_contamination(
            table(spark, []), table(spark, [(1, "an item")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    (row,) = compute_contamination(
        table(spark, [(1, "two words")]), table(spark, [], ITEMS_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)


def test_query_matches_reference_sql(spark):
    data_dir = sample_data_dir()
    assert_equals_sql(
        benchmark_contamination(spark, data_dir), BENCHMARK_CONTAMINATION_SQL, data_dir
    )
