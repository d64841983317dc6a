import itertools
import random

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    index_by_key,
    ascii_lower,
    prose,
    sample_data_dir,
    table,
    split_on_whitespace,
)
from thawline.llm import jaccard
from thawline.llm.queries import near_duplicate_groups
from thawline.llm.specifications import NEAR_DUPLICATE_GROUPS_SQL


def brute_force_groups(rows: list[tuple], width: int, percent: int) -> dict:
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_on_whitespace(ascii_lower(text))
        shingle_sets[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if left_shingles and 100 * len(left_shingles & right_shingles) >= percent * len(
            left_shingles | right_shingles
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    }


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["this", "that", f"new{rng.random()}"])
    return " ".join(words)


def test_groups_match_brute_force(spark):
    rng = random.Random(9)
    base_text = prose(rng, 120)
    long_doc_words = prose(rng, 400).split()
    numbered_words = [f"w{i}" for i in range(104)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  words",
        "two\nWORDS",
        "two words more",
        "É",
        "é",
        base_text,
        base_text,
    ]
    texts += [
        " ".join(numbered_words),
        " ".join(numbered_words[:84]),
        " ".join(numbered_words[21:]),
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(80)]
    texts += [
        " ".join(long_doc_words[start : start + rng.randint(80, 100)])
        for start in rng.sample(range(300), 40)
    ]
    rows = list(zip(rng.sample(range(-900, 900), len(texts)), texts))
    groups_df = jaccard.find_similar_groups(
        table(spark, [*rows, rows[20], (None, base_text)])
    )
    assert index_by_key(groups_df) == brute_force_groups(rows, 5, 80)


def test_finds_similar_pairs_missed_by_pivot_passes(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_PIVOT_PASSES", 2)
    rng = random.Random(10)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(6, 11))))
        for doc_id in range(200)
    ]
    assert index_by_key(
        jaccard.find_similar_groups(table(spark, rows), 1, 70)
    ) == brute_force_groups(rows, 1, 70)


def test_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_links = jaccard._SimilarityJoin._links

    def links_spy(self, candidates):
        candidate_counts.append(
            candidates.select("doc_id", "other_doc_id").distinct().count()
        )
        return original_links(self, candidates)

    monkeypatch.setattr(jaccard._SimilarityJoin, "_links", links_spy)
    rng = random.Random(11)
    base_text = prose(rng, 150)
    groups_df = jaccard.find_similar_groups(
        table(
            spark,
            [(doc_id, apply_random_edits(rng, base_text, 1)) for doc_id in range(1500)],
        )
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert sum(candidate_counts) < 10 * 1500


def test_returns_each_similar_pair_in_a_group_once(spark):
    rng = random.Random(12)
    base_text = prose(rng, 150)
    texts = list(
        dict.fromkeys(
            apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(80)
        )
    )
    shingle_sets = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    all_pairs = itertools.combinations(enumerate(shingle_sets), 2)
    expected = [
        (i, j)
        for (i, left), (j, right) in all_pairs
        if 100 * len(left & right) >= 80 * len(left | right)
    ]
    pairs_df = jaccard.find_similar_pairs(
        table(spark, list(enumerate([*texts, texts[0], *EDGE_CASE_TEXTS])))
    )
    assert sorted(map(tuple, pairs_df.collect())) == expected and len(
        expected
    ) > 5 * len(texts)


def test_empty_input_returns_no_rows(spark):
    assert jaccard.find_similar_groups(table(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    assert_equals_sql(
        near_duplicate_groups(spark, sample_data_dir()),
        NEAR_DUPLICATE_GROUPS_SQL,
        sample_data_dir(),
    )
