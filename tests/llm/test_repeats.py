import itertools
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, index_by_key, prose, table
from thawline.llm import arrays, census, repeats
from thawline.llm.run_index import RunIndex


def brute_force_repeats(rows: list[tuple], length: int) -> dict:
    seen, results = set(), {}
    for doc_id, data in sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ):
        removal_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for removed, run in itertools.groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if removed
        ]
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        results[doc_id] = (
            len(data),
            [(run[0], run[-1] + 1) for run in runs],
            kept_bytes,
        )
    return results


def make_corpus() -> list[tuple]:
    rng = random.Random(7)
    passage = prose(rng, 120)
    boilerplate = prose(rng, 30)[:90]
    texts = [
        *EDGE_CASE_TEXTS,
        "short copy",
        "short copy",
        passage,
        passage,
        "é雪 " * 90,
        "ab" * 50,
        "ab" * 51,
        "cde" * 35,
    ]
    texts += [
        f"<{n}{passage[200:200 + size]}{n}>" for n, size in enumerate((99, 100, 101))
    ]
    texts += [
        passage[:60],
        passage[60:120],
        f"{(repeated_text := prose(rng, 40))} and again {repeated_text}",
    ]
    texts += [
        f"{prose(rng, 9, 'a b')} {boilerplate} {prose(rng, 9, 'a b')}"
        for _ in range(60)
    ]
    texts += [
        f"{prose(rng, 30)} {passage[rng.randrange(300) :][: rng.randrange(400)]} ü"
        for _ in range(60)
    ]
    texts += [
        (unit := prose(rng, 20)[:period]) * (100 // period + 1) + unit[: 100 % period]
        for period in range(3, 80)
    ]
    return list(zip(rng.sample(range(-300, 300), len(texts)), texts))


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 97, 255]), max_size=25).map(bytes),
        min_size=1,
        max_size=6,
    )
)
def test_matching_statistics_return_longest_match_with_smaller_suffix(texts):
    match_positions, lengths = RunIndex(
        *arrays.to_utf8_buffers(pa.array(texts))
    ).matching_statistics()
    suffixes = [
        (text[start:], n)
        for n, text in enumerate(texts)
        for start in range(len(text) + 1)
    ]
    assert lengths.tolist() == [
        max(
            (
                len(os.path.commonprefix([suffix[0], other[0]]))
                for other in suffixes
                if other < suffix
            ),
            default=0,
        )
        for suffix in suffixes
    ]
    for suffix, match_pos, length in zip(suffixes, match_positions, lengths):
        assert not length or (
            suffixes[match_pos] < suffix
            and suffixes[match_pos][0].startswith(suffix[0][:length])
        )


def test_duplicate_texts_add_no_runs_to_index():
    text = prose(random.Random(8), 50)
    single_index, duplicated_index = (
        RunIndex(*arrays.to_utf8_buffers(pa.array([text] * copies)))
        for copies in (1, 40)
    )
    assert len(duplicated_index.run_starts) == len(single_index.run_starts)


@pytest.mark.parametrize(
    "length, anchor_limit",
    [(100, repeats.MOST_SEGMENTS_PER_ANCHOR), (100, 5), (20, 30)],
)
def test_repeated_passage_removal_matches_brute_force(
    spark, monkeypatch, length, anchor_limit
):
    monkeypatch.setattr(repeats, "MOST_SEGMENTS_PER_ANCHOR", anchor_limit)
    monkeypatch.setattr(repeats, "SHARD_SEGMENTS", 64)
    monkeypatch.setattr(census, "_TEXT_BYTES_PER_SHARD", 20_000)
    rows = make_corpus()
    actual = index_by_key(
        repeats.remove_repeated_passages(
            table(spark, [*rows, *rows[8:10], (None, "no id")]), length
        )
    )
    assert {
        doc_id: (row.n_bytes, row.spans, row.kept) for doc_id, row in actual.items()
    } == brute_force_repeats(rows, length)


def test_handles_empty_corpus_and_empty_documents(spark):
    assert repeats.remove_repeated_passages(table(spark, [])).collect() == []
    result_df = repeats.remove_repeated_passages(table(spark, [(1, None), (2, "")]))
    assert sorted(result_df.collect()) == [(1, 0, [], b""), (2, 0, [], b"")]
