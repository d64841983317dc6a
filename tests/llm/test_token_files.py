import itertools
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, prose, table
from thawline.llm import token_files, tokenizing
from thawline.llm.huffman import BLOCK_TOKENS, HuffmanCode, code_lengths
from thawline.llm.queries import TOKENIZER_FILE, build_standard_token_index

TOKENIZER_EDGE_CASES = [
    "It's <|endoftext|> ΟΔΟΣ İ e\u0301 \u0301x\u2003y\x1cz\x85w",
    "  leading and trailing  ",
    "12 3,4.'ll 2^8 ^",
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("max_bits", [3, 4, 6])
def test_code_lengths_are_optimal_within_max_bits(max_bits):
    counts = np.array([1, 1, 2, 3, 5, 8, 400])
    candidates = itertools.combinations_with_replacement(
        range(max_bits, 0, -1), len(counts)
    )
    min_cost = min(
        counts @ lengths for lengths in candidates if sum(0.5**n for n in lengths) <= 1
    )
    lengths = code_lengths(counts, max_bits)
    assert (
        lengths.max() <= max_bits
        and (0.5**lengths).sum() == 1
        and counts @ lengths == min_cost
    )


def test_code_lengths_rejects_insufficient_max_bits():
    with pytest.raises(ValueError, match="cannot code 5 ids in 2 bits"):
        code_lengths(np.ones(5, np.int64), 2)


def test_codes_are_canonical():
    payload, _ = HuffmanCode(np.array([2, 1, 0, 3, 3], np.uint8)).encode(
        np.array([1, 0, 3, 4])
    )
    assert payload == bytes([0b0_10_110_11, 0b1_0000000])


@pytest.mark.parametrize("n_ids, max_bits", [(1, 1), (300, 9), (5000, 18)])
def test_blocks_decode_independently_from_checkpoints(n_ids, max_bits):
    ids = np.random.default_rng(4).zipf(1.3, 5 * BLOCK_TOKENS + 7) % n_ids
    code = HuffmanCode(code_lengths(np.bincount(ids), max_bits))
    payload, checkpoints = code.encode(ids)
    assert code.decode(payload, checkpoints, len(ids)).tolist() == ids.tolist()
    third_block = ids[2 * BLOCK_TOKENS : 3 * BLOCK_TOKENS]
    assert (
        code.decode(payload, checkpoints[2:3], BLOCK_TOKENS).tolist()
        == third_block.tolist()
    )


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 20)
    rng = random.Random(5)
    tokenizer_json = Path(tokenizer_path(TOKENIZER_FILE)).read_text(encoding="utf-8")
    tokenizer = tokenizing.BatchTokenizer(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    for text in [*TOKENIZER_EDGE_CASES, *(prose(rng, 30) for _ in range(9))]:
        assert (
            tokenizer.encode(pa.array([text]))[0].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_round_trip_matches_reference_tokenizer_in_doc_id_order(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(token_files, "FRAME_TOKENS", 900)
    rng = random.Random(6)
    reference = Tokenizer.from_file(tokenizer_path(name))
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        *(prose(rng, rng.randint(1, 300)) for _ in range(80)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += rows[10:13]
    token_files.write_token_files(
        table(spark, [*rows, (None, "no id")]), str(tmp_path), tokenizer_path(name), 1
    )

    expected, offset = [], 0
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        offset += len(ids)
    assert (
        sorted(map(tuple, token_files.read_token_files(spark, str(tmp_path)).collect()))
        == expected
    )
    frames = pa.concat_tables(
        pq.read_table(path) for path in sorted(tmp_path.glob("frames/*.parquet"))
    )
    assert sum(frames["doc_ids"].to_pylist(), []) == [row[0] for row in expected]


def test_handles_empty_corpus_and_empty_documents(spark):
    assert build_standard_token_index(table(spark, [])).collect() == []
    checksum = zlib.crc32(bytes([1, 0, 0, 0]))
    index_df = build_standard_token_index(table(spark, [(2, None), (1, "")]))
    assert sorted(index_df.collect()) == [(1, 0, 1, checksum), (2, 1, 1, checksum)]
