"""Read and write a corpus as Huffman-encoded token ids.

A token folder contains two Parquet tables, each committed atomically by Spark:

* ``code``: the code length (``bits``) of every ``token_id`` in the corpus. The Huffman code is canonical, so the
  lengths fully define it.
* ``frames``: batches of whole documents. ``payload`` holds the encoded tokens, ``checkpoints`` holds the bit offset of
  each block of ``huffman.BLOCK_TOKENS`` ids, and ``doc_ids`` and ``lengths`` map the tokens to documents. Files and
  rows are sorted by document id; ``part`` is the file's partition id and ``first_token`` is the frame's token offset
  within that file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thawline.llm import arrays
from thawline.llm.frames import checkpoint_to_scratch, total_text_bytes, with_setting
from thawline.llm.huffman import HuffmanCode, code_lengths
from thawline.llm.tokenizing import BatchTokenizer
from thawline.operators.skew import estimate_task_count

PART_BYTES = 256 << 20
FRAME_TOKENS = 1 << 18
_TOKENIZE_BATCH_BYTES = 4 << 20
_FRAME_SCHEMA = "part int, first_token long, n_tokens long, doc_ids array<long>, lengths array<long>"
_FRAME_COLUMNS = [column.split()[0] for column in _FRAME_SCHEMA.split(", ")]
# Frame rows are large, so Parquet must check its buffer size after every row. Dictionary encoding does not help.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def _to_single_list_array(values: np.ndarray) -> pa.Array:
    return arrays.lists(values.astype(np.int64), [len(values)])


def _build_unencoded_frame(
    documents: pa.RecordBatch, first_token: int, lengths: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    """Build a frame with the raw token ids, stored in the smallest dtype that fits, and their frequencies."""
    counts = np.bincount(ids)
    return pa.record_batch(
        {
            "part": documents["part"][:1],
            "first_token": [first_token],
            "n_tokens": [len(ids)],
            "doc_ids": _to_single_list_array(documents["doc_id"].to_numpy()),
            "lengths": _to_single_list_array(lengths),
            "ids": [ids.astype(np.min_scalar_type(len(counts) - 1)).tobytes()],
            "token_id": _to_single_list_array(np.flatnonzero(counts)),
            "n": _to_single_list_array(counts[counts > 0]),
        }
    )


def _tokenize_to_frames(
    documents: DataFrame, tokenizer_file: str, eos_token_id: int
) -> DataFrame:
    spark = documents.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BatchTokenizer(tokenizer_json.value)
        tokens_written = 0
        for chunk in arrays.iter_chunks(batches, "text", 2 * _TOKENIZE_BATCH_BYTES):
            ids, offsets = tokenizer.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            offsets = offsets + np.arange(len(offsets))
            frame_starts = arrays.run_starts(offsets[:-1] // FRAME_TOKENS)
            for start, end in zip(frame_starts, [*frame_starts[1:], len(chunk)]):
                doc_offsets = offsets[start : end + 1]
                yield _build_unencoded_frame(
                    chunk[start:end],
                    tokens_written + doc_offsets[0],
                    np.diff(doc_offsets),
                    ids[doc_offsets[0] : doc_offsets[-1]],
                )
            tokens_written += len(ids)
            pa.default_memory_pool().release_unused()

    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned = documents.repartitionByRange(
        estimate_task_count(spark, total_text_bytes(documents), PART_BYTES), *sort_keys
    )
    partitioned = partitioned.sortWithinPartitions(*sort_keys).withColumn(
        "part", F.spark_partition_id()
    )
    frames = partitioned.mapInArrow(
        tokenize, f"{_FRAME_SCHEMA}, ids binary, token_id array<long>, n array<long>"
    )
    with with_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_TOKENIZE_BATCH_BYTES)
    ):
        return checkpoint_to_scratch(frames, "plain-frames", _LARGE_ROW_PARQUET_OPTIONS)


def _to_dense_array(pairs: DataFrame) -> np.ndarray:
    """Collect (index, value) rows into a dense array. The input is small: one row per token id or per file."""
    indices, values = (column.to_numpy() for column in pairs.toArrow().columns)
    dense = np.zeros(indices.max(initial=0) + 1, np.int64)
    dense[indices] = values
    return dense


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    max_bits: int = 18,
) -> None:
    """Tokenize documents (``doc_id``, ``text``), append ``eos_token_id`` to each, and write a new token folder.

    The Huffman code is optimal for the corpus-wide token counts, with code lengths limited to ``max_bits``. A null or
    empty text produces only the EOS token. Duplicate rows are kept because a data mix repeats documents on purpose;
    different texts with the same id are ordered by hash. Rows with a null id are dropped, and empty input produces a
    folder with no frames.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    raw_frames = _tokenize_to_frames(
        documents.select(F.col("doc_id").cast("long"), text).dropna(),
        tokenizer_file,
        eos_token_id,
    )
    token_counts = (
        raw_frames.select(F.inline(F.arrays_zip("token_id", "n")))
        .groupBy("token_id")
        .agg(F.sum("n"))
    )
    bit_lengths = code_lengths(_to_dense_array(token_counts), max_bits)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(bit_lengths)
        for frame in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            id_buffer = frame["ids"][0].as_buffer()
            payload, checkpoints = codec.encode(
                np.frombuffer(
                    id_buffer, f"u{len(id_buffer) // frame['n_tokens'][0].as_py()}"
                )
            )
            metadata = frame.select(_FRAME_COLUMNS).append_column(
                "checkpoints", _to_single_list_array(checkpoints)
            )
            yield metadata.append_column("payload", pa.array([payload]))

    encoded_frames = raw_frames.drop("token_id", "n").mapInArrow(
        encode, f"{_FRAME_SCHEMA}, checkpoints array<long>, payload binary"
    )
    sorted_frames = encoded_frames.repartitionById(
        len(raw_frames.inputFiles()) + 1, "part"
    ).sortWithinPartitions("part", "first_token")
    sorted_frames.write.options(
        compression="none", **_LARGE_ROW_PARQUET_OPTIONS
    ).parquet(f"{folder}/frames")
    code_table = pa.table(
        {
            "token_id": np.flatnonzero(bit_lengths),
            "bits": bit_lengths[bit_lengths > 0].astype(np.int32),
        }
    )
    documents.sparkSession.createDataFrame(code_table).coalesce(1).write.parquet(
        f"{folder}/code"
    )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read and decode a token folder into one row per document.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens``, ``ids_crc32`` (the checksum
    of its ids as little-endian 32-bit integers) and, if ``with_ids`` is true, ``ids``.
    """
    bit_lengths = _to_dense_array(
        spark.read.parquet(f"{folder}/code").select("token_id", "bits")
    ).astype(np.uint8)
    frames = spark.read.parquet(f"{folder}/frames")
    partition_offsets = arrays.lengths_to_offsets(
        _to_dense_array(frames.groupBy("part").agg(F.sum("n_tokens")))
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(bit_lengths)
        for frame in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            ids = codec.decode(
                frame["payload"], np.array(frame["checkpoints"]), frame["n_tokens"]
            ).astype("<i4")
            offsets = arrays.lengths_to_offsets(frame["lengths"])
            index_columns = {
                "doc_id": frame["doc_ids"],
                "start": partition_offsets[frame["part"]]
                + frame["first_token"]
                + offsets[:-1],
                "n_tokens": frame["lengths"],
                "ids_crc32": [
                    zlib.crc32(doc_tokens)
                    for doc_tokens in np.split(ids, offsets[1:-1])
                ],
            }
            yield pa.record_batch(
                index_columns | {"ids": arrays.lists(ids, frame["lengths"])}
                if with_ids
                else index_columns
            )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return frames.mapInArrow(
        decode, f"{schema}, ids array<int>" if with_ids else schema
    )
