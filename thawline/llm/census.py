"""Corpus-wide frequency counts for the hashed features of each document.

Documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its feature counts, sends them
to the shard that sums that hash range, and receives the totals. A feature that occurs in every document therefore costs
only one entry per block, and each entry is shuffled as a few bytes in a packed array rather than as a row.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thawline.llm import arrays
from thawline.llm.frames import build_lookup, checkpoint_to_scratch

BLOCK_BYTES = 4 << 20
_TEXT_BYTES_PER_SHARD = 12 << 20


class Features(Protocol):
    keys: np.ndarray


Found = TypeVar("Found", bound=Features)


def assign_blocks(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a ``block`` column by hashing only ``doc_id``. The total text size ``n_bytes`` scales the number of blocks."""
    n_blocks = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_bytes // BLOCK_BYTES,
    )
    return df.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)))


def _unpack_uint32(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_utf8_buffers(column.combine_chunks())
    return data.view(np.uint32), offsets // 4


def _sum_feature_counts(requests: pa.Table) -> pa.Table:
    (slots, offsets), (counts, _) = _unpack_uint32(requests["slots"]), _unpack_uint32(
        requests["counts"]
    )
    _, inverse_idx = np.unique(slots, return_inverse=True)
    totals = np.minimum(
        np.bincount(inverse_idx, counts), np.iinfo(np.uint32).max
    ).astype(np.uint32)
    return requests.select(["block", "shard"]).append_column(
        "totals", arrays.pack_binary(totals[inverse_idx], offsets)
    )


def _drop_duplicate_texts(block: pa.Table) -> tuple[pa.Array, pa.Array]:
    """Return a block's ids and texts, excluding duplicates. Each duplicate is marked by an extra row with null text."""
    duplicate_ids = block["doc_id"].filter(block["text"].is_null()).combine_chunks()
    deduplicated = block.filter(pc.invert(pc.is_in(block["doc_id"], duplicate_ids)))
    return (
        deduplicated["doc_id"].combine_chunks(),
        deduplicated["text"].combine_chunks(),
    )


class CorpusCounts:
    """Feature counts over the distinct texts in ``documents``, which must have unique ``doc_id`` and non-null ``text``.

    ``copies`` lists each exact duplicate with its ``n_bytes`` and ``first_id``, the lowest id with the same text.
    """

    def __init__(self, documents: DataFrame):
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        n_bytes = F.octet_length("text").alias("n_bytes")
        digests = checkpoint_to_scratch(
            documents.select("doc_id", digest, n_bytes), "digests"
        )
        groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n")
        )
        members = build_lookup(
            groups.filter(F.col("n") > 1), ["digest"], "first-copies"
        ).join(digests, "doc_id")
        duplicates = members.filter(F.col("doc_id") != F.col("first_id"))
        self.copies = checkpoint_to_scratch(
            duplicates.select("doc_id", "first_id", "n_bytes"), "copies"
        )
        self._n_bytes = digests.agg(F.sum("n_bytes")).first()[0] or 0
        self._rows = documents.unionByName(
            self.copies.select("doc_id"), allowMissingColumns=True
        )

    def apply(
        self,
        extract_fn: Callable[[pa.Array], Found],
        result_fn: Callable[[pa.Array, Found, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``result_fn(doc_ids, extract_fn(texts), counts)`` to each block; ``counts`` holds each key's corpus total.

        Keys are 64-bit hashes counted by their leading bits, so about one in a thousand collides with another key and
        shares its total. Totals are never underestimated and are the same for every occurrence of a key.
        """
        dropped_bits = 32 - (self._n_bytes // _TEXT_BYTES_PER_SHARD).bit_length()

        def count_block_features(block: pa.Table) -> pa.Table:
            slots, counts = np.unique(
                extract_fn(_drop_duplicate_texts(block)[1]).keys >> dropped_bits,
                return_counts=True,
            )
            offsets = np.append(arrays.run_starts(slots >> 32), len(slots))
            return pa.table(
                {
                    "block": np.full(len(offsets) - 1, block["block"][0].as_py()),
                    "shard": (slots[offsets[:-1]] >> 32).view(np.int64),
                    "slots": arrays.pack_binary(slots.astype(np.uint32), offsets),
                    "counts": arrays.pack_binary(counts.astype(np.uint32), offsets),
                }
            )

        def apply_totals(block: pa.Table, responses: pa.Table) -> pa.Table:
            doc_ids, texts = _drop_duplicate_texts(block)
            features = extract_fn(texts)
            _, inverse_idx = np.unique(
                features.keys >> dropped_bits, return_inverse=True
            )
            return result_fn(
                doc_ids,
                features,
                _unpack_uint32(responses.sort_by("shard")["totals"])[0][inverse_idx],
            )

        blocks = assign_blocks(self._rows, self._n_bytes).groupBy("block")
        requests = blocks.applyInArrow(
            count_block_features, "block long, shard long, slots binary, counts binary"
        )
        responses = requests.groupBy("shard").applyInArrow(
            _sum_feature_counts, "block long, shard long, totals binary"
        )
        return blocks.cogroup(responses.groupBy("block")).applyInArrow(
            apply_totals, schema
        )
