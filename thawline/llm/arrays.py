"""Texts as numpy arrays inside a task: their bytes, their words, and hashes of both."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Two classes of word separators: ASCII white space, and everything in ASCII but digits and lower-case letters.
SPACE = r"\x20\x09-\x0D"
PUNCTUATION = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 16

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``n_bytes`` in ``column``, to bound what is computed at once."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + np.int64(
            n_bytes // CHUNK_ROWS + 1
        )
        cuts = run_starts(lengths_to_offsets(sizes)[:-1] // n_bytes)
        for start, end in zip(cuts, [*cuts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and the offsets of the texts with the total at the end."""
    _, offsets, data = (wide := texts.cast(pa.large_binary()).fill_null(b"")).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For items laid end to end: the item that each position belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integers or flags of each item; an empty item has 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(change_mask(values))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_flagged_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts and ends of the runs of set flags, none across two items, and the first run of each item."""
    is_set = np.concatenate([[False], flags, [False]])
    is_edge = is_set[1:] != is_set[:-1]
    is_edge[offsets] = True
    starts = np.flatnonzero(is_edge & is_set[1:])
    ends = np.flatnonzero(is_edge & is_set[:-1])
    return starts, ends, np.searchsorted(starts, offsets)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of the values between each two offsets, as an Arrow array."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Stretches of bytes as an Arrow array."""
    return pack_binary(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )


def lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one little-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    grams = np.full(count, width, np.uint64)
    for shift in range(width):
        grams *= GOLDEN
        grams += hashes[shift : shift + count]
    return mix64(grams)


def sliding_reduce(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` consecutive values, by doubling."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:])
        reach = reach + step
    return values


def max_over_covering_windows(windows: np.ndarray, width: int) -> np.ndarray:
    """Given a value per window of ``width`` positions: the greatest value of the windows that cover each position."""
    return sliding_reduce(np.maximum, np.pad(windows, width - 1), width)


def make_translation_table(separators: str, lower: bool) -> bytes:
    """A byte table that turns a class of ASCII ``separators`` into spaces and, if asked, A-Z into a-z."""
    table = bytes(range(256))
    return re.sub(f"[{separators}]".encode(), b" ", table.lower() if lower else table)


class TokenizedTexts(NamedTuple):
    """The words of some texts: the folded bytes, where each word starts and ends, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, fold: bytes) -> TokenizedTexts:
    data, offsets = to_utf8_buffers(texts)
    data = np.frombuffer(data.tobytes().translate(fold), np.uint8)
    return TokenizedTexts(data, *find_flagged_runs(data != ord(" "), offsets))


def word_hashes(words: TokenizedTexts) -> np.ndarray:
    """A 64-bit hash of all bytes of each word."""
    wide = sliding_uint64(words.data)
    lengths = words.ends - words.starts

    def hash_at(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
        return mix64(
            (wide[starts] & LOW_BYTE_MASKS[np.minimum(left, 8)])
            + left.view(np.uint64) * GOLDEN
        )

    hashes = hash_at(words.starts, lengths)
    long = np.flatnonzero(lengths > 8)
    more = (lengths[long] - 1) // 8
    word = np.repeat(long, more)
    skipped = 8 * concat_ranges(1, more)
    np.add.at(
        hashes, word, hash_at(words.starts[word] + skipped, lengths[word] - skipped)
    )
    return hashes
