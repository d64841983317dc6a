"""Toxicity scoring that compares the compressed size of text windows under two Zstandard dictionaries.

Toxic text consists mostly of ordinary words, so dictionaries trained on full texts differ mainly by noise, which masks
the few discriminative words. Each dictionary is therefore trained on excerpts: one on the words that distinguish toxic
texts, the other on words from ordinary texts that share a prefix with them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from thawline.llm import arrays
from thawline.llm.stems import Posting, StemIndex

WINDOW_WORDS = 16
_TRANSLATION_TABLE = arrays.make_translation_table(arrays.PUNCTUATION, lower=True)
_DICTIONARY_BYTES = 1 << 16
_MIN_SAMPLES = 8
_WORD_SEPARATOR = b"\x01\x02"
# Zstandard stores a block uncompressed unless compression saves several bytes. This prefix guarantees that saving.
_PRIMER = b"\x03" * 32
_HASH_MULTIPLIER = np.uint16(0x9E37)


def _tokenize(texts: pa.Array) -> Iterable[arrays.TokenizedTexts]:
    chunks = arrays.iter_chunks([pa.record_batch({"text": texts})], "text")
    return (arrays.split_words(chunk["text"], _TRANSLATION_TABLE) for chunk in chunks)


def _encode_words(words: arrays.TokenizedTexts) -> np.ndarray:
    """Encode each byte as a 16-bit checksum of its word prefix (0 for separators), reversed for the compressor.

    This anchors matches to word starts, so "rat" does not match inside "grate", and puts the longest prefix first.
    """
    checksums = words.data.astype(np.uint16)
    segment_starts = np.pad(words.starts, (1, 0))
    # The second mix-and-sum pass makes the checksum sensitive to byte order.
    for _ in range(2):
        checksums = np.cumsum(
            (checksums ^ checksums >> 5) * _HASH_MULTIPLIER, dtype=np.uint16
        )
        checksums -= np.repeat(
            np.pad(checksums, (1, 0))[segment_starts],
            np.diff(segment_starts, append=len(checksums)),
        )
    return (checksums * (words.data != ord(" ")))[::-1].copy()


def _train_dictionary(postings: Iterable[Posting]) -> bytes:
    """Train a dictionary on one sample per text. Its entropy tables are not used, since they would only add noise."""
    excerpts = defaultdict(bytes)
    for posting in postings:
        encoded_word = _encode_words(
            arrays.split_words(pa.array([posting.letters]), _TRANSLATION_TABLE)
        ).tobytes()
        for text_idx in posting.texts.tolist():
            excerpts[text_idx] += _WORD_SEPARATOR + encoded_word
    samples = [excerpts[text_idx] for text_idx in sorted(excerpts)]
    padding = 8 * _WORD_SEPARATOR
    if len(samples) < _MIN_SAMPLES:
        return b"".join(samples) + padding
    segment_size = min(max(256, sum(map(len, samples)) // 50), _DICTIONARY_BYTES // 8)
    samples.append(segment_size * _WORD_SEPARATOR)
    return (
        zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=segment_size, d=8, split_point=1.0
        ).as_bytes()
        + padding
    )


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor that stores literals raw, so that compressed sizes differ only because of matches."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=7,
        hash_log=16,
        window_log=17,
    )
    dict_data = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dict_data, compression_params=params)


def index_stems(texts: pa.Array) -> StemIndex:
    word_lists = [
        arrays.lists(arrays.slice_bytes(w.data, w.starts, w.ends), np.diff(w.offsets))
        for w in _tokenize(texts)
    ]
    return StemIndex(
        pa.chunked_array(word_lists, pa.list_(pa.binary())).combine_chunks()
    )


class Dictionaries(NamedTuple):
    toxic: bytes
    ordinary: bytes

    def gains(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved per window by the toxic dictionary over the ordinary one, and per-text window offsets."""
        compressors = list(map(_make_compressor, self))
        gains = [np.empty(0, int)]
        window_counts = [np.empty(0, int)]
        for words in _tokenize(texts):
            window_counts.append(
                n_windows := -(-np.diff(words.offsets) // WINDOW_WORDS)
            )
            starts = words.starts[
                np.repeat(words.offsets[:-1], n_windows)
                + WINDOW_WORDS * arrays.concat_ranges(0, n_windows)
            ]
            windows = arrays.pack_binary(
                _encode_words(words), np.append(0, len(words.data) - starts[::-1])
            )
            windows = pc.binary_join_element_wise(
                _PRIMER, windows, b"", bytes(8)
            ).to_numpy(zero_copy_only=False)
            toxic_sizes, ordinary_sizes = (
                np.fromiter(map(len, map(compressor.compress, windows)), int)
                for compressor in compressors
            )
            gains.append((ordinary_sizes - toxic_sizes)[::-1])
        return np.concatenate(gains), arrays.lengths_to_offsets(
            np.concatenate(window_counts)
        )


def train_dictionaries(
    index: StemIndex, is_toxic: np.ndarray, is_ordinary: np.ndarray
) -> Dictionaries:
    class_postings = index.contrast(is_toxic, is_ordinary)
    return Dictionaries(
        *(
            _train_dictionary(postings).rjust(_DICTIONARY_BYTES, b"\x04")
            for postings in class_postings
        )
    )
