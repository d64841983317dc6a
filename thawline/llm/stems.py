"""Stem-based selection of words that discriminate between two classes of text, using a bounded sample."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thawline.llm import arrays

MAX_STEMS = 500
_STEM_BYTES = range(4, 9)
# Minimum ratio of a stem's frequency in the target class to its frequency in the background class.
_MIN_RATIO = 4.0
# Log-likelihood ratio thresholds. Between the two, a stem is selected only if better stems cover at most half its texts.
_LEAST_EVIDENCE, _SURE_EVIDENCE = 6.0, 16.0
_JACCARD_THRESHOLD = 0.9


class Posting(NamedTuple):
    """A term (a stem, or a word with a trailing space) and the indices of the texts that contain it."""

    letters: bytes
    texts: np.ndarray


class _Postings:
    def __init__(self, terms: pa.Array, term_ids: np.ndarray, text_ids: np.ndarray):
        pairs = np.sort(term_ids.astype(np.int64) << 32 | text_ids)
        pairs = pairs[arrays.change_mask(pairs)]
        self.letters = terms
        self.texts = pairs.astype(np.int32)
        self.offsets = arrays.lengths_to_offsets(
            np.bincount(pairs >> 32, minlength=len(terms))
        )

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(text_mask[self.texts], self.offsets)

    def get(self, term_id: int, text_mask: np.ndarray) -> Posting:
        text_ids = self.texts[self.offsets[term_id] : self.offsets[term_id + 1]]
        return Posting(self.letters[term_id].as_py(), text_ids[text_mask[text_ids]])


def _jaccard_similarity(left: np.ndarray, right: np.ndarray) -> float:
    n_shared = np.isin(left, right).sum()
    return n_shared / (len(left) + len(right) - n_shared)


class StemIndex:
    """Inverted index from words and stems to texts, built from a list of words per text."""

    def __init__(self, words: pa.ListArray):
        encoded = pc.dictionary_encode(words.flatten())
        terminated_words = pc.binary_join_element_wise(encoded.dictionary, b" ", b"")
        self._words = _Postings(
            terminated_words,
            encoded.indices.to_numpy(),
            words.value_parent_indices().to_numpy(),
        )
        word_ids = arrays.offsets_to_segment_ids(self._words.offsets)
        self._stems = []
        for length in _STEM_BYTES:
            stems = pc.dictionary_encode(pc.binary_slice(terminated_words, 0, length))
            self._stems.append(
                _Postings(
                    stems.dictionary,
                    stems.indices.to_numpy()[word_ids],
                    self._words.texts,
                )
            )

    def _candidates(
        self, is_target: np.ndarray, is_background: np.ndarray
    ) -> Iterator[tuple[float, Posting]]:
        for stems in self._stems:
            target_counts = stems.counts(is_target)
            background_counts = stems.counts(is_background)
            prior = (target_counts.sum() + 1) / (
                target_counts.sum() + background_counts.sum() + 2
            )
            candidate_ids = np.flatnonzero(
                target_counts / prior
                > _MIN_RATIO * (background_counts + 0.5) / (1 - prior)
            )
            observed = np.stack(
                [target_counts[candidate_ids], background_counts[candidate_ids]]
            )
            llr = (
                observed
                * np.log(
                    np.maximum(observed, 1)
                    / np.outer([prior, 1 - prior], observed.sum(0))
                )
            ).sum(0)
            for i in np.flatnonzero(llr >= _LEAST_EVIDENCE):
                yield llr[i], stems.get(candidate_ids[i], is_target)

    def telling_stems(
        self, is_target: np.ndarray, is_background: np.ndarray
    ) -> tuple[bytes, ...]:
        """Select the top-scoring stems that are much more frequent in target texts than in background texts.

        If several stems cover nearly the same texts, as the words of a heavily duplicated text do, keep only the first.
        """
        selected = []
        is_covered = np.zeros(len(is_target), bool)
        for llr, stem in sorted(
            self._candidates(is_target, is_background),
            key=lambda pair: (-pair[0], pair[1].letters),
        ):
            is_informative = (
                llr >= _SURE_EVIDENCE or is_covered[stem.texts].mean() <= 0.5
            )
            is_new = not stem.letters.startswith(
                tuple(previous.letters for previous in selected)
            )
            if (
                is_informative
                and is_new
                and all(
                    _jaccard_similarity(stem.texts, previous.texts) < _JACCARD_THRESHOLD
                    for previous in selected
                )
            ):
                selected.append(stem)
                is_covered[stem.texts] = True
            if len(selected) == MAX_STEMS:
                break
        return tuple(stem.letters for stem in selected)

    def contrast(
        self, is_target: np.ndarray, is_background: np.ndarray
    ) -> tuple[list[Posting], list[Posting]]:
        """Return postings for target words with a discriminative stem, and for background words sharing a prefix."""
        stems = self.telling_stems(is_target, is_background)
        prefix_length = _STEM_BYTES[0]
        prefixes = pa.array([stem[:prefix_length] for stem in stems], pa.binary())
        shares_prefix = pc.is_in(
            pc.binary_slice(self._words.letters, 0, prefix_length), prefixes
        )
        discriminative_words, background_words = [], []
        for word_id in np.flatnonzero(shares_prefix):
            target = self._words.get(word_id, is_target)
            background = self._words.get(word_id, is_background)
            is_overrepresented = (
                len(target.texts) * is_background.sum()
                > _MIN_RATIO * len(background.texts) * is_target.sum()
            )
            if is_overrepresented and target.letters.startswith(stems):
                discriminative_words.append(target)
            else:
                background_words.append(background)
        return discriminative_words, background_words
