"""Batches of texts to token ids, with a tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from thawline.llm import arrays

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_TEXT, _WORDS_PER_CALL = 32, 1 << 14
_DIVIDER, _WORD_END = " ^ ", -1
_SPACING_PROBE = " One two\tthree,\n\nfour  5 6\r\n's\x0b(é)\x0c. "


class BatchTokenizer:
    """Gives the ids that the library gives for each whole text, without special tokens, truncation or padding.

    A tokenizer that splits at white space and drops it encodes a text as the sum of its words. With such a one, each
    distinct word goes to the library once and is then remembered, which is several times faster.
    """

    def __init__(self, definition: str):
        # A task has one core; the library's own threads would only compete with the other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._divider = self._ask([_DIVIDER])[0]
        whole, *apart = self._ask([_SPACING_PROBE, *_SPACING_PROBE.split()])
        self._goes_by_words = whole == sum(apart, []) and len(self._divider) == 1

    def _ask(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _ask_words(self, words: pa.Array) -> pa.ListArray:
        """Words are cheaper in company, with a divider after each. Where one holds a divider, they are asked alone."""
        words = words.to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(words), _WORDS_PER_TEXT):
            some = words[start : start + _WORDS_PER_TEXT]
            (answer,) = self._ask([_DIVIDER.join(some) + _DIVIDER])
            if answer.count(*self._divider) == len(some):
                ids += [_WORD_END if one in self._divider else one for one in answer]
            else:
                ids += [one for alone in self._ask(some) for one in (*alone, _WORD_END)]
        is_end = (ids := np.array(ids)) == _WORD_END
        return arrays.lists(
            ids[~is_end].astype(np.uint32),
            np.diff(np.flatnonzero(is_end), prepend=-1) - 1,
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words. When memory is full the latest half goes, as frequent words turn up early."""
        if len(self._words) > _REMEMBERED_WORDS:
            self._words, self._ids = (
                self._words[: _REMEMBERED_WORDS // 2],
                self._ids[: _REMEMBERED_WORDS // 2],
            )
        asked_as = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        known = np.flatnonzero(asked_as >= 0)
        places[asked_as[known]] = known
        new = words.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(new))
        calls = (
            new[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new), _WORDS_PER_CALL)
        )
        self._words = pa.concat_arrays([self._words, new])
        self._ids = pa.concat_arrays([self._ids, *map(self._ask_words, calls)])
        return self._ids.take(places)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the offsets of the texts with the total at the end."""
        if not self._goes_by_words:
            ids = pa.array(self._ask(texts.to_pylist()), _TOKEN_IDS_TYPE)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        coded = pc.dictionary_encode(words.flatten())
        ids = self._recall(coded.dictionary).take(coded.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()],
        )
