import math
import random
import re
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_key,
    prose,
    table,
    split_on_whitespace,
)
from thawline.llm import kneser_ney
from thawline.llm.perplexity import evaluate_quality, train_language_models

SCHEMA = "doc_id long, lang string, text string"
ORDER = 5
CORRUPTED_IDS = GIBBERISH, TOO_REGULAR, FOREIGN, MENU = range(200, 204)


def extract_ngrams(text: str | None) -> list[bytes]:
    padded = b"\xfe" * (ORDER - 1) + (text or "").encode() + b"\xff"
    return [padded[i : i + ORDER] for i in range(len(padded) - ORDER + 1)]


class ReferenceModel:
    def __init__(self, texts: list[str | None]):
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for n in range(ORDER, 0, -1):
            count_of_counts = Counter(counts.values())
            lower_order_counts = Counter()
            for c in (1, 2, 3):
                y = (
                    count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                    if count_of_counts[1] + count_of_counts[2]
                    else None
                )
                estimate = (
                    c - (c + 1) * y * count_of_counts[c + 1] / count_of_counts[c]
                    if count_of_counts[c] and y is not None
                    else 0
                )
                self.discounts[n, c] = estimate if estimate > 0 else c / 2
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == b"\xfe" else 1
            counts = lower_order_counts

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        counts = self.following.get(ngram[:-1])
        lower_order_prob = self.probability(ngram[1:])
        if not counts:
            return lower_order_prob
        discounts = {
            observed: self.discounts[len(ngram), min(count, 3)]
            for observed, count in counts.items()
        }
        return (
            counts.get(ngram, 0)
            - discounts.get(ngram, 0)
            + sum(discounts.values()) * lower_order_prob
        ) / sum(counts.values())

    def log2_perplexity(self, text: str | None) -> float:
        bits = sum(
            -count * math.log2(self.probability(ngram))
            for ngram, count in Counter(extract_ngrams(text)).items()
        )
        return bits / (
            len(re.findall(rb"[0-9A-Za-z\x80-\xff]+", (text or "").encode())) + 1
        )


def make_corpus() -> list[tuple]:
    """Build a corpus in two synthetic languages, with edge-case rows and four deliberately corrupted texts."""
    rng = random.Random(12)
    other_syllables = "xü zy qo"
    rows = [(doc_id, "aa", prose(rng, 200)) for doc_id in range(60)] + [
        (doc_id, None, prose(rng, 200, other_syllables)) for doc_id in range(60, 90)
    ]
    repetitive_texts = [
        "a b c a b c d\n \n \nx <y>\nx <y>\nx <y> \n",
        "echo " * 80,
        "end of one",
        "end of one",
    ]
    rows += [
        (100 + i, "odd", text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, *repetitive_texts, prose(rng, 49), prose(rng, 50)]
        )
    ]
    gibberish = " ".join(
        "".join(rng.choices("abcdefghijklmnop#%", k=6)) for _ in range(80)
    )
    low_perplexity_text = " ".join(
        rng.choices("ka lo mi ren tu sa vel dor in po ash ule".split(), k=120)
    )
    rows.append((MENU, "aa", " | ".join(prose(rng, 60).split())))
    return [
        *rows,
        (GIBBERISH, "aa", gibberish),
        (TOO_REGULAR, "aa", low_perplexity_text),
        (FOREIGN, None, prose(rng, 100)),
    ]


def reference_scores(train_rows: list[tuple], eval_rows: list[tuple]) -> dict:
    models = {
        lang: ReferenceModel([row[2] for row in train_rows if row[1] == lang])
        for lang in {row[1] for row in eval_rows}
    }
    return {
        doc_id: models[lang].log2_perplexity(text) for doc_id, lang, text in eval_rows
    }


@pytest.fixture(scope="module")
def judged(spark):
    return index_by_key(
        evaluate_quality(
            table(
                spark, [*make_corpus(), make_corpus()[0], (None, "aa", "no id")], SCHEMA
            )
        )
    )


def test_out_of_fold_scores_match_reference_model(judged):
    even_fold, odd_fold = (
        [
            row
            for row in make_corpus()
            if xxh64_intdigest((row[2] or "").encode(), 42) % 2 == fold
        ]
        for fold in (0, 1)
    )
    expected = reference_scores(even_fold, odd_fold) | reference_scores(
        odd_fold, even_fold
    )
    assert {
        doc_id: row.log2_perplexity for doc_id, row in judged.items()
    } == pytest.approx(expected, rel=1e-4)


def test_computes_base_quality_metrics(judged):
    for doc_id, _, text in make_corpus():
        words = split_on_whitespace(text)
        lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        n_repeated = len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        )
        n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
            words
        ) < 50 or 2 * n_repeated > len(words)
        expected = (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeated,
            base_failed,
        )
        assert judged[doc_id][1:7] == expected
        assert judged[doc_id].kept is False or not base_failed


def test_rejects_documents_outside_per_language_perplexity_bounds(judged):
    assert {
        doc_id for doc_id, row in judged.items() if not row.kept and not row.base_failed
    } == set(CORRUPTED_IDS)
    assert (
        judged[TOO_REGULAR].log2_perplexity < judged[0].band_low < judged[0].band_high
    )
    assert (
        judged[GIBBERISH].log2_perplexity > judged[0].band_high > judged[60].band_high
    )


def test_model_too_large_to_broadcast_scores_unseen_texts_and_languages(
    spark, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "MAX_BROADCAST_ENTRIES", 0)
    model = train_language_models(table(spark, make_corpus()[:70], SCHEMA))
    actual = index_by_key(evaluate_quality(table(spark, make_corpus(), SCHEMA), model))
    expected = reference_scores(make_corpus()[:70], make_corpus())
    assert {
        doc_id: row.log2_perplexity for doc_id, row in actual.items()
    } == pytest.approx(expected, rel=1e-4)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(table(spark, [], SCHEMA)).collect() == []
