import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_key,
    prose,
    sample_data_dir,
    table,
)
from thawline.llm.queries import read_corpus_table, toxicity_scores
from thawline.llm.toxicity import train_toxicity_model

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic words that stand in for real insults.
INSULTS = ["grobnik", "zwuff", "kalomix"]


def insulting(rng: random.Random, n_words: int) -> str:
    words = prose(rng, n_words).split() + rng.choices(INSULTS, k=2 + n_words // 50)
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(13)
    rows = [
        (n, (insulting if n % 5 == 0 else prose)(rng, rng.randint(20, 300)))
        for n in range(400)
    ]
    rows += [(400 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        rows[0],
        (None, "no id"),
    ]
    labels = [(n, int(n < 400 and n % 5 == 0)) for n in range(410)] + [
        (0, 1),
        (1, None),
        (None, 1),
    ]
    return train_toxicity_model(
        table(spark, rows), table(spark, labels, LABELS_SCHEMA), sample_documents=200
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(14)
    toxic = [insulting(rng, rng.randint(5, 2000)) for _ in range(40)] + [
        "GROBNIK, Zwuff!"
    ]
    clean = [prose(rng, rng.randint(5, 2000)) for _ in range(40)] + [
        *EDGE_CASE_TEXTS,
        "agrobnik bezwuff kalomi",
    ]
    scored_df = table(spark, list(enumerate(toxic + clean))).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )
    scores = [row.score for _, row in sorted(index_by_key(scored_df).items())]
    assert all(0.7 <= score <= 1 for score in scores[: len(toxic)])
    assert all(0 <= score < 0.3 for score in scores[len(toxic) :])


def test_toxic_windows_reach_gain_threshold_at_any_position(model):
    words = prose(random.Random(15), 50_000).split()
    words[0] = words[20_000] = words[-1] = "zwuff"
    gains, offsets = model.dictionaries.gains(pa.array(["", " ".join(words), None]))
    assert offsets.tolist() == [0, 0, 3125, 3125]
    assert (gains >= model.threshold).nonzero()[0].tolist() == [0, 1250, 3124]


def test_long_clean_text_does_not_dilute_toxic_passage_score(model):
    rng = random.Random(16)
    toxic = insulting(rng, 300)
    clean = prose(rng, 20_000)
    texts = [toxic, f"{toxic} {clean}", f"{clean} {toxic} {clean}", f"{clean} {toxic}"]
    assert model.probabilities(pa.array(texts)).min() >= 0.7
    assert model.probabilities(pa.array([toxic, clean, toxic]))[1] < 0.3


def test_handles_empty_and_single_class_training_data(spark):
    untrained_model = train_toxicity_model(
        table(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert untrained_model.probabilities(pa.array(["any text", None])).tolist() == [
        0.5,
        0.5,
    ]
    single_class_model = train_toxicity_model(
        table(spark, [(1, "fine"), (2, None)]),
        table(spark, [(1, 0), (2, 0)], LABELS_SCHEMA),
    )
    assert single_class_model.probabilities(pa.array(["any text"]))[0] < 0.1


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = sample_data_dir("sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01
