"""Toxicity and quality on made-up texts: held-out accuracy, odd rows, and labels that teach nothing."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm.labelled import held_out
from landfall.llm.quality import QualityModel, fit_quality, term_vector
from landfall.llm.toxicity import fit_toxicity, text_features
from tests.llm.rows import documents_frame, odd_documents, sentence

# Invented insults, so that the test holds no real ones.
INSULTS = "blorphead snargle grubwit flobnose".split()


def labelled_texts(spoil, rows=900):
    rng = random.Random(5)
    texts = [(1000 + k, sentence(rng, rng.randint(20, 60)), "a") for k in range(rows)]
    return [(k, spoil(rng, t) if k % 3 == 0 else t, s) for k, t, s in texts]


def insult(rng, text):
    return text + "".join(f" you {rng.choice(INSULTS)}!" for _ in range(3))


def junk(rng, text):
    return " ".join(rng.choice(["$$$", "CLICK", "888", ">>>", "WIN!!!"]) for _ in text.split())


def marks(spark, rows, name):
    odd = [(None, 1), (rows[0][0], None), (999_999, 1)]
    return spark.createDataFrame([(r[0], int(r[0] % 3 == 0)) for r in rows] + odd, f"doc_id bigint, {name} int")


def held_out_accuracy(scored, least):
    rows = scored.where(held_out(F.col("doc_id")) & F.col("doc_id").between(1000, 5000)).select("doc_id", "score").collect()
    assert len(rows) > 100
    return np.mean([(r.score >= least) == (r.doc_id % 3 == 0) for r in rows])


@pytest.mark.parametrize(("fit", "name", "spoil", "least"), [(fit_toxicity, "toxic", insult, 0.5), (fit_quality, "quality", junk, 0.3)])
def test_held_out_documents_are_told_apart_and_odd_rows_get_a_score(spark, fit, name, spoil, least):
    taught, odd = labelled_texts(spoil), odd_documents()
    documents = documents_frame(spark, taught + odd)
    scored = fit(documents, marks(spark, taught, name)).score(documents).cache()
    assert held_out_accuracy(scored, least) > 0.97
    rows = scored.select("doc_id", "score").collect()
    assert Counter(r.doc_id for r in rows) == Counter(r[0] for r in taught + odd)
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize(("fit", "name"), [(fit_toxicity, "toxic"), (fit_quality, "quality")])
def test_without_labels_every_document_gets_the_base_score(spark, fit, name):
    documents = documents_frame(spark, odd_documents())
    model = fit(documents, spark.createDataFrame([], f"doc_id bigint, {name} int"))
    assert {r.score for r in model.score(documents).collect()} == {0.0}
    assert model.score(documents.limit(0)).count() == 0


def test_neighbours_vote_as_in_a_plain_search():
    rng = np.random.default_rng(1)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    projection, vectors, labels = rng.normal(size=(1024, 8)), unit(rng.normal(size=(60, 8))), rng.integers(0, 2, 60)
    asked = np.stack([term_vector(t) for t in ("a quiet river", "888 $$$ 888", "One stone, two stones")])
    found = QualityModel(projection, vectors, labels, 0.5, neighbours=5).vote(asked)
    for vector, score in zip(unit(asked @ projection), found, strict=True):
        nearest = sorted(((float(vector @ v), y) for v, y in zip(vectors, labels, strict=True)), reverse=True)[:5]
        weights = [max(alike, 0) ** 8 for alike, _ in nearest]
        assert score == pytest.approx(sum(w * y for w, (_, y) in zip(weights, nearest, strict=True)) / sum(weights))


def test_features_see_through_disguised_spelling():
    plain, disguised = (text_features(f"you are a {word} indeed", {"snargle": 2.0}) for word in ("snargle", "sn@rgl3"))
    assert plain[0] == disguised[0] == 0.2 and plain[5] == 0 and disguised[5] > 0


def test_a_text_of_one_endless_word_is_measured():
    assert text_features("a" * 2_000_000, {})[5] == 0
