"""Score texts for toxicity with gradient-boosted trees over a few dense features.

A lexicon of telling words and word beginnings is learned from labelled documents.  Each text is then reduced to
rates: lexicon hits, hits near a second-person pronoun, capitals, punctuation and obfuscated spelling.
Trees turn the rates into a score, and isotonic regression on further labelled rows turns that into a
probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.labelled import training_sample
from landfall.session import keep

#: Labelled documents used for training; a third each for lexicon, trees and calibration.
TRAINING_ROWS = 24_000
LEXICON_TERMS = 4_000

#: Word beginnings of these lengths are lexicon terms too, since many languages build insults as compounds.
STEM_CHARS = (4, 5, 6, 7)
SECOND_PERSON = frozenset(
    "you your yours yourself ur u du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos usted ustedes "
    "tú ti tus vosotros vuestro".split())
#: Characters written for letters, and the letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

FEATURES = ["hit_rate", "log_hits", "distinct_hits", "hit_weight", "near_second_person", "disguised_rate", "capital_rate",
            "exclamation_rate", "punctuation_rate", "log_words"]

_WORD = re.compile(r"[^\W_]+(?:[@$!*][^\W_]+)*")
# Begins at the start of a run of letters only, so that a very long run is read once.
_DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]++[0-9@$!*]++[^\W\d_]++")


def terms(words: set[str]) -> set[str]:
    """The lexicon terms in a set of lower-case words: the words, and their beginnings marked by a ``*``."""
    return words | {word[:n] + "*" for word in words for n in STEM_CHARS if len(word) > n}


def learn_lexicon(sample: DataFrame, size: int = LEXICON_TERMS) -> dict[str, float]:
    """The ``size`` terms that tell toxic texts (``label`` 1) most surely, with their log odds.

    Terms are counted once a document.  A term must be at least e times as frequent in toxic documents, with a
    z-score of its log odds above 4.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch.column(0).to_pylist():
                counts.update(terms(set(_WORD.findall(text.lower()))))
            yield pa.RecordBatch.from_pydict({"term": list(counts), "n": pa.array(counts.values(), pa.int64())})

    by_label = lambda label: sample.where(F.col("label") == label).select("text").mapInArrow(count, "term string, n bigint")
    sizes = dict(sample.groupBy("label").count().collect())
    toxic = by_label(1).groupBy("term").agg(F.sum("n").alias("toxic")).where("toxic >= 5")
    clean = by_label(0).groupBy("term").agg(F.sum("n").alias("clean"))
    both = toxic.join(clean, "term", "left").select("term", "toxic", F.coalesce("clean", F.lit(0)).alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) - math.log((sizes.get(1, 0) + 1) / (sizes.get(0, 0) + 1))
    z = odds / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = both.select("term", odds.alias("odds"), z.alias("z")).where("odds > 1 and z > 4").orderBy(F.desc("z"), "term")
    return {row["term"]: row["odds"] for row in best.limit(size).collect()}


def text_features(text: str, lexicon: dict[str, float]) -> list[float]:
    """The values of :data:`FEATURES` for one text."""
    words = _WORD.findall(text)
    size = max(1, len(words))
    weights: dict[str, float] = {}
    lower = [w.lower() for w in words]
    for word in set(lower):
        plain = word if word.isalpha() else word.translate(DISGUISES)
        weight = max(lexicon.get(plain, 0.0), *(lexicon.get(plain[:n] + "*", 0.0) for n in STEM_CHARS if len(plain) > n), 0.0)
        if weight:
            weights[word] = weight
    hits = [k for k, word in enumerate(lower) if word in weights] if weights else []
    near = sum(not SECOND_PERSON.isdisjoint(lower[max(0, k - 3) : k + 4]) for k in hits)
    chars = max(1, len(text))
    return [
        len(hits) / size, math.log1p(len(hits)), math.log1p(len(weights)), sum(weights[lower[k]] for k in hits) / size,
        near / size, len(_DISGUISED.findall(text)) / size, sum(w.isupper() for w in words) / size, text.count("!") / chars,
        sum(map(text.count, ".,;:?\"'*#$%&")) / chars, math.log1p(len(words)),
    ]


@dataclass
class ToxicityModel:
    """A fitted scorer; ``trees`` is None where the labels have one class only, whose share is ``base``."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base: float

    def score(self, documents: DataFrame) -> DataFrame:
        """``documents`` with a column ``score``, the probability that the text is toxic; null texts count as empty."""
        names = [c for c in documents.columns if c != "score"]
        if self.trees is None:
            return documents.select(*[F.col(f"`{n}`") for n in names], F.lit(self.base).alias("score"))
        found = documents.select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("_row"), _features(F.col("text"), self.lexicon))
        rated = self.calibration.transform(_rated(self.trees.transform(found)))
        return rated.select("_row.*", F.least(F.greatest("_score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def _features(text: Column, lexicon: dict[str, float]) -> Column:
    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t or "", lexicon) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return array_to_vector(measure(text.cast("string"))).alias("_features")


def _rated(scored: DataFrame) -> DataFrame:
    return scored.withColumn("_rating", vector_to_array("probability")[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on up to ``rows`` documents (``doc_id``, ``text``) that ``labels`` marks 0 or 1 and that are not held out.

    Lexicon, trees and calibration each learn from a third of them, so that no step trusts what an earlier
    one has memorised.
    """
    sample = keep(training_sample(documents, labels, label, rows))
    part = lambda k: sample.where((F.col("part") >= k / 3) & (F.col("part") < (k + 1) / 3))
    counts = {(r["third"], r["label"]): r["count"] for r in
              sample.groupBy(F.floor(F.col("part") * 3).alias("third"), "label").count().collect()}
    toxic = sum(n for (_, y), n in counts.items() if y)
    base = toxic / max(1, sum(counts.values()))
    if any((third, y) not in counts for third in range(3) for y in (0, 1)):
        return ToxicityModel({}, None, None, base)
    lexicon = learn_lexicon(part(0))
    tasks = max(1, min(4, documents.sparkSession.sparkContext.defaultParallelism))
    measured = keep(sample.where("part >= 1 / 3").select("part", F.col("label").cast("double").alias("label"),
                                                         _features(F.col("text"), lexicon)).coalesce(tasks))
    trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=20, maxDepth=3, stepSize=0.2, seed=7,
                          minInstancesPerNode=5).fit(measured.where("part < 2 / 3"))
    rated = _rated(trees.transform(measured.where("part >= 2 / 3")))
    calibration = IsotonicRegression(featuresCol="_rating", labelCol="label", predictionCol="_score").fit(rated)
    return ToxicityModel(lexicon, trees, calibration, base)
