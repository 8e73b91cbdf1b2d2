"""Score texts for quality by the votes of their nearest labelled neighbours.

Texts become vectors of hashed terms: words, word shapes and how much they repeat.  A truncated singular value
decomposition of labelled documents gives a small latent space; their vectors are sent to every task, which compares
all its documents with all of them in blocks and lets the nearest vote by similarity.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.labelled import training_sample

#: Labelled documents kept as neighbours: their vectors take 4 * LATENT bytes each.
TRAINING_ROWS = 8_000
TERMS = 1024
LATENT = 48
NEIGHBOURS = 25

# Lower-case letters and all non-ASCII bytes as a, capitals as A, digits as 9; the rest as it is.
_SHAPES = bytes(97 if 97 <= c <= 122 or c >= 128 else 65 if 65 <= c <= 90 else 57 if 48 <= c <= 57 else c for c in range(256))
_RUN = re.compile(rb"(.)\1+", re.DOTALL)


def term_vector(text: str) -> np.ndarray:
    """Hashed, square-rooted term frequencies of a text, of unit length (zero for a text without words)."""
    raw = text.encode()
    words = raw.split()
    vector = np.zeros(TERMS, dtype=np.float32)
    if not words:
        return vector
    counts = Counter(words)
    shapes = Counter(_RUN.sub(rb"\1", raw.translate(_SHAPES)).split())
    repeated = {b"\x00twice": len(words) - len(counts), b"\x00row": sum(map(bytes.__eq__, words[1:], words[:-1]))}
    for weight, found in ((0.25, counts), (1.0, shapes), (2.0, repeated)):
        places = np.fromiter((zlib.crc32(term) for term in found), dtype=np.int64, count=len(found)) % TERMS
        np.add.at(vector, places, weight * np.fromiter(found.values(), dtype=np.float32, count=len(found)) / len(words))
    vector = np.sqrt(vector)
    return vector / np.linalg.norm(vector)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    """Labelled documents in the latent space; ``base`` is the share of label 1, the score where nothing is near."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    base: float
    neighbours: int = NEIGHBOURS

    def vote(self, terms: np.ndarray) -> np.ndarray:
        """Scores of documents given as rows of term vectors."""
        if not len(self.labels):
            return np.full(len(terms), self.base)
        alike = _unit(terms @ self.projection) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(alike, len(self.labels) - k, axis=1)[:, -k:]
        weights = np.maximum(np.take_along_axis(alike, nearest, axis=1), 0) ** 8
        total = weights.sum(axis=1)
        return np.where(total > 1e-9, (weights * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-9), self.base)

    def score(self, documents: DataFrame, block: int = 256) -> DataFrame:
        """``doc_id`` and ``score`` of every document; null texts count as empty, and empty ones get the base share."""
        model = documents.sparkSession.sparkContext.broadcast(self)

        def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(1)
                scores = [model.value.vote(np.stack([term_vector(t or "") for t in texts[k : k + block].to_pylist()]))
                          for k in range(0, len(texts), block)]
                found = np.clip(np.concatenate(scores), 0, 1) if scores else np.empty(0)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], names=["doc_id", "score"])

        return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
            rate, "doc_id bigint, score double")


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on up to ``rows`` documents (``doc_id``, ``text``) that ``labels`` marks 0 or 1 and that are not held out."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [term_vector(t).astype(np.float16).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(packed, pa.binary())], names=["label", "terms"])

    sample = training_sample(documents, labels, label, rows).orderBy("part").select("text", "label")
    found = sample.mapInArrow(vectors, "label int, terms binary").toArrow()
    if not found.num_rows:
        return QualityModel(np.zeros((TERMS, 0)), np.zeros((0, 0)), np.zeros(0), 0.0)
    terms = np.frombuffer(b"".join(found["terms"].to_pylist()), dtype=np.float16).reshape(-1, TERMS).astype(np.float32)
    marks = found["label"].to_numpy().astype(np.float32)
    _, axes = np.linalg.eigh(terms.T @ terms)
    projection = np.ascontiguousarray(axes[:, -LATENT:])
    return QualityModel(projection, _unit(terms @ projection), marks, float(marks.mean()))
