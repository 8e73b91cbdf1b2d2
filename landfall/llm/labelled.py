"""Labelled documents for the classifiers: which rows may teach, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in :data:`FOLDS`, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Up to about ``rows`` labelled documents that are not held out: ``text``, ``label`` and a random ``part`` in [0, 1).

    Rows without id or label are passed over.  The sample is drawn by a hash of the id, so it is the same on
    every run.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.max(F.col(label).cast("int")).alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    draw = lambda seed: F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1_000_003)) / 1_000_003
    chosen = known.where(draw(1) < share)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    # About ``rows`` ids and labels, so small at any size of the corpus.
    return documents.select("doc_id", text).join(F.broadcast(chosen), "doc_id").select("text", "label", draw(2).alias("part"))
