"""Each operator run over a folder of tables: ``documents``, ``pages``, ``benchmark`` and ``labels``.

Every job takes (spark, folder), reads the whole tables and returns one row per document or page.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.decontaminate import contamination
from landfall.llm.disclosure import KINDS, find_disclosures
from landfall.llm.extract import extract_text
from landfall.llm.labelled import held_out
from landfall.llm.lines import apply_bitmaps, line_keep_bitmaps
from landfall.llm.mixing import mix_sources, small_side
from landfall.llm.overlaps import filter_overlaps
from landfall.llm.quality import fit_quality
from landfall.llm.rules import apply_rules
from landfall.llm.similar import similar_components
from landfall.llm.toxicity import fit_toxicity
from landfall.llm.warc import read_warc, write_warc
from landfall.session import checkpoint_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for ``name`` that driver and executors share: in the checkpoint folder, else the warehouse."""
    return f"{checkpoint_dir(spark) or spark.conf.get('spark.sql.warehouse.dir')}/{name}-{uuid.uuid4().hex}"


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document repeat lines of earlier ones, and the digest of what is left of it."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    cut = apply_bitmaps(documents, line_keep_bitmaps(documents))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return cut.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files in a new shared folder and list what the archives hold."""
    manifest = write_warc(table(spark, folder, "pages"), shared_folder(spark, "warc"))
    return read_warc(spark, manifest).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    text = extract_text(table(spark, folder, "pages")).select("page_id", "url", "text")
    return text.withColumn("n_chars", F.length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, learned from the labelled documents that aren't held out."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    scored = fit_toxicity(documents, table(spark, folder, "labels")).score(documents)
    return _scores(scored, 0.5)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates, named by its smallest ``doc_id``."""
    return similar_components(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark passages."""
    return contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's share of good neighbours among the labelled documents that aren't held out."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return _scores(fit_quality(documents, table(spark, folder, "labels")).score(documents), 0.3)


def _scores(scored: DataFrame, least: float) -> DataFrame:
    predicted = (F.col("score") >= least).cast("int")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    documents = table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed, plans = mix_sources(documents, F.array("source"))
    targets = small_side(plans.select(F.col("source").alias("name"), F.col("size").alias("source_size"), "target"))
    taken = F.col("size") * F.col("copies")
    return mixed.join(targets, F.col("source").eqNullSafe(F.col("name")), "left").select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"))


def rule_verdicts(spark: SparkSession, folder: str, host: Column | None = None) -> DataFrame:
    """Each document's measures and whether it and its host pass the quality rules; a source is a host."""
    documents = table(spark, folder, "documents")
    return apply_rules(documents, F.col("source") if host is None else host).drop("host")


def filter_audit(spark: SparkSession, folder: str, part: Column | None = None) -> DataFrame:
    """What five quality filters remove in every order, per source."""
    documents = table(spark, folder, "documents")
    return filter_overlaps(documents, table(spark, folder, "labels"), F.col("source") if part is None else part)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data each document holds, where it is, and which words give it away."""
    found = find_disclosures(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("personal", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("personal")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.concat("personal", "terms")).alias("spans"))
