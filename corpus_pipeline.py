"""Clean a corpus for language-model training, stage by stage.

Each stage is a function of (spark, docs, folder): ``docs`` is what the stage before it kept, ``folder`` holds the tables of
labels and benchmark items.  :func:`run` writes every stage's result as Parquet and reads it back, so a lost
executor never repeats more than one stage.  All stages but the last return the columns of ``documents`` and :data:`ROW`,
a key of each row that the first stage adds and the last one drops.  Stages decide by it, since a ``doc_id`` may be
null or repeated.  Between the removal of shared lines and that of near-duplicates, documents also have :data:`WHOLE`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.decontaminate import contamination
from landfall.llm.jobs import shared_folder, table
from landfall.llm.lines import apply_bitmaps, line_keep_bitmaps
from landfall.llm.mixing import mix_sources
from landfall.llm.similar import similar_components
from landfall.llm.toxicity import fit_toxicity


#: The column that tells rows apart from the first stage to the last; ``documents`` can't have one of this name.
ROW = "_corpus_row"

#: The text of a document before it lost lines; null if it lost none.  Near copies can't be told by what is left of them.
WHOLE = "_corpus_whole_text"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique :data:`ROW` that rises with ``doc_id``, nulls first.

    Where it is used more than once it must be written first, since another run may number the rows differently.
    """
    # Sorted by place as well, so that an id shared by very many rows is spread over several tasks.
    placed = docs.withColumn(ROW, F.monotonically_increasing_id()).orderBy("doc_id", ROW)
    return placed.withColumn(ROW, F.monotonically_increasing_id())


def by_row(docs: DataFrame) -> DataFrame:
    """The key of each row as ``doc_id``, and its text."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def packed(docs: DataFrame) -> DataFrame:
    """As :func:`by_row`, with all else as ``document``, so that no operator's columns clash with those of ``docs``."""
    return docs.select(F.col(ROW).alias("doc_id"), "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely toxic than not go."""
    model, docs = fit_toxicity(docs, table(spark, folder, "labels")), numbered(docs)
    scored = model.score(packed(docs))
    return scored.where("score < 0.5").select("document.*", "text").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines found in several documents stay only in the first; ``n_chars`` follows the text, and :data:`WHOLE` keeps the old one."""
    whole = packed(docs).withColumn(WHOLE, F.col("text"))
    cut = apply_bitmaps(whole, line_keep_bitmaps(by_row(docs))).withColumn(WHOLE, F.when(F.col("n_dropped") > 0, F.col(WHOLE)))
    return cut.select("document.*", "text", WHOLE).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns, WHOLE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that were nearly the same before they lost shared lines, the one with the smallest id stays."""
    texts = docs.select(F.col(ROW).alias("doc_id"), F.coalesce(WHOLE, "text").alias("text"))
    repeated = similar_components(texts).where("component_id != doc_id").select(F.col("doc_id").alias(ROW))
    kept = docs.drop(WHOLE)
    return kept.join(repeated.hint("merge"), ROW, "left_anti").select(kept.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a notable share of benchmark passages go."""
    found = contamination(by_row(docs), table(spark, folder, "benchmark")).where("contaminated").select(F.col("doc_id").alias(ROW))
    return docs.join(found.hint("merge"), ROW, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with their ``size`` in words and how many ``copies`` it takes."""
    return mix_sources(docs.drop(ROW), F.array("source"))[0].where("copies > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``folder``."""
    docs, written = table(spark, folder, "documents"), shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
