"""Audit how quality filters overlap: what each one removes in every order, and what only it would remove.

Each document is reduced to one bit per filter that it fails.  Equal combinations of bits are counted per part of the
corpus, and everything else follows from those counts, however large the corpus is.
"""

from __future__ import annotations

import re
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.session import keep

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5

FILTERS = "ABCDE"
#: What each filter rejects.
REJECTS = {"A": "short texts", "B": "repetitive wording", "C": "many capitals", "D": "symbols", "E": "copies of earlier documents"}

_SYMBOLS = re.compile(r"[#$%&*|]")
_NOT_CAPITALS = bytes(c for c in range(256) if not 65 <= c <= 90)
_ORDERS = len(list(permutations(FILTERS)))


def text_failures(text: str) -> int:
    """The bits of the filters A to D that ``text`` fails; A is the lowest bit."""
    raw = text.encode()
    words = raw.split()  # bytes split at [\x20\x09-\x0D] only
    capitals = len(raw.translate(None, _NOT_CAPITALS))
    failed = [len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
              100 * capitals > MAX_CAPITAL_PERCENT * len(text), _SYMBOLS.search(text) is not None]
    return sum(1 << k for k, fails in enumerate(failed) if fails)


def copies(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``version`` of the documents whose text a document with a smaller ``doc_id`` has too.

    Reads ``doc_id``, ``version`` (a hash of the text) and ``text``.  A null ``doc_id`` is neither smaller nor larger than another.
    """
    # One row per repeated text: however many copies it has, each of them is compared with the first one only.
    firsts = keep(documents.groupBy("version", "text").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                  .where("n > 1").drop("n"))
    later, first = documents.alias("later"), firsts.alias("first")
    alike = (F.col("later.version") == F.col("first.version")) & (F.col("later.text") == F.col("first.text"))
    return later.join(first.hint("merge"), alike & (F.col("first.first") < F.col("later.doc_id")), "left_semi").select("doc_id", "version")


def failure_combinations(documents: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """How many documents of each ``part`` fail which filters: ``part``, ``failed`` (bits), ``n``, ``n_good`` and ``n_toxic``.

    ``labels`` has ``quality`` and ``toxic`` per ``doc_id``; of repeated labels the largest counts.  A null text is empty, a null
    part is the empty one.  Rows that share an id are judged one by one, each with the labels of the id.
    """
    @F.pandas_udf("int")
    def failures(texts: pd.Series) -> pd.Series:
        return texts.map(text_failures).astype("int32")

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select("doc_id", F.coalesce(part.cast("string"), F.lit("")).alias("part"), text.alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    # Rows that repeat an id, its text and its part are one row with their number, so no list below grows with them.
    own = rows.select("doc_id", "version", "part", failures("text").alias("failed")).groupBy("doc_id", "version", "part").agg(
        F.max("failed").alias("failed"), F.struct("part", F.count("*").alias("n")).alias("rows"))
    last = copies(rows.select("doc_id", "version", "text")).select(
        "doc_id", "version", F.lit(1 << FILTERS.index("E")).alias("failed"), F.lit(None).cast(own.schema["rows"].dataType).alias("rows"))
    # A copy's bit reaches every row with its id and text, whatever their parts are.
    marked = own.select(last.columns).union(last).groupBy("doc_id", "version").agg(
        F.bit_or("failed").alias("failed"), F.collect_list("rows").alias("rows"))
    known = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    judged = marked.join(known, "doc_id", "left").select("failed", "good", "toxic", F.inline("rows"))
    count = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return judged.groupBy("part", "failed").agg(
        count(F.col("n")).alias("n"), count(F.when(F.col("good"), F.col("n"))).alias("n_good"),
        count(F.when(F.col("toxic"), F.col("n"))).alias("n_toxic"))


def filter_orders() -> list[tuple[str, int, int, int]]:
    """Every order of the filters, step by step: order, step, the filter's bit, and the bits of those before it."""
    bit = {name: 1 << k for k, name in enumerate(FILTERS)}
    return [("".join(order), k + 1, bit[name], sum(bit[x] for x in order[:k]))
            for order in permutations(FILTERS) for k, name in enumerate(order)]


def filter_overlaps(documents: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """What each filter removes at each step of every order, per ``part``: one row a part, ``filter_order`` and ``step``.

    Counts documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail its filter but were gone before),
    ``unique_fails`` (they fail no other filter), ``good_lost`` and ``toxic_lost`` (removed here, by label), and ``shapley``, what the
    filter removes in all orders together.  An empty corpus has no parts and gives no rows.
    """
    spark = documents.sparkSession
    combinations = keep(failure_combinations(documents, labels, part))
    orders = spark.createDataFrame(filter_orders(), "filter_order string, step int, bit int, before int")
    # Only 80 pairs of a filter and those before it differ, so the counts are made for these and then dealt to the orders.
    pairs = F.inline(F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(x).alias("before"))
                               for b, x in sorted({row[2:] for row in filter_orders()})]))
    fails, fresh = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("before")) == 0
    total = lambda condition, n="n": F.sum(F.when(condition, F.col(n)).otherwise(0)).alias(n)
    counted = combinations.select("*", pairs).groupBy("part", "bit", "before").agg(
        total(fresh & ~fails).alias("kept"), total(fresh & fails).alias("removed"), total(~fresh & fails).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"), total(fresh & fails, "n_good").alias("good_lost"),
        total(fresh & fails, "n_toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of the orders.
        F.sum(F.when(fails, F.col("n") * (_ORDERS / F.bit_count("failed")).cast("bigint")).otherwise(0)).alias("shapley"))
    return counted.join(F.broadcast(orders), ["bit", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
