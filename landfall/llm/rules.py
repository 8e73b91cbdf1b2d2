"""Quality rules for documents and for the hosts they come from, in built-in functions only.

Each document is measured and judged by simple rules.  A host whose documents fail too often is dropped
whole.  Small hosts say little, so their failure rates are drawn towards the corpus by a beta prior
fitted to all hosts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.session import keep

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURES = 0.5

_WORD = r"[^\x20\x09-\x0D]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body and its lambdas use it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice in ``words``."""
    triple = lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2))
    windows = F.slice(F.transform(words, triple), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        alike = lambda rows, k, row: F.coalesce(F.get(rows, k).h == row.h, F.lit(False))
        repeats = _once(placed, lambda rows: F.filter(rows, lambda r, k: alike(rows, k - 1, r) | alike(rows, k + 1, r)))
        places = F.flatten(F.transform(repeats, lambda r: F.array(r.i, r.i + 1, r.i + 2)))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.size(F.array_distinct(places)))

    return _once(windows, covered)


def measure(documents: DataFrame, host: Column) -> DataFrame:
    """``doc_id``, ``host`` and the measures of each text; null and empty texts measure 0 throughout."""
    text = F.coalesce("text", F.lit(""))
    words = documents.select("doc_id", host.alias("host"), text.alias("text"),
                             F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return words.select(
        "doc_id", "host", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
    )


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """Each host's share of documents with ``base_failed``, drawn towards the mean of all hosts.

    The beta prior has the corpus's failure rate as its mean; its weight comes from how much more the hosts'
    rates differ than chance explains.  Returns ``host``, ``n_documents`` and ``failure_rate``.
    """
    hosts = keep(judged.groupBy("host").agg(
        F.count("*").alias("n_documents"), F.sum(F.col("base_failed").cast("bigint")).alias("n_failed")))
    rate = F.col("n_failed") / F.col("n_documents")
    overall = hosts.agg((F.sum("n_failed") / F.sum("n_documents")).alias("mean"), F.var_pop(rate).alias("spread"),
                        F.avg(1 / F.col("n_documents")).alias("noise")).first()
    mean = overall["mean"] or 0.0
    chance = mean * (1 - mean)
    excess = (overall["spread"] or 0.0) - chance * (overall["noise"] or 0.0)
    weight = min(max(chance / excess - 1, 1.0), 1e6) if excess > 0 else 1e6 if chance else 1.0
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_documents") + weight)
    return hosts.select("host", "n_documents", shrunk.alias("failure_rate"))


def apply_rules(documents: DataFrame, host: Column, min_words: int = MIN_WORDS,
                max_repeated_percent: int = MAX_REPEATED_PERCENT, max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """One row a document: its measures, ``base_failed`` by its own rules, and ``kept``.

    A document fails with fewer than ``min_words`` words or more than ``max_repeated_percent`` of its words in repeated
    three-word windows.  It is kept if it passes and its host's failure rate is at most ``max_host_failures``.
    Documents without a host are judged as those of one host.  Repeated rows are judged alike.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    judged = keep(measure(documents, host).withColumn("base_failed", failed))
    rates = host_failure_rates(judged)
    bad = keep(rates.where(F.col("failure_rate") > max_host_failures).select(F.col("host").alias("bad"), F.lit(True).alias("dropped")))
    marked = judged.join(bad, F.col("host").eqNullSafe(F.col("bad")), "left")
    kept = ~F.col("base_failed") & F.col("dropped").isNull()
    return marked.select("doc_id", "host", *MEASURES, "base_failed", kept.alias("kept"))
