"""Mix sources to target weights when documents may belong to several sources.

Documents are summed up by membership pattern (the set of sources that hold them).  A pattern that shares no source with another gives
its source what it is to have.  For all others a min-cost flow routes each pattern's words to the sources' quotas; repeating
a pattern costs more with every repetition, so no pattern is repeated while a fresh one can fill the quota.  Either way the plan says
how often each pattern is taken; seeded hashes pick the documents for the last, partial repetition.
"""

from __future__ import annotations

import math
from collections import deque
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.groups import same, shuffle_partitions
from landfall.session import keep

MAX_COPIES = 3
#: Patterns with sources in common for which the flow is solved on the driver; more raise an error.
MAX_PATTERNS = 50_000
#: Rows of a small table that are sent to every executor; a larger one is joined with a shuffle.
BROADCAST_ROWS = 100_000

_BITS = 10  # of the selection hash, settled in each of the two passes that find a pattern's cut


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def small_side(table: DataFrame) -> DataFrame:
    """``table``, which is written already, for a join: broadcast if it has few rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_copies: int = MAX_COPIES) -> DataFrame:
    """``sizes`` (``source``, ``size``) with the ``target`` of each source.

    Sources in code-point order, null last, get ``weights`` in turn and share the sum of sizes by them, none above ``max_copies`` times its
    own size.  What a capped source can't take is shared among the others, until none is above its cap.
    """
    order = F.col("source").asc_nulls_last()
    ranged = sizes.repartitionByRange(shuffle_partitions(sizes), order).sortWithinPartitions(order)
    placed = keep(ranged.withColumn("_id", F.monotonically_increasing_id()))
    task, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND(2**33 - 1)
    counts = sorted(tuple(r) for r in placed.groupBy(task.alias("task")).count().collect())  # one row a task
    starts = list(zip((t for t, _ in counts), accumulate((n for _, n in counts), initial=0))) or [(0, 0)]
    ranks = F.broadcast(sizes.sparkSession.createDataFrame(starts, "_task bigint, _start bigint"))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("_start") + place) % len(weights)).cast("int"))
    weighed = keep(placed.join(ranks, task == F.col("_task")).select("source", "size", weight.alias("weight")))

    # Words for each unit of weight.  It only rises, since every source that is full leaves more to the others.
    cap, level, full = F.col("size") * float(max_copies), 0.0, -1
    while True:
        is_full = cap < F.lit(level) * F.col("weight")
        row = weighed.agg(F.count_if(is_full), F.sum("size"), F.sum(F.when(is_full, cap)), F.sum(F.when(~is_full, F.col("weight")))).first()
        if row[0] == full:
            break
        full = row[0]
        level = ((row[1] or 0) - (row[2] or 0.0)) / row[3] if row[3] else math.inf
        if level == math.inf:
            break
    target = cap if level == math.inf else F.least(cap, F.lit(level) * F.col("weight"))
    return weighed.select("source", "size", target.alias("target"))


def route_words(patterns: list[tuple[tuple, int]], quotas: dict, max_copies: int = MAX_COPIES) -> list[dict]:
    """Words each pattern gives to each of its sources, by min-cost flow.

    ``patterns`` are (sources, words); the k-th repetition of a pattern costs k - 1 a word, so its cost is
    convex.  Fills the quotas as far as the patterns allow, at the least total cost.
    """
    given = [dict.fromkeys(sources, 0) for sources, _ in patterns]
    used, open_quota = [0] * len(patterns), {s: int(round(q)) for s, q in quotas.items()}
    holders: dict = {}
    for p, (sources, _) in enumerate(patterns):
        for source in sources:
            holders.setdefault(source, []).append(p)

    for copy in range(max_copies):  # costs rise by repetition, so each is used up before the next begins
        fresh = [(p, (copy + 1) * words) for p, (_, words) in enumerate(patterns)]
        for start, limit in fresh:
            while used[start] < limit and (path := _cheapest_path(start, patterns, given, open_quota, holders)):
                amount = min([limit - used[start], open_quota[path[-1][1]], *(given[p][s] for p, s in path[1::2])])
                for k, (p, source) in enumerate(path):
                    given[p][source] += -amount if k % 2 else amount
                used[start] += amount
                open_quota[path[-1][1]] -= amount
    return given


def _cheapest_path(start: int, patterns: list, given: list, open_quota: dict, holders: dict) -> list[tuple] | None:
    """Steps (pattern, source) from ``start`` to a source with open quota: gives, takes back, gives, ...

    Taking words back from one source to give them to another keeps a pattern's total, so all such
    detours cost the same and the shortest is taken.
    """
    queue, seen = deque([(start, [])]), {start}
    while queue:
        pattern, path = queue.popleft()
        sources = patterns[pattern][0]
        for source in sources:
            if open_quota[source] > 0:
                return [*path, (pattern, source)]
        for source in sources:
            for other in holders[source]:
                if other not in seen and given[other][source] > 0 and len(patterns[other][0]) > 1:
                    seen.add(other)
                    queue.append((other, [*path, (pattern, source), (other, source)]))
    return None


def _taken_words(totals: DataFrame, targets: DataFrame, max_copies: int, max_patterns: int) -> DataFrame:
    """``_pattern``, ``source`` and the words ``given`` to the source by the pattern, from ``totals`` (``_pattern``, ``size``, ``members``)."""
    spark, several = totals.sparkSession, totals.where(F.size("members") > 1)
    single = totals.where(F.size("members") == 1).select("_pattern", "size", F.get("members", F.lit(0)).alias("_source"))
    met = same(F.col("_source"), F.col("source"))
    alone = single
    routed = []
    if not several.isEmpty():
        shared = keep(several.select(F.explode("members").alias("source")).distinct())
        alone = single.join(shared, met, "left_anti")
        overlapping = several.select("_pattern", "size", "members").union(
            single.join(shared, met, "left_semi").select("_pattern", "size", F.array("_source")))
        patterns = overlapping.limit(max_patterns + 1).collect()
        if len(patterns) > max_patterns:
            raise ValueError(f"more than {max_patterns} sets of sources overlap; group the sources first")
        patterns.sort(key=lambda r: r["_pattern"])
        quotas = shared.withColumnRenamed("source", "_source").join(targets, met).select("source", "target").collect()
        given = route_words([(tuple(r["members"]), r["size"]) for r in patterns], {q["source"]: q["target"] for q in quotas}, max_copies)
        routed = [(r["_pattern"], source, words) for r, g in zip(patterns, given, strict=True) for source, words in g.items()]
    own = alone.join(targets.select("source", "target"), met).select("_pattern", "source", F.round("target").cast("bigint").alias("given"))
    return own.union(spark.createDataFrame(routed, "_pattern string, source string, given bigint")) if routed else own


def mix_sources(documents: DataFrame, sources: Column, weights: tuple[float, ...] = (5, 2, 1), seed: int = 0,
                max_copies: int = MAX_COPIES, max_patterns: int = MAX_PATTERNS) -> tuple[DataFrame, DataFrame]:
    """How many copies of each document the mix takes, and the plan for each source.

    ``sources`` is the array of sources that hold a document (a null element is a source of its own; null or
    empty arrays are taken as that source).  Sources get ``weights`` as :func:`source_targets` says.  The mix has as many words as the
    documents, but no document more than ``max_copies`` times.  The selection depends only on ``doc_id``, text and ``seed``, so reruns
    agree; of equal rows, as many are taken as are needed.

    Returns ``documents`` with columns ``size`` (words) and ``copies``, and a table of ``source``, ``size``, ``target`` and ``planned``
    words.  Texts without words are never taken.  There may be any number of sources, but no more than ``max_patterns``
    distinct sets of sources that overlap with others.
    """
    names = [c for c in documents.columns if c not in ("size", "copies")]
    kept = [F.col(f"`{n}`") for n in names]
    members = F.coalesce(F.nullif(F.array_sort(F.array_distinct(sources)), F.array().cast("array<string>")),
                         F.array(F.lit(None).cast("string")))
    measured = documents.select(*kept, F.to_json(members).alias("_pattern"), word_count(F.col("text")).alias("size"),
                                F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("_hash"))
    measured = measured.withColumn("_draw", F.shiftrightunsigned("_hash", 64 - 2 * _BITS))
    sizes = keep(measured.groupBy("_pattern", "_draw").agg(F.sum("size").alias("size"), F.count("*").alias("rows")))
    totals = keep(sizes.groupBy("_pattern").agg(F.sum("size").alias("size")).withColumn("members", F.from_json("_pattern", "array<string>")))
    by_source = totals.select(F.explode("members").alias("source"), "size").groupBy("source").agg(F.sum("size").alias("size"))
    targets = keep(source_targets(by_source, weights, max_copies))
    given = keep(_taken_words(totals, targets, max_copies, max_patterns))

    planned = given.groupBy(F.col("source").alias("_source")).agg(F.sum("given").alias("planned"))
    plans = keep(targets.join(planned, same(F.col("source"), F.col("_source")), "left").select(
        "source", "size", "target", F.coalesce("planned", F.lit(0)).alias("planned")))
    taken = F.least(F.sum("given"), F.max("size") * max_copies)
    plan = totals.join(given, "_pattern").groupBy("_pattern").agg(F.max("size").alias("_all"), taken.alias("_taken")).where("_all > 0").selectExpr(
        "_pattern", "_all", "_taken div _all AS _whole", "_taken % _all AS _rest")
    cuts = keep(_cuts(sizes, keep(plan)))

    # A large table of patterns is joined with a shuffle, where adaptive execution splits a pattern with very many documents.
    chosen = measured.join(small_side(cuts), "_pattern", "left")
    copies = F.when(F.col("size") > 0, F.col("_whole") + (F.col("_draw") < F.col("_cut")).cast("bigint")).otherwise(0)
    result = [*kept, "size", F.coalesce(copies, F.lit(0)).cast("bigint").alias("copies")]
    if cuts.where("_split").isEmpty():
        return chosen.select(result), plans
    tied = F.coalesce(F.col("_split") & (F.col("_draw") == F.col("_cut")) & (F.col("size") > 0), F.lit(False))
    return chosen.where(~tied).select(result).union(_share_ties(chosen.where(tied)).select(*kept, "size", "copies")), plans


def _cuts(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with the value ``_cut`` of ``_draw`` below which a pattern's documents hold about ``_rest`` words.

    The first pass finds the coarse step in which the sum passes ``_rest``, the second the fine step in it, so a
    pattern never needs more than 2 ** _BITS sums together.  The last fine step belongs to the mix if the sum is nearer to ``_rest`` with
    it than without it.  Where it holds several rows and over a thousandth of the pattern, as with rows repeated very often, ``_split`` is
    true and ``_need`` says how many of its words are wanted.
    """
    plan = small_side(plan)
    coarse = sizes.groupBy("_pattern", F.shiftright("_draw", _BITS).alias("_step")).agg(F.sum("size").alias("size"))
    before = Window.partitionBy("_pattern").orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("size").over(before), F.lit(0))
    passing = (F.col("_below") <= F.col("_rest")) & (F.col("_below") + F.col("size") > F.col("_rest"))
    steps = keep(coarse.withColumn("_below", below).join(plan, "_pattern").where(passing).drop("size"))
    inside = sizes.withColumn("_step", F.shiftright("_draw", _BITS)).join(small_side(steps), ["_pattern", "_step"])
    fine = Window.partitionBy("_pattern").orderBy("_draw").rowsBetween(Window.unboundedPreceding, 0)
    last = inside.withColumn("_below", F.col("_below") + F.sum("size").over(fine) - F.col("size")).where(passing)
    need = F.col("_rest") - F.col("_below")
    split = (F.col("rows") > 1) & (1000 * F.col("size") > F.col("_all"))
    with_it = (~split & (F.col("size") <= 2 * need)).cast("bigint")
    return last.select("_pattern", "_whole", (F.col("_draw") + with_it).alias("_cut"), split.alias("_split"), need.alias("_need"))


def _share_ties(tied: DataFrame) -> DataFrame:
    """``copies`` for rows that share their pattern's last step: one more for as many of them as hold ``_need`` words.

    Rows are counted in runs of at most 4,096, so that a row repeated any number of times is spread over many tasks.
    """
    rows = keep(tied.withColumn("_id", F.monotonically_increasing_id()).withColumn("_run", F.shiftright("_id", 12)))
    run = ["_pattern", "_hash", "size", "_run"]
    before = Window.partitionBy("_pattern").orderBy("_hash", "size", "_run").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*run).agg(F.count("*").alias("_rows"), F.max("_need").alias("_wanted")).withColumn(
        "_more", F.round((F.col("_wanted") - F.coalesce(F.sum(F.col("_rows") * F.col("size")).over(before), F.lit(0))) / F.col("size")))
    place = F.row_number().over(Window.partitionBy(*run).orderBy("_id"))
    return rows.withColumn("_place", place).join(counts.select(*run, "_more"), run).withColumn(
        "copies", F.col("_whole") + (F.col("_place") <= F.col("_more")).cast("bigint"))
