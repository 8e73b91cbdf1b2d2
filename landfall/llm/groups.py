"""Per-group results for groups of any size: no task ever needs a whole group.

Rows are range-partitioned by the group's key *and* the order column, so one key that holds a third
of all rows is spread over a third of the partitions.  Each partition streams its sorted rows; what
a group needs from the partitions before it travels as one small row per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.session import keep


def shuffle_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_starts(columns: list[pa.Array]) -> np.ndarray:
    """For rows sorted by ``columns``, whether each row begins a new group (the first row always does)."""
    n = len(columns[0])
    starts = np.zeros(n, dtype=bool)
    if n:
        starts[0] = True
        for column in columns:
            starts[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return starts


def with_first(df: DataFrame, keys: list[str], order: str, first: str = "first", later_only: bool = False) -> DataFrame:
    """``df`` with the smallest ``order`` value among the rows that share ``keys``, in column ``first``.

    ``keys`` must hold no nulls; a null ``order`` value counts as the smallest.  Every row comes
    back once, repeated rows included.  With ``later_only``, the rows that hold the smallest value themselves are
    left out, which for mostly unique keys is nearly all of them.  The result is written to the checkpoint folder.
    """
    schema = T.StructType(
        [*df.schema.fields, T.StructField(first, df.schema[order].dataType), T.StructField("_task", T.IntegerType()),
         T.StructField("_kind", T.ByteType())]
    )
    names = df.columns

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # _kind: 0 a settled row, 1 a row of the task's leading group, which may have begun in an
        # earlier task, 2 the task's first row and 3 its last row again, to join the tasks up.
        task = TaskContext.get().partitionId()
        last, last_first, leading, tail = None, None, True, None

        def out(columns: list[pa.Array], firsts: pa.Array, kinds: np.ndarray) -> pa.RecordBatch:
            ends = [firsts, pa.array(np.full(len(kinds), task, dtype=np.int32)), pa.array(kinds)]
            return pa.RecordBatch.from_arrays([*columns, *ends], names=[*names, first, "_task", "_kind"])

        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            key_columns = [batch.column(k) for k in keys]
            starts = group_starts(key_columns)
            now = tuple(c[0].as_py() for c in key_columns)
            goes_on = last == now
            begin = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
            firsts = batch.column(order).take(pa.array(begin))
            head = begin == 0
            if goes_on:
                firsts = pc.if_else(pa.array(head), pa.scalar(last_first, type=firsts.type), firsts)
            open_rows = head & (leading and (goes_on or last is None))
            if last is None:
                yield out([c[:1] for c in batch.columns], firsts[:1], np.array([2], dtype=np.int8))
            if later_only:
                own = batch.column(order)
                alike = pc.or_(pc.fill_null(pc.equal(own, firsts), False), pc.and_(pc.is_null(own), pc.is_null(firsts)))
                wanted = open_rows | ~alike.to_numpy(zero_copy_only=False)
                chosen = pa.array(wanted)
                yield out([c.filter(chosen) for c in batch.columns], firsts.filter(chosen), open_rows[wanted].astype(np.int8))
            else:
                yield out(batch.columns, firsts, open_rows.astype(np.int8))
            leading = bool(open_rows[-1])
            last, last_first = tuple(c[-1].as_py() for c in key_columns), firsts[-1].as_py()
            tail = ([c[-1:] for c in batch.columns], firsts[-1:])
        if tail:
            yield out(*tail, np.array([3], dtype=np.int8))

    ranged = df.repartitionByRange(shuffle_partitions(df), *keys, order).sortWithinPartitions(*keys, order)
    filled = keep(ranged.mapInArrow(fill, schema))
    # One first and one last row per task: bounded by the number of partitions, whatever the rows.
    ends = filled.where("_kind >= 2").select("_task", "_kind", first, *keys).collect()
    by_task = sorted(ends, key=lambda r: (r["_task"], r["_kind"]))
    carried, before = [], None
    for row in by_task:
        key = tuple(row[k] for k in keys)
        if row["_kind"] == 2:
            opening = key
            found = before[1] if before and before[0] == key else row[first]
            carried.append((row["_task"], found))
        else:
            before = (key, carried[-1][1] if key == opening else row[first])
    rows = filled.where("_kind < 2")
    if not carried:
        return rows.select(*names, first)
    fields = T.StructType([T.StructField("_task", T.IntegerType()), T.StructField("_carried", df.schema[order].dataType)])
    tasks = F.broadcast(df.sparkSession.createDataFrame(carried, fields))
    settled = F.when(F.col("_kind") == 1, F.col("_carried")).otherwise(F.col(first))
    found = rows.join(tasks, "_task", "left").select(*names, settled.alias(first))
    return found.where(~same(F.col(order), F.col(first))) if later_only else found


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges`` (columns ``a``, ``b``): the smallest id it reaches.

    Alternates two contractions until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours.  Each keeps the number of edges at most as it was, and
    the number of rounds grows with the logarithm of the longest chain.  Nodes with any number of
    edges are fine, since neighbours are only ever compared with the smallest of them.
    """
    def state(stars: DataFrame) -> tuple:
        mixed = F.sum(F.shiftright(F.xxhash64("a", "b"), 20))
        return tuple(stars.agg(F.count("*"), mixed).first())

    a, b = F.col("a"), F.col("b")
    stars = keep(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = state(stars)
    while seen[0]:
        both = stars.select("a", "b").union(stars.select(b.alias("a"), a.alias("b")))
        large = with_first(both, ["a"], "b", "least")
        handed = large.where(b > a).select(b.alias("a"), F.least("least", "a").alias("b")).where(a != b).distinct()
        small = with_first(handed, ["a"], "b", "least")
        pairs = F.explode(F.array(F.struct(a.alias("a"), F.col("least").alias("b")),
                                  F.struct(b.alias("a"), F.col("least").alias("b"))))
        stars = keep(small.select(pairs.alias("e")).select("e.*").where(a != b).distinct())
        now = state(stars)
        if now == seen:
            break
        seen = now
    roots = stars.select(b.alias("id")).distinct()
    return stars.select(a.alias("id"), b.alias("component")).union(roots.select("id", F.col("id").alias("component")))


def same(left: Column, right: Column) -> Column:
    """Equality that also matches null with null, for joining rows whose ids may be null."""
    return left.eqNullSafe(right)
