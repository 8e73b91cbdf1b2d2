"""Near-duplicate documents: link those that share most of their word n-grams, and find the groups that links form.

1. Documents with equal shingle sets count as one from here on.
2. Min-hash keys propose groups: two documents at the threshold miss each other with a chance below one in
   a billion, fewer the more alike they are.
3. Each proposed group is searched exactly with a signature tree.  Large groups are cut into blocks;
   documents that their own block doesn't settle are compared with the whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.groups import shuffle_partitions, smallest_reachable, with_first
from landfall.llm.signatures import connect_similar
from landfall.session import keep

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: Documents compared within one block at most.
BLOCK_DOCUMENTS = 4096

_BANDS, _BAND_ROWS = 52, 5  # (1 - 0.8 ** 5) ** 52 < 1.1e-9
_FACTORS = np.random.default_rng(2024).integers(0, 1 << 32, _BANDS * _BAND_ROWS, dtype=np.uint32) | np.uint32(1)
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words_each: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct word n-grams; one for a shorter text, none without words.

    Words are separated by ASCII white space; A-Z count as a-z.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    digest = xxhash.xxh3_64_intdigest
    hashes = np.array([digest(w) for w in words], dtype=np.uint64)
    size = min(words_each, len(words))
    windows = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        windows = _mixed(windows * _MIX[0] + hashes[k : k + len(windows)])
    return np.unique(windows)


def band_keys(tokens: np.ndarray) -> np.ndarray:
    """The set's min-hash keys; similar sets are likely to have one in common."""
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    for k in range(0, len(short), 64):
        np.minimum(least, (short[k : k + 64, None] * _FACTORS).min(axis=0), out=least)
    keys = np.arange(_BANDS, dtype=np.uint64)
    for row in least.reshape(_BANDS, _BAND_ROWS).T:
        keys = _mixed(keys * _MIX[0] + row)
    return keys.view(np.int64)


def _sketches(documents: DataFrame, words_each: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, keys = [], [], []
            for text in batch.column(1).to_pylist():
                tokens = shingles(text, words_each)
                sizes.append(len(tokens))
                prints.append(xxhash.xxh3_128_digest(tokens.tobytes()))
                keys.append(band_keys(tokens) if len(tokens) else np.empty(0, dtype=np.int64))
            halves = np.frombuffer(b"".join(prints), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                 pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "high", "low", "keys"])

    fields = "id bigint, n_shingles bigint, high bigint, low bigint, keys array<bigint>"
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(sketch, fields)


def similar_components(documents: DataFrame, words_each: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT,
                       block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents`` (``doc_id``, ``text``).

    Two documents link when they share at least ``percent`` of the union of their ``words_each``-word shingles (80 or more);
    ``component_id`` is the smallest ``doc_id`` reachable by links.  Texts without words link with nothing.
    Rows that share a ``doc_id`` are one document with the links of all its texts; rows with a null ``doc_id`` have no
    component.
    """
    if percent < 80:
        raise ValueError("the min-hash keys are made for similarities of 80 percent or more")
    sketches = keep(_sketches(documents, words_each))
    known = sketches.where("id is not null and n_shingles > 0")
    copies = keep(with_first(known.select("high", "low", "id"), ["high", "low"], "id", later_only=True)
                  .distinct())
    single = known.join(copies, ["id", "high", "low"], "left_anti")
    proposals = with_first(single.select("id", F.explode("keys").alias("key")), ["key"], "id", later_only=True)
    groups = smallest_reachable(proposals.select(F.col("id").alias("a"), F.col("first").alias("b")))
    links = _links(documents, groups, words_each, percent, block_documents)
    whole = smallest_reachable(links.union(copies.select("id", "first")).toDF("a", "b"))
    rows, found = sketches.alias("s"), whole.alias("w")
    return rows.join(found, F.col("s.id") == F.col("w.id"), "left").select(
        F.col("s.id").alias("doc_id"), "s.n_shingles", F.coalesce("w.component", "s.id").alias("component_id"))


_MEMBERS = "id bigint, other bigint, group bigint, block bigint, settled boolean"


def _links(documents: DataFrame, groups: DataFrame, words_each: int, percent: int, block_documents: int) -> DataFrame:
    """Links (id, other) that connect the similar documents of each proposed group."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, blocks, group, ids, sets = TaskContext.get().partitionId(), 0, None, [], []

        def close() -> pa.RecordBatch:
            labels = connect_similar(sets, percent)
            main = np.bincount(labels).argmax()
            return pa.RecordBatch.from_pydict({
                "id": pa.array(ids, pa.int64()), "other": pa.array([ids[k] for k in labels], pa.int64()),
                "group": pa.array([group] * len(ids), pa.int64()), "block": pa.array([(task << 32) + blocks] * len(ids), pa.int64()),
                "settled": pa.array(labels == main)})

        for batch in batches:
            for now, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if ids and (now != group or len(ids) >= block_documents):
                    yield close()
                    ids, sets, blocks = [], [], blocks + 1
                group = now
                ids.append(doc_id)
                sets.append(shingles(text, words_each))
        if ids:
            yield close()

    texts = documents.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string").alias("text"))
    # Always by shuffle: the groups grow with the documents, so a plan that fits small inputs would not last.
    members = texts.join(groups.hint("merge"), "id").select(F.col("component").alias("group"), "id", "text")
    tasks = shuffle_partitions(documents)
    # Sorted by id as well, so that a group of any size is spread over several tasks.
    placed = members.repartitionByRange(tasks, "group", "id").sortWithinPartitions("group", "id")
    found = keep(placed.mapInArrow(search, _MEMBERS))
    links = found.where("id != other").select("id", "other")
    large = keep(found.groupBy("group").agg(F.count("*").alias("size"), F.min("block").alias("a"), F.max("block").alias("b"))
                 .where("a != b").select("group", F.ceil(F.col("size") / block_documents).alias("parts")))
    if large.isEmpty():
        return links
    return _visits(texts, found, large, links, words_each, percent, block_documents)


def _visits(texts: DataFrame, found: DataFrame, large: DataFrame, links: DataFrame, words_each: int, percent: int,
            block_documents: int) -> DataFrame:
    """``links`` and those between the blocks of ``large`` groups.

    Each block has a main component.  One document of it, and every document outside it, is a guest that is compared
    with all documents of the group.  If main components of a group are still apart then, all their documents are.
    Guests and residents meet in parts of about ``block_documents`` of each, as many as the group's size asks for.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, sets, guests = None, [], [], 0

        def close() -> pa.RecordBatch:
            labels = connect_similar(sets, percent, visitors=guests) if 0 < guests < len(ids) else np.arange(len(ids))
            pairs = [(a, ids[k]) for a, k in zip(ids, labels, strict=True) if a != ids[k]]
            return pa.RecordBatch.from_pydict({"id": pa.array([p[0] for p in pairs], pa.int64()), "other": pa.array([p[1] for p in pairs], pa.int64())})

        for batch in batches:
            for now, resident, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if ids and now != block:
                    yield close()
                    ids, sets, guests = [], [], 0
                block = now
                guests += not resident
                ids.append(doc_id)
                sets.append(shingles(text, words_each))
        if ids:
            yield close()

    members = keep(found.join(large, "group"))

    def visit(guests: DataFrame) -> DataFrame:
        tables = guests.groupBy("group").agg(F.ceil(F.count("*") / block_documents).alias("tables"))
        spot = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
        every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        invited = guests.join(tables, "group").select(
            "id", "group", every("parts").alias("part"), spot("tables").alias("table"), F.lit(False).alias("resident"))
        there = members.join(tables, "group").select(
            "id", "group", spot("parts").alias("part"), every("tables").alias("table"), F.lit(True).alias("resident"))
        meeting = F.struct("group", "part", "table").alias("block")
        rows = invited.union(there).join(texts, "id").select(F.to_json(meeting).alias("block"), "resident", "id", "text")
        placed = rows.repartition(shuffle_partitions(rows), "block").sortWithinPartitions("block", "resident", "id")
        return keep(placed.mapInArrow(compare, "id bigint, other bigint"))

    links = links.union(visit(members.where("not settled or id = other")))
    whole = smallest_reachable(links.toDF("a", "b"))
    mains = members.where("settled").join(whole, "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = mains.groupBy("group").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    unsettled = keep(mains.join(apart, "group").where("component != least").select(*members.columns))
    return links if unsettled.isEmpty() else links.union(visit(unsettled))
