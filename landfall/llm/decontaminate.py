"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words.

Every benchmark item is cut into windows of consecutive words.  The search looks at the last two words
of the current position: a shift table says how far it may jump without missing a window, and
where it may not jump, the few windows that end in the same words are compared word by word.
"""

from __future__ import annotations

import hashlib
import uuid
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import keep

WINDOW_WORDS = 13
#: Last words of a window whose hash picks the windows to compare.
SUFFIX_WORDS = 6
#: Benchmark text sent to the executors at once; a larger benchmark is searched for in several passes.
BLOCK_BYTES = 32 << 20

# Lower-cases A-Z and blanks every ASCII character that is not a letter or digit.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

FOUND = "row bigint, doc_id bigint, n_words bigint, spans array<struct<start: int, stop: int>>, items array<string>"


def split_words(text: str | None) -> list[bytes]:
    """The text's words: runs of ASCII letters and digits and all other non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode().translate(_FOLD).split()


class WindowSearch:
    """Wu-Manber tables for all windows of ``length`` words in ``items`` (id, words), each item being at least that long.

    Keeps every item's words once, and a window as its end among them, so the tables take only a few times the items' text.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], length: int):
        self.length, self.block, self.suffix = length, min(2, length), min(SUFFIX_WORDS, length)
        self.ids = [item_id for item_id, _ in items]
        self.words = [word for _, words in items for word in words]
        stops = list(accumulate(len(words) for _, words in items))
        self.firsts = [0, *stops[:-1]]
        self.mask = (1 << max(10, len(self.words).bit_length())) - 1
        # How far the search may jump after the words with this hash; words that share a hash share the shorter jump.
        self.shifts = bytearray([min(255, length - self.block + 1)]) * (self.mask + 1)
        for first, last in zip(self.firsts, stops, strict=True):
            for stop in range(first + self.block, last + 1):
                key = self._key(self.words, stop, self.block)
                self.shifts[key] = min(self.shifts[key], max(0, first + length - stop))
        ends = np.concatenate([np.arange(first + length, last + 1, dtype=np.int32) for first, last in zip(self.firsts, stops, strict=True)])
        keys = np.fromiter((self._key(self.words, stop, self.suffix) for stop in ends), np.int32, len(ends))
        self.ends = memoryview(ends[keys.argsort()])
        self.buckets = memoryview(np.concatenate([[0], np.bincount(keys, minlength=self.mask + 1).cumsum()]).astype(np.int32))

    def _key(self, words: list[bytes], stop: int, count: int) -> int:
        return hash(tuple(words[stop - count : stop])) & self.mask

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The start of every occurrence, with the items that hold the window."""
        stop, size, shifts, block, mask = self.length, len(words), self.shifts, self.block, self.mask
        while stop <= size:
            shift = shifts[hash(tuple(words[stop - block : stop])) & mask]
            if shift:
                stop += shift
                continue
            bucket = self._key(words, stop, self.suffix)
            first, last = self.buckets[bucket], self.buckets[bucket + 1]
            if first < last:
                here = words[stop - self.length : stop]
                found = {self.ids[bisect_right(self.firsts, end - 1) - 1] for end in self.ends[first:last]
                         if self.words[end - self.length : end] == here}
                if found:
                    yield stop - self.length, found
            stop += 1


def build_searches(items: list[tuple[str, str | None]], window_words: int = WINDOW_WORDS) -> list[WindowSearch]:
    """A search for each window length among ``items`` (id, text); an item shorter than a window is one itself."""
    by_length: dict[int, list] = defaultdict(list)
    known: dict[bytes, bytes] = {}  # keeps each word once
    for item_id, text in items:
        if words := [known.setdefault(word, word) for word in split_words(text)]:
            by_length[min(window_words, len(words))].append((item_id, words))
    return [WindowSearch(own, length) for length, own in by_length.items()]


# The searches that this Python worker built last, by the key of their pass.
_built: dict[str, list[WindowSearch]] = {}


def _searches(key: str, items: Broadcast, window_words: int) -> list[WindowSearch]:
    """The searches for ``items``, built once in each worker."""
    if key not in _built:
        _built.clear()
        _built[key] = build_searches(items.value, window_words)
    return _built[key]


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in lists of about ``block_bytes`` of text, read one after the other."""
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    block, size = [], 0
    for item_id, text in rows.toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(documents: DataFrame, items: list[tuple[str, str]], window_words: int = WINDOW_WORDS) -> DataFrame:
    """Where each document repeats one of ``items``: one row a document, with the columns of :data:`FOUND`.

    ``documents`` has ``row``, a key that comes back as it is, ``doc_id`` and ``text``.
    ``spans`` are the word ranges covered by windows of any item, merged where they meet, and ``items`` the
    ids of the items found.  Null and empty texts have no words and no spans.
    """
    documents = documents.select("row", F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    shared = documents.sparkSession.sparkContext.broadcast(items)
    key = uuid.uuid4().hex

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _searches(key, shared, window_words)
        span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        for batch in batches:
            sizes, spans, found = [], [], []
            for text in batch.column(2).to_pylist():
                words = split_words(text)
                hits, ids = [], set()
                for table in tables:
                    for start, holders in table.search(words):
                        hits.append((start, start + table.length))
                        ids |= holders
                sizes.append(len(words))
                spans.append([{"start": a, "stop": b} for a, b in merge_spans(hits)])
                found.append(sorted(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(spans, span),
                 pa.array(found, pa.list_(pa.string()))],
                names=["row", "doc_id", "n_words", "spans", "items"])

    return documents.mapInArrow(search, FOUND)


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` in order, those that overlap or touch made one."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


VERDICTS = "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"


def contamination(documents: DataFrame, benchmark: DataFrame, words_per_hit: int = 20,
                  window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row a document: how many of its words repeat ``benchmark`` passages, and whether that is too many.

    A document is contaminated when at least one in ``words_per_hit`` of its words lies in a passage of
    ``window_words`` consecutive words of an item (or in a whole shorter item).  ``items_sha256`` is the digest of the
    sorted ids of the items found, joined by commas.  Items without id or text are passed over.  A benchmark
    larger than ``block_bytes`` takes several passes over the documents, which are written to the checkpoint folder for that.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    blocks = benchmark_blocks(benchmark, block_bytes)
    first, second = next(blocks, []), next(blocks, None)
    if second is None:
        found = find_passages(rows, first, window_words)
    else:
        # Written once, so that every pass sees the same keys: ids may be null or repeated.
        rows = keep(rows)
        found = find_passages(rows, first, window_words)
        for items in chain([second], blocks):
            found = found.unionByName(find_passages(rows, items, window_words))
        found = found.groupBy("row").agg(
            F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [sum(b - a for a, b in merge_spans([(s["start"], s["stop"]) for s in spans]))
                    for spans in batch["spans"].to_pylist()]
            items = [sorted(x) for x in batch["items"].to_pylist()]
            bad = [hit > 0 and words_per_hit * hit >= size for hit, size in zip(hits, batch["n_words"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_words"], pa.array(hits, pa.int64()), pa.array(map(len, items), pa.int64()),
                 pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items], pa.string()),
                 pa.array(bad, pa.bool_())],
                names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    return found.mapInArrow(judge, VERDICTS)
