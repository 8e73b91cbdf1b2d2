"""Group spelling variants: words one edit apart, the rarer ones pointing to a form that is written far more often.

Words are compared in blocks.  A block holds the words with equal numbers of letters from each of six classes, so also of
equal length; one edit leads to the same block or to a neighbouring one.  For two blocks, one matrix product of letter counts gives
the squared distances of all their pairs.  A distance of at most two leaves few pairs, whose edits are then checked.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.groups import group_starts, shuffle_partitions
from landfall.session import keep

MIN_LETTERS = 5
MIN_COUNT = 3
#: A word's form must be written at least this many times as often.
DOMINANCE = 2

CLASSES = 6
#: Larger blocks are cut into chunks of about so many words, each compared with its neighbours on its own.
BLOCK_WORDS = 4096

_SLICE = 1024  # words compared with a chunk at once
_HELD_WORDS = 500_000  # distinct words that a task counts before it passes them on

# All letters lie in Latin-1, so a word is kept as one byte a letter.  bytes.lower() changes A-Z only.
_RUN = re.compile(rb"[a-z\xc0-\xff]+")
_LETTERS = np.r_[97:123, 192:256]

_OWN, _SAME_LENGTH, _SHORTER = 0, 1, 2


def word_counts(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` (in Latin-1) and ``n``, how often it occurs in all texts together.

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.  Null texts have none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            rows = [(w, n) for w, n in found.items() if len(w) >= min_letters]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.binary()), pa.array([n for _, n in rows], pa.int64())],
                                              names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update(_RUN.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(found) > _HELD_WORDS:
                    yield counted()
        yield counted()

    counts = documents.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _bytes_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All letters of ``words`` in one row, and where each word begins and ends."""
    words = words.cast(pa.binary())
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, dtype=np.int32)[words.offset:words.offset + len(words) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def _binary(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int64) * width
    return pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)]).cast(pa.binary())


def _class_counts(words: pa.Array) -> np.ndarray:
    """How many letters of each class every word has."""
    letters, ends = _bytes_of(words)
    row = np.repeat(np.arange(len(words)), np.diff(ends))
    found = np.bincount(row * CLASSES + letters % CLASSES, minlength=CLASSES * len(words))
    return found.reshape(-1, CLASSES).astype(np.int32)


def _steps() -> list[tuple[np.ndarray, int]]:
    """From a block to itself and to its neighbours, each pair of blocks once, with the role that its words play there."""
    unit = np.eye(CLASSES, dtype=np.int32)
    swaps = [(unit[a] - unit[b], _SAME_LENGTH) for a, b in combinations(range(CLASSES), 2)]
    return [(0 * unit[0], _OWN), *swaps, *((u, _SHORTER) for u in unit)]


def _mixed(blocks: np.ndarray) -> np.ndarray:
    """A number for each block by which large ones are looked up; small ones that share it are cut up too, which does no harm."""
    return blocks.astype(np.int64) @ np.array([982_451_653 ** k % (1 << 61) for k in range(1, CLASSES + 1)], dtype=np.int64)


def _visits(words: DataFrame, block_words: int) -> DataFrame:
    """Every word once in its own block, and once in each chunk of a block where words one edit away may lie."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _binary(_class_counts(batch["word"]))], names=["word", "n", "place", "block"])

    place = F.pmod(F.xxhash64("word"), F.lit(1 << 30)).cast("int").alias("place")
    blocks = keep(words.select("word", "n", place).mapInArrow(placed, "word binary, n bigint, place int, block binary"))
    # At most one row per ``block_words`` words of the vocabulary.
    large = {int(_mixed(np.frombuffer(r["block"], dtype=np.int32)[None, :])[0]): math.ceil(r["count"] / block_words)
             for r in blocks.groupBy("block").count().where(F.col("count") > block_words).collect()}
    known = np.array(sorted(large), dtype=np.int64)
    cuts = np.array([large[k] for k in known], dtype=np.int64)

    def chunks_of(target: np.ndarray) -> np.ndarray:
        if not len(known):
            return np.ones(len(target), dtype=np.int64)
        mixed = _mixed(target)
        at = np.minimum(np.searchsorted(known, mixed), len(known) - 1)
        return np.where(known[at] == mixed, cuts[at], 1)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.frombuffer(b"".join(batch["block"].to_pylist()), dtype=np.int32).reshape(-1, CLASSES)
            place = batch["place"].to_numpy()
            for step, role in _steps():
                target = own + step
                rows = np.flatnonzero((target >= 0).all(axis=1))
                chunks = chunks_of(target[rows])
                # In its own block a word belongs to one chunk and visits those after it.
                first = place[rows] % chunks if role == _OWN else np.zeros(len(rows), dtype=np.int64)
                times = chunks - first
                rows, first = np.repeat(rows, times), np.repeat(first, times)
                nth = np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times)
                roles = np.where((nth == 0) | (role != _OWN), role, _SAME_LENGTH).astype(np.int8)
                yield pa.RecordBatch.from_arrays(
                    [_binary(target[rows]), pa.array((first + nth).astype(np.int32)), pa.array(roles), batch["word"].take(pa.array(rows)),
                     batch["n"].take(pa.array(rows))], names=["block", "chunk", "role", "word", "n"])

    return blocks.mapInArrow(spread, "block binary, chunk int, role tinyint, word binary, n bigint")


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` and ``b``, row by row, differ by one letter replaced, or inserted if those of ``b`` are a letter longer."""
    length = a.shape[1]
    if b.shape[1] == length:
        return (a != b).sum(axis=1) == 1
    columns = np.arange(length)
    ahead = np.where(a != b[:, :length], columns, length).min(axis=1, initial=length)  # letters alike from the left
    last = np.where(a != b[:, 1:], columns, -1).max(axis=1, initial=-1)  # the last letter unlike, counted from the right
    return last < ahead


class _Words:
    """Words of one length in order, the most frequent first, with their letters and letter counts."""

    def __init__(self, words: pa.Array, n: np.ndarray):
        letters, ends = _bytes_of(words)
        self.n, self.letters = n, letters.reshape(len(n), -1)
        rows = np.arange(len(n))[:, None] * 256 + self.letters
        counts = np.bincount(rows.ravel(), minlength=256 * len(n)).reshape(-1, 256)[:, _LETTERS]
        # Squared counts of words up to this length stay exact in single precision.
        self.counts = counts.astype(np.float32 if self.letters.shape[1] < 2000 else np.float64)
        self.norms = (self.counts * self.counts).sum(axis=1)

    def near(self, other: "_Words", start: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places, here from ``start`` on and in ``other``, of words one edit apart; words here are no longer than there."""
        part = slice(start, start + _SLICE)
        distances = self.norms[part, None] + other.norms - 2 * (self.counts[part] @ other.counts.T)
        i, j = np.nonzero(distances < 2.5)
        i += start
        fits = [one_edit_apart(self.letters[i[k:k + _SLICE * 64]], other.letters[j[k:k + _SLICE * 64]]) for k in range(0, len(i), _SLICE * 64)]
        fits = np.concatenate(fits) if fits else np.zeros(0, dtype=bool)
        return i[fits], j[fits]


def _tally(pairs: tuple[np.ndarray, np.ndarray], words: _Words, others: _Words) -> pa.RecordBatch:
    """For each word in ``pairs``, how many near words it has there and the most frequent of them, the one earliest in ``others``."""
    order = np.lexsort(pairs[::-1])
    word, other = pairs[0][order], pairs[1][order]
    first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if len(word) else np.zeros(0, dtype=np.int64)
    near, best = np.diff(np.r_[first, len(word)]), other[first]
    return pa.RecordBatch.from_arrays([_binary(words.letters[word[first]]), pa.array(near.astype(np.int64)), pa.array(others.n[best]),
                                       _binary(others.letters[best])], names=["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """For each of the ``words`` with near words: ``n_near``, and the most frequent one as ``form`` with its ``form_n``.

    Near words differ by one letter inserted, deleted or replaced.  ``words`` has ``word`` and ``n``; every word is there once.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, pieces, chunk = None, [], None

        def settled() -> Iterator[pa.RecordBatch]:
            """Close the chunk's own words and compare them with each other."""
            nonlocal chunk, pieces
            if pieces:
                chunk = _Words(pa.concat_arrays([w for w, _ in pieces]), np.concatenate([n for _, n in pieces]))
                pieces = []
                for start in range(0, len(chunk.n), _SLICE):
                    i, j = chunk.near(chunk, start)
                    if len(i):
                        yield _tally((i, j), chunk, chunk)

        for batch in batches:
            starts = np.flatnonzero(group_starts([batch[c] for c in ("block", "chunk", "role")]))
            n = batch["n"].to_numpy()
            for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
                at, role = (batch["block"][start].as_py(), batch["chunk"][start].as_py()), batch["role"][start].as_py()
                if at != here:
                    yield from settled()
                    here, chunk = at, None
                part = batch["word"].slice(start, end - start), n[start:end]
                if role == _OWN:
                    pieces.append(part)
                    continue
                yield from settled()
                if chunk is None:  # no word lies in this neighbouring block
                    continue
                visitors = _Words(*part)
                for k in range(0, len(visitors.n), _SLICE):
                    i, j = visitors.near(chunk, k)
                    if len(i):
                        yield _tally((i, j), visitors, chunk)
                        yield _tally((j, i), chunk, visitors)
        yield from settled()

    visits = _visits(words, block_words)
    ordered = visits.repartition(shuffle_partitions(words), "block", "chunk").sortWithinPartitions(
        "block", "chunk", "role", F.desc("n"), "word")
    found = ordered.mapInArrow(compare, "word binary, n_near bigint, form_n bigint, form binary")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.rank")).alias("form_n"), F.col("best.form").alias("form"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where each word ends that follows ``form`` after ``form``; forms never lead back."""
    paths = keep(forms.select("word", F.col("form").alias("root")))
    while True:
        # Each round doubles the steps behind a path.  A form is far more frequent than its word, so there are few rounds.
        onward = paths.select(F.col("word").alias("stop"), F.col("root").alias("next"))
        longer = keep(paths.join(onward, F.col("root") == F.col("stop"), "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        paths = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return paths


def spelling_variants(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      dominance: float = DOMINANCE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every word of the texts with the form that it is probably a variant of.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  Words have at least ``min_letters`` letters and occur
    ``min_count`` times.  A word's form is its most frequent near word (of equals the first in code-point order), if that occurs
    at least ``dominance`` (more than 1) times as often; ``root`` follows the forms to the last.  Null texts have no words,
    repeated rows count each time, and without words there are no rows.
    """
    words = keep(word_counts(documents, min_letters, min_count))
    near = near_words(words, block_words)
    found = keep(words.join(near, "word", "left").withColumn("named", F.coalesce(F.col("form_n") >= dominance * F.col("n"), F.lit(False))))
    formed = found.join(_roots(found.where("named")), "word", "left")
    text = lambda name: F.decode(name, "ISO-8859-1")
    named = lambda value: F.when(F.col("named"), value)
    return formed.select(
        text("word").alias("word"), named(text("form")).alias("form"), text(F.coalesce("root", "word")).alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), named(F.col("form_n")).alias("form_n"))
