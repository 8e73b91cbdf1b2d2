"""Drop lines that other documents hold too: boilerplate, licence lines, shared passages.

Every line long enough to matter is reduced to a 128-bit hash of its trimmed, lower-cased form.  The
hashes are range-partitioned and sorted by (hash, document, position); a stream over each partition
finds the first document of every hash, and all later documents lose the line.  What comes back
is one compressed bitmap per document, not text, so the decision can be stored, combined or applied later.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.groups import same, with_first
from landfall.session import keep

MIN_CHARS = 10

_LINES = "id bigint, version bigint, n_lines int, position int, high bigint, low bigint"
_BITMAPS = "id bigint, version bigint, n_lines bigint, n_dropped bigint, keep binary"
_SPACE = b" \t\n\x0b\x0c\r"


def text_version(text: Column) -> Column:
    """A 64-bit fingerprint that tells apart rows that share an id but not their text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)


def pack_bitmap(kept: np.ndarray) -> bytes:
    """A compressed bitmap with one bit per line, set where the line stays."""
    return zlib.compress(np.packbits(kept).tobytes(), 1)


def unpack_bitmap(packed: bytes, n_lines: int) -> np.ndarray:
    """The inverse of :func:`pack_bitmap`."""
    return np.unpackbits(np.frombuffer(zlib.decompress(packed), dtype=np.uint8), count=n_lines).astype(bool)


def keep_lines(text: str, packed: bytes) -> str:
    """The lines of ``text`` that its bitmap keeps, joined by newlines."""
    lines = text.split("\n")
    return "\n".join(np.array(lines, dtype=object)[unpack_bitmap(packed, len(lines))])


def line_keep_bitmaps(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Which lines of each document stay, for the documents that lose any.

    Reads columns ``doc_id`` and ``text``.  A line is compared without the white space around it and
    without regard to the case of A-Z; lines of fewer than ``min_chars`` characters always stay.  A
    line found in several documents stays only in the one with the smallest ``doc_id``, there as
    often as it occurs.

    Returns ``id``, ``version`` (of the text, see :func:`text_version`), ``n_lines``, ``n_dropped``
    and ``keep``, the compressed bitmap.  Null or empty texts have one empty line, which stays.  A
    null ``doc_id`` counts as the smallest.  Rows that share a ``doc_id`` are one document: they never
    take lines from each other, and each text gets its own bitmap.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, sizes, positions, digests = [], [], [], []
            for row, text in enumerate(batch.column(2).to_pylist()):
                found = text.encode().split(b"\n")
                for position, line in enumerate(found):
                    key = line.strip(_SPACE).lower()
                    if _long_enough(key, min_chars):
                        owners.append(row)
                        sizes.append(len(found))
                        positions.append(position)
                        digests.append(xxhash.xxh3_128_digest(key))
            halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
            owner = pa.array(owners, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(sizes, pa.int32()),
                 pa.array(positions, pa.int32()), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                names=["id", "version", "n_lines", "position", "high", "low"],
            )

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for n_lines, dropped in zip(batch["n_lines"].to_pylist(), batch["dropped"].to_pylist(), strict=True):
                kept = np.ones(n_lines, dtype=bool)
                kept[dropped] = False
                packed.append(pack_bitmap(kept))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["version"], batch["n_lines"], batch["n_dropped"], pa.array(packed, pa.binary())],
                names=["id", "version", "n_lines", "n_dropped", "keep"],
            )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("id"), text_version(text).alias("version"), text)
    later = with_first(keep(texts.mapInArrow(hashed, _LINES)), ["high", "low"], "id", later_only=True)
    dropped = later.groupBy("id", "version").agg(
        F.max("n_lines").cast("bigint").alias("n_lines"), F.collect_set("position").alias("dropped")
    )
    return dropped.withColumn("n_dropped", F.size("dropped").cast("bigint")).mapInArrow(bitmaps, _BITMAPS)


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``documents`` with ``text`` cut to the lines that ``bitmaps`` keep; every other column as it was.

    Adds ``n_lines`` (before the cut) and ``n_dropped``.  Documents without a bitmap keep their text; a
    null text stays null when nothing is dropped.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, packed: pd.Series) -> pd.Series:
        pairs = zip(texts, packed, strict=True)
        return pd.Series([None if keep is None else keep_lines(text, keep) for text, keep in pairs], dtype=object)

    names = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    r, m = documents.withColumn("_version", text_version(F.col("text"))).alias("r"), bitmaps.alias("m")
    joined = r.join(m, same(F.col("r.doc_id"), F.col("m.id")) & (F.col("r._version") == F.col("m.version")), "left")
    marked = F.col("m.keep").isNotNull()
    # Only the texts that lose lines go through Python.
    text = F.when(marked, cut(F.when(marked, F.col("r.text")), "m.keep")).otherwise(F.col("r.text"))
    newlines = F.length("r.text") - F.length(F.replace(F.col("r.text"), F.lit("\n"), F.lit("")))
    return joined.select(
        *[(text if n == "text" else F.col(f"r.`{n}`")).alias(n) for n in names],
        F.coalesce(F.col("m.n_lines"), newlines + 1, F.lit(1)).cast("bigint").alias("n_lines"),
        F.coalesce(F.col("m.n_dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )
