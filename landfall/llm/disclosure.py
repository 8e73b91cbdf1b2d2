"""Find personal data, and the words that give it away.

E-mail and IP addresses, card and phone numbers are protected entities, found by their form.  Masking them is not enough if a word
beside one is seen with hardly anything else: whoever reads the word can tell the entity.  How much a word reveals is estimated
from the whole corpus.  With ``p`` the share of the word's documents in which it stands near the entity, the word leaves
``-log2(p)`` bits of doubt; the rest of the entity's information is disclosed.  Words that leave little doubt are
replaced by something more general, those that leave hardly any are removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.groups import same
from landfall.llm.lines import text_version
from landfall.session import keep

KINDS = ("email", "ip", "card", "phone")

#: Words that leave at most so many bits of doubt about an entity are generalised, or removed.
GENERALISE_BITS, REMOVE_BITS = 1.0, 0.25
#: Words are near an entity if at most so many others lie between.
WINDOW = 10
#: A word must be seen near an entity in so many different surroundings; copies of a passage count once.
MIN_CONTEXTS = 3

_HELD_TERMS = 500_000  # distinct words that a task counts before it passes them on

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_TERM = re.compile(r"[^\W_]{3,}")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    """E-mail addresses, found from their @ outwards, so that long runs of letters cost no more than other text."""
    done, at = 0, text.find("@")
    while at >= 0:
        before, domain = text[done:at], _DOMAIN.match(text, at + 1)
        start = done + len(before.rstrip(_LOCAL))
        if start < at and domain:
            yield "email", start, domain.end()
        # What comes before this @ can't belong to a later address.
        done = domain.end() if start < at and domain else at + 1
        at = text.find("@", done)


def _ips(text: str) -> Iterator[Span]:
    for run in _DOTTED.finditer(text):
        parts = run[0].split(".")
        start = run.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield "ip", start, end
            start = end + 1


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def personal_spans(text: str) -> list[Span]:
    """Kind, start and end (exclusive, in code points) of all personal data in ``text``, in the order of :data:`KINDS`, then by start."""
    found = [*_emails(text), *_ips(text)]
    for run in _DIGITS.finditer(text):
        digits = _NOT_DIGIT.sub("", run[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *run.span()))
    for run in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", run[0])) <= 15:
            found.append(("phone", *run.span()))
    return found


def _entity(text: str, span: Span) -> int:
    """A number for the person's datum that is written at ``span``, whatever its spelling."""
    kind, start, end = span
    value = text[start:end].lower() if kind in ("email", "ip") else _NOT_DIGIT.sub("", text[start:end])
    return xxhash.xxh3_64_intdigest(f"{kind}:{value}") >> 1


def surroundings(text: str, spans: list[Span], window: int = WINDOW) -> tuple[set[tuple[int, str, int]], dict[str, list[tuple[int, int]]]]:
    """The words near each span as (entity, word, surroundings), and where in the text each of these words stands."""
    taken = sorted((start, end) for _, start, end in spans)
    starts = [start for start, _ in taken]
    reach = 0
    ends = [reach := max(reach, end) for _, end in taken]
    words = []
    for word in _TERM.finditer(text):
        before = bisect_left(starts, word.end())
        if not before or ends[before - 1] <= word.start():
            words.append((word.start(), word.end(), word[0].lower()))
    places = [start for start, _, _ in words]
    near = set()
    for span in spans:
        middle = bisect_left(places, span[1])
        close = [word for _, _, word in words[max(0, middle - window):middle + window]]
        context = xxhash.xxh3_64_intdigest(" ".join(close)) >> 1
        near |= {(_entity(text, span), word, context) for word in close}
    wanted, found = {word for _, word, _ in near}, {}
    for start, end, word in words:
        if word in wanted:
            found.setdefault(word, []).append((start, end))
    return near, found


def _document_counts(texts: DataFrame) -> DataFrame:
    """``term`` and ``documents``, the number of texts that hold the word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                              names=["term", "documents"])
            found.clear()
            return rows

        for batch in batches:
            for text in batch["text"]:
                found.update({word.lower() for word in set(_TERM.findall(text.as_py()))})
                if len(found) > _HELD_TERMS:
                    yield counted()
        yield counted()

    return texts.select("text").mapInArrow(count, "term string, documents bigint").groupBy("term").agg(F.sum("documents").alias("documents"))


def _texts(documents: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.col("doc_id").cast("bigint").alias("id"), text_version(text).alias("version"), text.alias("text"))


_NEAR = "id bigint, version bigint, entity bigint, term string, context bigint, places array<struct<start: bigint, end: bigint>>"


def revealing_terms(documents: DataFrame, window: int = WINDOW, min_contexts: int = MIN_CONTEXTS, bits: float = GENERALISE_BITS) -> DataFrame:
    """Where words stand that leave at most ``bits`` of doubt about personal data near them.

    Reads ``doc_id`` and ``text``.  Returns ``id``, ``version`` (of the text), ``term``, ``doubt`` in bits and ``places``, all the word's
    occurrences in that document.  Only documents that hold the entity itself are touched.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, version, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                spans = personal_spans(text)
                if spans:
                    near, found = surroundings(text, spans, window)
                    rows += [(doc_id, version, *pair, None) for pair in near]
                    rows += [(doc_id, version, None, term, None, [{"start": s, "end": e} for s, e in at]) for term, at in found.items()]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["id", "version", "entity", "term", "context", "places"])

    texts = _texts(documents)
    seen = keep(texts.mapInArrow(look, _NEAR))
    near = seen.where("entity IS NOT NULL").drop("places")
    # Counted in steps that all combine rows before the shuffle, so an entity in a third of all documents is no burden.
    together = near.groupBy("entity", "term", "context", "id", "version").agg(F.count("*").alias("n")).groupBy(
        "entity", "term", "context").agg(F.sum("n").alias("n")).groupBy("entity", "term").agg(
        F.sum("n").alias("together"), F.count("*").alias("contexts")).where(F.col("contexts") >= min_contexts)
    doubt = F.greatest(F.log2(F.col("documents") / F.col("together")), F.lit(0.0))
    telling = keep(together.join(_document_counts(texts), "term").withColumn("doubt", doubt).where(F.col("doubt") <= bits).select(
        "entity", "term", "doubt"))
    named = near.join(telling, ["entity", "term"]).groupBy("id", "version", "term").agg(F.min("doubt").alias("doubt")).alias("n")
    placed = seen.where("entity IS NULL").dropDuplicates(["id", "version", "term"]).alias("p")
    alike = same(F.col("n.id"), F.col("p.id")) & (F.col("n.version") == F.col("p.version")) & (F.col("n.term") == F.col("p.term"))
    return named.join(placed, alike).select("n.*", "p.places")


def find_disclosures(documents: DataFrame, window: int = WINDOW, min_contexts: int = MIN_CONTEXTS,
                     generalise_bits: float = GENERALISE_BITS, remove_bits: float = REMOVE_BITS) -> DataFrame:
    """All spans of ``documents`` to mask: ``doc_id``, ``version`` (of the text), ``personal`` and ``terms``.

    Both are lists of ``kind``, ``start`` and ``end`` (code points, end exclusive).  ``personal`` has the kinds of :data:`KINDS`; ``terms``
    has the words that give such data away, as ``generalised`` or ``removed``.  There is one row per document, repeated rows
    included; those that share id and text are judged alike.  Null and empty texts have no spans.
    """
    span = "array<struct<kind: string, start: bigint, end: bigint>>"

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in personal_spans(t)] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["version"], pa.array(found, kind)], names=["id", "version", "personal"])

    d = _texts(documents).mapInArrow(spans, f"id bigint, version bigint, personal {span}").alias("d")
    kind = F.when(F.col("doubt") <= remove_bits, "removed").otherwise("generalised").alias("kind")
    place = F.explode("places").alias("place")
    terms = revealing_terms(documents, window, min_contexts, max(generalise_bits, remove_bits)).select("id", "version", kind, place)
    t = terms.groupBy("id", "version").agg(F.array_sort(F.collect_list(F.struct("kind", "place.start", "place.end"))).alias("terms")).alias("t")
    joined = d.join(t, same(F.col("d.id"), F.col("t.id")) & (F.col("d.version") == F.col("t.version")), "left")
    return joined.select(F.col("d.id").alias("doc_id"), "d.version", "personal", F.coalesce("terms", F.array().cast(span)).alias("terms"))


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with personal data and generalised words replaced by what they are, and removed words left out.

    Of overlapping spans the one that begins first is replaced, and what sticks out of it of the others goes with it.
    """
    out, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= done:
            word = text[start:end]
            general = "number" if word.isdigit() else "name" if word[:1].isupper() else "word"
            out += [text[done:start], "" if kind == "removed" else f"[{general if kind == 'generalised' else kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def sanitise(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with everything masked in ``text`` that :func:`find_disclosures` finds; every other column as it was."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        pairs = zip(texts, spans, strict=True)
        return pd.Series([None if t is None else masked(t, [(s["kind"], s["start"], s["end"]) for s in found]) for t, found in pairs], dtype=object)

    found = find_disclosures(documents, **options).select("doc_id", "version", F.concat("personal", "terms").alias("spans"))
    m = found.where(F.size("spans") > 0).dropDuplicates(["doc_id", "version"]).alias("m")
    r = documents.select(F.struct("*").alias("row")).alias("r")
    version = text_version(F.coalesce(F.col("r.row.text"), F.lit("")))
    joined = r.join(m, same(F.col("r.row.doc_id"), F.col("m.doc_id")) & (version == F.col("m.version")), "left")
    marked, text = F.col("m.spans").isNotNull(), F.col("r.row.text")
    clean = F.when(marked, mask(F.when(marked, text), F.coalesce("m.spans", F.array()))).otherwise(text)
    return joined.select(*[(clean if c == "text" else F.col(f"r.row.`{c}`")).alias(c) for c in documents.columns])
