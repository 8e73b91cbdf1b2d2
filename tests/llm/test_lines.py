import hashlib
from collections import Counter, defaultdict

from landfall.llm.lines import apply_bitmaps, keep_lines, line_keep_bitmaps, pack_bitmap
from tests.llm.rows import documents_frame, odd_documents


def by_hand(rows):
    """Dropped lines and kept text of every row, straight from the rule."""
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    order = lambda doc_id: (doc_id is not None, doc_id or 0)
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(order(doc_id))
    found = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == order(doc_id)]
        found[doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()] += 1
    return found


def cut(spark, rows):
    documents = documents_frame(spark, rows)
    out = apply_bitmaps(documents, line_keep_bitmaps(documents))
    assert set(documents.columns) <= set(out.columns)
    return Counter((r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in out.collect())


def test_matches_the_rule_applied_by_hand(spark):
    rows = odd_documents()
    assert cut(spark, rows) == by_hand(rows)


def test_a_line_in_every_document_stays_only_in_the_first(spark):
    rows = [(k, f"unique line number {k}\nthe very same line", None) for k in range(400, 0, -1)]
    assert cut(spark, rows) == by_hand(rows)


def test_rows_sharing_an_id_never_take_lines_from_each_other(spark):
    rows = [(1, "a line of some length\nfirst", None), (1, "a line of some length\nsecond", None)]
    assert cut(spark, rows) == by_hand(rows)


def test_empty_table(spark):
    assert not cut(spark, [])


def test_bitmap_round_trip():
    assert keep_lines("a\nb\nc", pack_bitmap([True, False, True])) == "a\nc"
