import re
from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from landfall.llm.overlaps import filter_overlaps
from tests.llm.rows import documents_frame, odd_documents

LABELS = "doc_id bigint, quality int, toxic int"


def failed(text, doc_id, rows):
    """The filters that a document fails, straight from their rules."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A"} if len(words) < 50 else set()
    found |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
    found |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else set()
    found |= {"D"} if re.search(r"[#$%&*|]", text) else set()
    smaller = any(i is not None and doc_id is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
    return found | ({"E"} if smaller else set())


def by_hand(rows, labels):
    label = {doc_id: (quality == 1, toxic == 1) for doc_id, quality, toxic in labels}
    parts = defaultdict(list)
    for doc_id, text, source in rows:
        parts[source or ""].append((failed(text or "", doc_id, rows), *label.get(doc_id, (False, False))))
    removals, out = defaultdict(int), {}
    for part, judged in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = judged
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                removals[part, name] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(name in d[0] for d in judged) - len(gone), sum(d[0] == {name} for d in judged),
                    sum(d[1] for d in gone), sum(d[2] for d in gone)]
    return {(part, order, step): (*counts, removals[part, order[step - 1]]) for (part, order, step), counts in out.items()}


def audit(spark, rows, labels):
    found = filter_overlaps(documents_frame(spark, rows), spark.createDataFrame(labels, LABELS), F.col("source")).collect()
    assert len({r[:3] for r in found}) == len(found)
    return {tuple(r[:3]): tuple(r[3:]) for r in found}


def test_every_order_and_part_as_counted_by_hand(spark):
    rows = odd_documents()
    rows += [(400 + k, text, source) for k, (_, text, source) in enumerate(rows[:30])]
    rows += [(500, "ONE TWO $", ""), (501, "word " * 60 + "#", "c"), (502, "ONE TWO $", "b")]
    labels = [(k, int(k % 3 == 0), int(k % 7 == 0)) for k in range(0, 130, 2)] + [(500, None, 1)]
    assert audit(spark, rows, labels) == by_hand(rows, labels)


def test_thousands_of_copies_are_removed_but_for_the_first(spark):
    rows = [(k, "the very same text", "a") for k in range(3000, 0, -1)]
    found = audit(spark, rows, [])
    assert found["a", "EABCD", 1][:3] == (1, 2999, 0) and found["a", "EABCD", 2][:2] == (0, 1)


def test_an_empty_table_has_no_parts(spark):
    assert audit(spark, [], []) == {}
