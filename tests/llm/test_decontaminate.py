import hashlib
import random
import re
import tracemalloc
from collections import Counter

from landfall.llm.decontaminate import build_searches, contamination, merge_spans, split_words
from tests.llm.rows import documents_frame, odd_documents, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def by_hand(documents, benchmark):
    fold = lambda text: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = {}
    for item_id, text in benchmark:
        words = fold(text)
        size = min(13, len(words))
        if words and item_id is not None:
            items[str(item_id)] = (size, {tuple(words[k : k + size]) for k in range(len(words) - size + 1)})
    found = Counter()
    for doc_id, text, *_ in documents:
        words = fold(text)
        hit, ids = set(), []
        for item_id, (size, windows) in items.items():
            starts = [k for k in range(len(words) - size + 1) if tuple(words[k : k + size]) in windows]
            hit.update(k + j for k in starts for j in range(size))
            ids += [item_id] if starts else []
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        found[doc_id, len(words), len(hit), len(ids), digest, bool(hit) and 20 * len(hit) >= len(words)] += 1
    return found


def test_matches_a_plain_search(spark):
    rng = random.Random(5)
    benchmark = [(k, sentence(rng, rng.choice([1, 2, 3, 12, 13, 14, 30]))) for k in range(30)]
    benchmark += [(100, None), (101, ""), (102, benchmark[3][1]), (None, "river stone"), (103, "zebra"), (104, "ÉÀ-éà")]
    documents = odd_documents(rows=60)
    for k, (_, text) in enumerate(benchmark[:30]):
        documents.append((500 + k, f"Intro {text.upper()}! " + sentence(rng, 40 * (k % 12)), None))
    frame = spark.createDataFrame(benchmark, "item_id bigint, text string")
    table = documents_frame(spark, documents)
    assert Counter(map(tuple, contamination(table, frame).collect())) == by_hand(documents, benchmark)

    documents += [(None, documents[-1][1], None), (None, "nothing to find", None)]
    in_passes = contamination(documents_frame(spark, documents), frame, block_bytes=300)
    assert Counter(map(tuple, in_passes.collect())) == by_hand(documents, benchmark)


def test_empty_tables(spark):
    documents = documents_frame(spark, [(1, "some text", None)])
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [r.contaminated for r in contamination(documents, none).collect()] == [False]
    assert contamination(documents.limit(0), none).collect() == []


def test_search_skips_without_missing_overlapping_windows():
    (search,) = build_searches([("i", "a b a b a")], window_words=3)
    assert [start for start, _ in search.search(split_words("a b a b a b"))] == [0, 1, 2, 3]
    assert merge_spans([(4, 6), (0, 3), (2, 4)]) == [(0, 6)]


def test_tables_stay_small_beside_the_text():
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(3000)]
    items = [(str(k), " ".join(rng.choices(words, k=200))) for k in range(1000)]
    tracemalloc.start()
    searches = build_searches(items)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(searches) == 1 and peak < 15 * sum(len(text) for _, text in items)
