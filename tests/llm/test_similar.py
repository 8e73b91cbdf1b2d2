import random
from itertools import combinations

import numpy as np
import pytest

from landfall.llm.groups import smallest_reachable, with_first
from landfall.llm.signatures import connect_similar
from landfall.llm.similar import shingles, similar_components
from tests.llm.rows import documents_frame, odd_documents, sentence


def components(nodes, links):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            if (least[a], least[b]) != (low, low):
                least[a] = least[b] = low
                changed = True
    return least


def by_hand(rows):
    sets = []
    for doc_id, text, *_ in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\r", " ").replace("\x0b", " ").split()
        size = min(5, len(words))
        sets.append((doc_id, {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()))
    links = [(a, b) for (a, x), (b, y) in combinations(sets, 2)
             if None not in (a, b) and x and y and 100 * len(x & y) >= 80 * len(x | y)]
    least = components({d for d, _ in sets if d is not None}, links)
    return sorted(((d, len(x), least.get(d)) for d, x in sets), key=str)


def near_copies(rng, first_id, count, words, edits):
    base = sentence(rng, words).split()
    out = []
    for k in range(count):
        copy = list(base)
        for _ in range(rng.randint(0, edits)):
            copy[rng.randrange(words)] = f"edit{rng.random()}"
        out.append((first_id + k, " ".join(copy), None))
    return out


def found(spark, rows, **options):
    return sorted((tuple(r) for r in similar_components(documents_frame(spark, rows), **options).collect()), key=str)


def test_components_match_all_pairs(spark):
    rng = random.Random(4)
    rows = odd_documents()
    for k in range(12):
        rows += near_copies(rng, 1000 + 100 * k, rng.randint(2, 12), rng.choice([4, 6, 30, 200]), 5)
    rows += [(1000, rows[5][1], None)]  # an id with two texts
    assert found(spark, rows) == by_hand(rows)


def test_large_groups_are_settled_across_blocks(spark):
    rng = random.Random(9)
    rows = near_copies(rng, 0, 90, 120, 3) + near_copies(rng, 500, 60, 100, 6)
    assert found(spark, rows, block_documents=7) == by_hand(rows)


def test_empty_table_and_texts_without_words(spark):
    assert found(spark, []) == []
    assert found(spark, [(2, None, None), (1, " ", None)]) == [(1, 0, 1), (2, 0, 2)]


def test_tree_finds_every_similar_pair():
    rng = random.Random(1)
    texts = [text for k in range(25) for _, text, _ in near_copies(rng, 0, 6, rng.choice([20, 60, 300]), 8)] + ["", "one"]
    sets = [shingles(t) for t in texts]
    alike = lambda a, b: len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b)) and len(a) > 0
    links = [(i, j) for i, j in combinations(range(len(sets)), 2) if alike(sets[i], sets[j])]
    assert dict(enumerate(connect_similar(sets, 80).tolist())) == components(range(len(sets)), links)
    across = [(i, j) for i, j in links if (i < 40) != (j < 40)]
    assert dict(enumerate(connect_similar(sets, 80, visitors=40).tolist())) == components(range(len(sets)), across)


@pytest.mark.parametrize("later_only", [False, True])
def test_first_of_a_group_is_known_in_every_partition(spark, later_only):
    rng = random.Random(6)
    rows = [(1 if k % 3 else rng.randint(0, 40), rng.randint(0, 500), k) for k in range(3000)] + [(2, None, 0), (2, None, 1)]
    least = {}
    rank = lambda x: (x is not None, x or 0)
    for key, order, _ in rows:
        least[key] = min(least.get(key, (2, 0)), rank(order))
    table = spark.createDataFrame(rows, "key int, at int, n int").repartition(5)
    out = sorted(map(tuple, with_first(table, ["key"], "at", later_only=later_only).collect()), key=str)
    full = [(k, o, n, least[k][1] if least[k][0] else None) for k, o, n in rows]
    assert out == sorted((r for r in full if not later_only or r[1] != r[3]), key=str)


def test_long_chains_and_hubs_reach_their_smallest_id(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(1000, 1400)] + [(3, 3), (1399, 2000)]
    out = {r.id: r.component for r in smallest_reachable(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = components({n for pair in links for n in pair} - {3}, links[:60] + links[60:460] + links[461:])
    assert out == want
