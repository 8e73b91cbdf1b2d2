import itertools
import random

import pytest
from pyspark.sql import functions as F

from landfall.llm.mixing import mix_sources, route_words, source_targets
from tests.llm.rows import documents_frame, odd_documents


def shared_out(sizes, weights, max_copies=3):
    """The targets of ``sizes`` (source, size), settled one full source after the other."""
    weight = {s: weights[k % len(weights)] for k, (s, _) in enumerate(sorted(sizes, key=lambda x: (x[0] is None, x[0] or "")))}
    left, targets, size = sum(n for _, n in sizes), {}, dict(sizes)
    while len(targets) < len(size):
        still = [s for s in size if s not in targets]
        unit = left / sum(weight[s] for s in still)
        fullest = min(still, key=lambda s: size[s] / weight[s])
        if unit * weight[fullest] <= max_copies * size[fullest]:
            return targets | {s: unit * weight[s] for s in still}
        targets[fullest] = max_copies * size[fullest]
        left -= targets[fullest]
    return targets


def test_targets_are_capped_and_the_excess_is_shared(spark):
    rng = random.Random(4)
    tables = [[("a", 100), ("b", 1000), ("c", 1000)], [("a", 0)], [], [(f"s{k}", int(10 ** rng.uniform(0, 5))) for k in range(300)] + [(None, 7), ("\U0001f642", 5), ("\uffee", 9)]]
    for rows in tables:
        out = source_targets(spark.createDataFrame(rows, "source string, size bigint"), (5, 2, 1)).collect()
        assert {r.source: r.target for r in out} == pytest.approx(shared_out(rows, (5, 2, 1)))


def test_flow_costs_no_more_than_any_other_choice():
    rng = random.Random(6)
    for _ in range(40):
        patterns = [(sources, rng.randint(1, 2)) for sources in [("a",), ("a", "b"), ("b", "c"), ("c",)] if rng.random() < 0.8]
        quotas = {s: rng.randint(0, 4) for s in "abc"}
        # All ways to give whole words: for each pattern, an amount for each of its sources.
        ways = [[w for w in itertools.product(range(3 * n + 1), repeat=len(sources)) if sum(w) <= 3 * n] for sources, n in patterns]
        cost = lambda words, n: sum(k * max(0, min(n, words - k * n)) for k in range(3))
        best = (0, 0)
        for way in itertools.product(*ways):
            filled = {s: sum(w[p[0].index(s)] for w, p in zip(way, patterns) if s in p[0]) for s in "abc"}
            if all(filled[s] <= quotas[s] for s in "abc"):
                best = max(best, (sum(filled.values()), -sum(cost(sum(w), n) for w, (_, n) in zip(way, patterns))))
        given = route_words(patterns, quotas)
        totals = [sum(g.values()) for g in given]
        assert (sum(totals), -sum(cost(t, n) for t, (_, n) in zip(totals, patterns))) == best


def test_flow_fills_overlapping_quotas_before_it_repeats_anything():
    # "both" must serve b alone, though a comes first: a has documents of its own.
    given = route_words([(("a", "b"), 100), (("a",), 100)], {"a": 100, "b": 100})
    assert given == [{"a": 0, "b": 100}, {"a": 100}]
    assert route_words([(("a",), 10)], {"a": 100}) == [{"a": 30}]


def test_every_source_comes_near_its_target(spark):
    rows = [r for r in odd_documents(rows=3000) if len(r[1] or "") < 100_000]
    mixed, plans = mix_sources(documents_frame(spark, rows), F.array("source"))
    out = mixed.collect()
    assert len(out) == len(rows) and max(r.copies for r in out) <= 3
    assert all(r["size"] == len((r.text or "").split()) for r in out)
    for plan in plans.collect():
        taken = sum(r["size"] * r.copies for r in out if r.source == plan.source)
        assert taken == pytest.approx(plan.target, rel=0.01, abs=300)
    again = mix_sources(documents_frame(spark, rows).repartition(5), F.array("source"))[0].collect()
    key = lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or "", r.copies)
    assert sorted(map(key, again)) == sorted(map(key, out))


def test_documents_of_several_sources_count_for_those_that_need_them(spark):
    rows = [(k, "one two three", "ab" if k % 2 else "a") for k in range(400)]
    mixed, plans = mix_sources(documents_frame(spark, rows), F.split("source", ""), weights=(1, 1))
    planned = {p.source: p.planned for p in plans.collect()}
    assert planned == {"a": 600, "b": 600} or sum(planned.values()) > 1000
    assert mixed.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] >= 1190


def test_empty_and_wordless_tables(spark):
    assert mix_sources(documents_frame(spark, []), F.array("source"))[0].collect() == []
    assert [r.copies for r in mix_sources(documents_frame(spark, [(1, None, None)]), F.array("source"))[0].collect()] == [0]


def test_equal_rows_are_taken_as_often_as_needed(spark):
    rows = [(7, "five words in each row", "a")] * 9000 + [(k, f"other text {k}", "b") for k in range(9000)] + [(8, "x y", None)] * 11
    for parts in (1, 6):
        mixed, plans = mix_sources(documents_frame(spark, rows).repartition(parts), F.array("source"), weights=(1, 2, 1))
        taken = {r.source: r.words for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("words")).collect()}
        assert mixed.count() == len(rows) and mixed.agg(F.max("copies")).first()[0] <= 3
        for plan in plans.collect():
            assert abs(taken[plan.source] - plan.target) <= 5


def test_any_number_of_sources_but_not_of_overlapping_ones(spark):
    rows = [(k, "some text", f"{k:02}") for k in range(30)]
    mixed, plans = mix_sources(documents_frame(spark, rows), F.array("source"), max_patterns=4)
    assert mixed.count() == plans.count() == 30
    with pytest.raises(ValueError, match="overlap"):
        mix_sources(documents_frame(spark, rows), F.split("source", ""), max_patterns=4)
