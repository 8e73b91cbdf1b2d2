from collections import Counter

from pyspark.sql import functions as F

from landfall.llm.rules import apply_rules, host_failure_rates
from tests.llm.rows import documents_frame, odd_documents

SPACE = " \t\n\x0b\x0c\r"


def by_hand(text):
    text = text or ""
    words = "".join(" " if c in SPACE else c for c in text).split(" ")
    words = [w for w in words if w]
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k : k + 3])] > 1}
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_match_the_rules_applied_by_hand(spark):
    rows = odd_documents() + [(900, "a b c " * 60, "a"), (901, "x y z x y z x y", "a"), (902, "same\nsame\n\n\nsame", "a"), (903, "a b", "a")]
    out = apply_rules(documents_frame(spark, rows), F.col("source"), max_host_failures=1.0).collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter((r.doc_id, *(r[c] for c in columns)) for r in out) == Counter((r[0], *by_hand(r[1])) for r in rows)
    assert all(r.kept == (not r.base_failed) for r in out)


def test_a_failing_host_is_dropped_whole_but_a_small_one_is_not_judged_by_one_document(spark):
    good = " ".join(f"word{k}" for k in range(60))
    rows = [(k, good if k % 10 == 0 else "too short", None) for k in range(200)]
    rows += [(1000 + k, good if k % 20 else "too short", f"fine{k % 9}") for k in range(900)] + [(5000, "too short", "tiny"), (5001, good, "tiny")]
    out = {r.doc_id: r for r in apply_rules(documents_frame(spark, rows), F.col("source")).collect()}
    assert not any(out[k].kept for k in range(200))
    assert out[5001].kept and not out[5000].kept and out[1001].kept


def test_rates_are_drawn_towards_the_corpus(spark):
    judged = spark.createDataFrame([("big", k % 10 == 0) for k in range(1000)] + [("one", True)], "host string, base_failed boolean")
    rates = {r.host: r.failure_rate for r in host_failure_rates(judged).collect()}
    assert abs(rates["big"] - 0.1) < 0.01 and rates["one"] < 1


def test_empty_table(spark):
    assert apply_rules(documents_frame(spark, []), F.col("source")).collect() == []
