"""Sibling sessions: settings carry over, and are read one by one only after a change."""

from __future__ import annotations

from pyspark.sql.conf import RuntimeConfig

from landfall.session import exact_names


def test_settings_are_copied_again_only_after_a_change(spark, monkeypatch):
    spark, reads, read = spark.newSession(), [], RuntimeConfig.getAll.fget
    monkeypatch.setattr(RuntimeConfig, "getAll", property(lambda self: reads.append(1) or read(self)))
    first = exact_names(spark)
    assert exact_names(spark) is first and len(reads) == 1
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    assert exact_names(spark).conf.get("spark.sql.shuffle.partitions") == "3" and len(reads) == 2
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
