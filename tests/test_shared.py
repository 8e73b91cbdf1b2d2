"""A target that many loads, merges and readers use at once."""

import datetime
import os
import threading

import pytest
from pyspark.sql import types as T

from landfall import ExchangeRefusedError, SharedTarget, exchange_loads
from landfall.sinks import shared

NUMBERS = T.StructType([T.StructField("id", T.LongType())])


def append(spark, target, load, rows):
    one = target.begin(spark, load)
    one.append(rows)
    one.publish(spark)
    return one


def test_a_load_run_twice_counts_once_and_its_rows_come_together(spark, scratch, table_name):
    target = SharedTarget(table_name, f"{scratch}/it's here", NUMBERS)
    first, second = target.begin(spark, "s3://a b/c+%d'#1"), target.begin(spark, "s3://a b/c+%d'#1")
    first.append(spark.range(3))
    first.append(spark.range(2))
    assert spark.table(table_name).count() == 0
    second.append(spark.range(3))
    first.publish(spark)
    second.publish(spark)
    assert spark.table(table_name).count() == 5
    assert target.begin(spark, "s3://a b/c+%d'#1").published


def test_an_exchange_that_was_cut_off_changes_nothing_and_is_undone(spark, scratch, table_name, monkeypatch):
    target = SharedTarget(table_name, f"{scratch}/t", NUMBERS)
    for k in range(3):
        append(spark, target, str(k), spark.range(10))
    new = target.begin(spark, "new")
    new.append(spark.range(4))
    monkeypatch.setattr(SharedTarget, "_view", lambda *args: 1 / 0)  # the last step fails
    with pytest.raises(ZeroDivisionError):
        exchange_loads(spark, target, ["0", "1"], new)
    monkeypatch.undo()
    assert spark.table(table_name).count() == 30
    exchange_loads(spark, target, ["2"], None)
    assert spark.table(table_name).count() == 20
    with pytest.raises(ExchangeRefusedError, match="replaced before"):
        exchange_loads(spark, target, ["2"], new)
    exchange_loads(spark, target, ["0"], new)
    assert spark.table(table_name).count() == 14


def test_one_exchange_at_a_time(spark, scratch, table_name):
    target = SharedTarget(table_name, f"{scratch}/t", NUMBERS)
    append(spark, target, "a", spark.range(2))
    with shared._turn(spark, target, 0), pytest.raises(ExchangeRefusedError, match="holds the turn"):
        exchange_loads(spark, target, ["a"], None, wait=0.1)
    exchange_loads(spark, target, ["a"], None)
    assert spark.table(table_name).count() == 0
