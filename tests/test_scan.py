"""Blocked running aggregates equal plain windows, hot keys and NULL keys included."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.scan import blocked_row_number, blocked_running


def _data(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 else rng.choice(["a", "b", None])
        value = None if rng.random() < 0.1 else rng.randint(-5, 9)
        rows.append((key, i * 7 + rng.randint(0, 6), value))
    return spark.createDataFrame(rows, "k string, o long, v long")


def test_running_sum_and_max_match_window(spark):
    df = _data(spark)
    block = F.col("o") - F.pmod("o", F.lit(50))
    got = blocked_running(df, ["k"], ["o"], block, "v", "s", "sum")
    got = blocked_running(got, ["k"], ["o"], block, "v", "m", "max", inclusive=False)
    w = Window.partitionBy("k").orderBy("o")
    want = df.withColumns({
        "s": F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "m": F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1))})
    assert sorted(map(tuple, got.select("k", "o", "s", "m").collect()), key=str) == \
        sorted(map(tuple, want.select("k", "o", "s", "m").collect()), key=str)


def test_row_number_matches_window_with_null_keys(spark):
    df = _data(spark)
    got = blocked_row_number(df, ["k"], "o", F.col("o") - F.pmod("o", F.lit(64)))
    want = df.withColumn("row_num", F.row_number().over(Window.partitionBy("k").orderBy("o")))
    assert sorted(map(tuple, got.select("k", "o", "row_num").collect()), key=str) == \
        sorted(map(tuple, want.select("k", "o", "row_num").collect()), key=str)


def test_repeat_flag_marks_later_copies(spark):
    rows = [("a", 1, 5), ("a", 1, 5), ("a", 2, 7), (None, 3, 1), (None, 3, 1), (None, 3, 1)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    out = blocked_running(df, ["k"], ["o"], F.lit(0), "v", "m", "max", inclusive=False,
                          repeat_flag="copy")
    flags = sorted((r.k is None, r.o, r.copy) for r in out.collect())
    assert flags == [(False, 1, False), (False, 1, True), (False, 2, False),
                     (True, 3, False), (True, 3, True), (True, 3, True)]
