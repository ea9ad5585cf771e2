"""The previous-row operator against one window per key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dispatchlake.operators.sequences import previous_in_order


def _made_up_events(n, seed):
    # Made-up events for the test: one key holds half the rows, NULL keys,
    # NULL names, exact duplicates and ties in time.
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        key = "hot" if rnd.random() < 0.5 else rnd.choice([None, "a", "b", "c", "d"])
        t = rnd.randint(0, 40)
        sid = rnd.choice([None, 1, 2, 3])
        name = rnd.choice([None, "Placed", "Ready"])
        rows.append((key, t, sid, name))
    rows += rows[:25]
    return rows


def _by_one_window(df):
    by_key = Window.partitionBy("k").orderBy(*[F.col(c).asc_nulls_first() for c in ("t", "sid", "name")])
    rows = df.withColumns({"prev_t": F.lag("t").over(by_key), "prev_name": F.lag("name").over(by_key), "n": F.row_number().over(by_key)})
    return rows.where("n > 1").drop("n")


def test_previous_row_equals_one_window_per_key(spark):
    df = spark.createDataFrame(_made_up_events(600, 7), "k string, t bigint, sid bigint, name string")
    found = previous_in_order(df, "k", ["t", "sid", "name"], ["t", "name"], F.floor(F.col("t") / 5))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, _by_one_window(df).collect()), key=repr)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan


@pytest.mark.parametrize("task_rows", [0, 200])
def test_only_large_keys_are_cut(spark, task_rows):
    # Of these made-up keys only "hot" has more than 200 rows; with 0 every key is cut.
    df = spark.createDataFrame(_made_up_events(600, 11), "k string, t bigint, sid bigint, name string")
    cut_late = F.when((F.col("k") == "hot") | F.lit(task_rows == 0), F.floor(F.col("t") / 5)).otherwise(
        F.raise_error(F.lit("a small key was cut")).cast("bigint")
    )
    found = previous_in_order(df, "k", ["t", "sid", "name"], ["t", "name"], cut_late, task_rows)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, _by_one_window(df).collect()), key=repr)
