"""Check generic operators against Python reference implementations, focusing on large-input code paths."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gatehold.operators import additive, filters
from gatehold.operators.additive import OVERALL, apply_additive, fit_additive
from gatehold.operators.graphs import propagate_min_labels
from gatehold.operators.joins import BROADCAST_LIMIT_SETTING, broadcast_if_small
from gatehold.operators.ranges import range_join
from gatehold.operators.ranking import number_rows
from gatehold.operators.sequences import (
    GROUP_LIMIT_SETTING,
    lead_struct,
    latest,
    position,
    previous,
    scan,
    split_hot_groups,
)
from gatehold.session import session_settings
from tests import made_up
from tests.compare import solve_ridge_effects
from tests.execution import NO_COALESCE_CONF, get_final_plan
from tests.made_up import flight


def test_year_filters_respect_year_boundaries(spark):
    flights_df = made_up.flights(
        spark, map(flight, ["2018-12-31", "2019-01-01", "2019-12-31", "2020-01-01"])
    )
    ids_by_filter = {
        year_filter: [row.record_id for row in year_filter(flights_df, 2019).collect()]
        for year_filter in (
            filters.before_year,
            filters.in_year,
            filters.since_year,
            filters.exclude_year,
        )
    }
    assert list(ids_by_filter.values()) == [[1], [2, 3], [2, 3, 4], [1, 4]]


def test_rows_are_numbered_across_partitions(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df = number_rows(spark.range(1000), [F.desc("id")], "n")
    assert numbered_df.rdd.getNumPartitions() == 8
    assert [(row.id, row.n) for row in numbered_df.collect()] == [
        (999 - i, i + 1) for i in range(1000)
    ]


def test_lookup_uses_broadcast_join_below_limit_and_skew_join_above(spark):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1000) AS key"
    )
    lookup_df = facts_df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, skew_join_conf):
        assert "BroadcastHashJoin" in get_final_plan(
            facts_df.join(broadcast_if_small(lookup_df), "key")
        )
        with session_settings(spark, {BROADCAST_LIMIT_SETTING: "100"}):
            assert "SortMergeJoin(skew=true)" in get_final_plan(
                facts_df.join(broadcast_if_small(lookup_df), "key")
            )


@pytest.mark.parametrize("limit", [10, 10_000])
def test_scan_matches_reference_with_and_without_group_splitting(spark, limit):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 60 + ["warm"] * 30 + list(map(str, range(20)))),
            t,
            t % 97 == 0,
        )
        for t in range(400)
    ]
    with session_settings(spark, {GROUP_LIMIT_SETTING: str(limit), **NO_COALESCE_CONF}):
        split_df = split_hot_groups(
            spark.createDataFrame(rows * 2, "k string, t int, mark boolean"),
            ["k"],
            ["t"],
        )
        marked_time = F.expr("if(mark, t, NULL)")
        result_df = scan(
            split_df,
            ["k"],
            ["t"],
            n=position(),
            a=previous("t"),
            b=lead_struct("t"),
            m=latest(marked_time),
        )
        actual = result_df.selectExpr(
            "k", "t", "n", "a.t", "b.t", "m", "spark_partition_id() AS task"
        ).collect()

    expected = []
    for key in sorted({row[0] for row in rows}):
        times = [None, *(t for k, t, _ in rows if k == key), None]
        for n in range(1, len(times) - 1):
            last_marked_time = max(
                (t for t in times[1 : n + 1] if t % 97 == 0), default=None
            )
            expected.append(
                (key, times[n], n, times[n - 1], times[n + 1], last_marked_time)
            )
    assert sorted(row[:-1] for row in actual) == expected
    assert (len({row.task for row in actual if row.k == "hot"}) > 1) == (limit == 10)


def test_labels_propagate_along_path_longer_than_checkpoint_interval(spark):
    edges_df = broadcast_if_small(
        spark.range(14).selectExpr("id AS node", "id + 1 AS next_node")
    )
    labels_df = spark.createDataFrame(
        [(0, 0, 0), (1, 12, 100)], "g int, node bigint, label int"
    )
    actual = sorted(
        map(
            tuple,
            propagate_min_labels(labels_df, edges_df, ["g"], "label + 1").collect(),
        )
    )
    assert actual == [(0, n, n) for n in range(15)] + [
        (1, 12, 100),
        (1, 13, 101),
        (1, 14, 102),
    ]


@pytest.mark.parametrize("limit", [10, 10_000])
def test_range_join_matches_reference_with_and_without_group_splitting(spark, limit):
    rng = random.Random(4)
    ranges = [
        (rng.choice("aab"), i, rng.randrange(20), rng.randrange(20)) for i in range(60)
    ]
    points = [(rng.choice("aac"), i, rng.randrange(20)) for i in range(60)]
    input_dfs = map(
        spark.createDataFrame,
        (ranges, points),
        (["k", "range", "low", "high"], ["k", "point", "at"]),
    )
    with session_settings(spark, {GROUP_LIMIT_SETTING: str(limit), **NO_COALESCE_CONF}):
        actual = range_join(*input_dfs, ["k"]).collect()
    expected = [
        (r, p)
        for k, r, low, high in ranges
        for key, p, value in points
        if k == key and low <= value <= high
    ]
    assert sorted(actual) == expected


def test_fit_additive_matches_exact_ridge_solution(spark):
    rng = np.random.default_rng(2)
    train_pdf = pd.DataFrame(
        {
            "a": rng.choice(["x", "y=z", "w"], 200),
            "b": rng.integers(0, 2, 200),
            "c": "same",
        }
    )
    train_pdf["y"], train_pdf["flat"] = (
        rng.exponential(10, 200) + 5 * train_pdf["b"],
        3.0,
    )
    model_df = fit_additive(
        spark.createDataFrame(train_pdf), ["a", "b", "c"], ["y", "flat"], [10]
    )

    effects = {
        f"{row.factor}={row.level}": row
        for row in model_df.where(F.col("factor") != OVERALL).collect()
    }
    assert {k: row.y for k, row in effects.items()} == pytest.approx(
        solve_ridge_effects(train_pdf, list("abc"), "y", 10), abs=1e-6
    )
    assert all(row.flat == 0 for row in effects.values())

    unseen_df = spark.createDataFrame([("new", 1, None)], "a string, b int, c string")
    expected = train_pdf["y"].mean() + effects["b=1"].y
    assert apply_additive(
        unseen_df, model_df, list("abc"), ["y"]
    ).first().expected_y == pytest.approx(expected)


def test_validation_keeps_only_factors_that_generalise(spark):
    df = spark.range(400).selectExpr(
        "id % 2 AS lasting", "id DIV 2 % 2 AS passing", "id >= 300 AS later"
    )
    df = df.withColumn("y", F.expr("10 * lasting + if(later, -2, 10) * passing"))
    model_df = fit_additive(
        df, ["lasting", "passing"], ["y"], [100, 1e-3, 1e15], validation="later"
    )
    effects = dict(model_df.where("level = '1'").select("factor", "y").collect())
    assert effects == pytest.approx({"lasting": 5, "passing": 0}, abs=1e-3)


@pytest.mark.parametrize(
    ("limit", "error"),
    [("MAX_STEPS", "not converged"), ("MAX_LEVEL_PAIRS", "pairs of levels")],
)
def test_fit_additive_raises_when_iteration_or_size_limit_is_exceeded(
    spark, monkeypatch, limit, error
):
    monkeypatch.setattr(additive, limit, 1)
    with pytest.raises((ArithmeticError, ValueError), match=error):
        fit_additive(
            spark.range(10).selectExpr("id % 3 AS a", "id AS y"), ["a"], ["y"], [1]
        )
