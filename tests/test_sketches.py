"""Compare sketch-based estimates with exact results."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.plans.sketches import audiences, distributions
from tests.compare import collect_sorted_rows, run_sql


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir, data_root) -> str:
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.01"


def assert_rank_error_bounds(
    estimates, quantiles, values: list[int], rank_error: float
) -> None:
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (quantile + rank_error) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (quantile - rank_error) * len(values) - 1
        )


def test_distinct_device_estimates_roll_up_across_days(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        """SELECT grain, start, channel, count(*), count(DISTINCT mid)
           FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain,
                        unnest([dt, CAST(date_trunc('week', dt) AS DATE), NULL]) AS start
                 FROM views)
           GROUP BY ALL""",
    )
    approx_rows = collect_sorted_rows(audiences.approx_visitor_rollup(spark, data_dir))
    assert {row[:3]: row[3:] for row in approx_rows} == {
        row[:3]: (row[3], pytest.approx(row[4], rel=0.05)) for row in exact_rows
    }


def test_dwell_quantiles_are_within_rank_error(spark, data_dir):
    query = """SELECT (dt, page_id), list(dwell_ms) FROM page_rows
               WHERE ts IS NOT NULL AND dwell_ms >= 0 GROUP BY ALL"""
    dwell_times_by_group = dict(run_sql(data_dir, query))
    for dt, page_id, row_count, *estimates in collect_sorted_rows(
        distributions.approx_dwell_quantiles(spark, data_dir)
    ):
        values = dwell_times_by_group.pop((dt, page_id))
        assert row_count == len(values)
        assert_rank_error_bounds(estimates, (0.5, 0.9, 0.99), values, 0.01)
    assert not dwell_times_by_group


def test_arrival_lag_quantiles_are_within_rank_error(spark, data_dir):
    query = """SELECT dt, list(epoch_us(received_at) // 1000 - ts) FROM good_lines
               WHERE ts IS NOT NULL GROUP BY dt"""
    lags_by_day = dict(run_sql(data_dir, query))
    for dt, *metrics in collect_sorted_rows(
        distributions.approx_arrival_lag(spark, data_dir)
    ):
        lags = lags_by_day.pop(dt)
        assert metrics[:3] == [
            len(lags),
            *(
                sum(lag > threshold_ms for lag in lags)
                for threshold_ms in (2000, 100_000)
            ),
        ]
        assert_rank_error_bounds(metrics[3:], (0.5, 0.95, 0.99), lags, 0.002)
    assert not lags_by_day


def test_all_hot_keys_are_detected(spark, data_dir):
    hot_keys = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(distributions.approx_hot_keys(spark, data_dir))
    }
    for column in ("mid", "user_id", "sku_id"):
        query = f"""SELECT CAST({column} AS VARCHAR), count(*), sum(count(*)) OVER ()
                    FROM dwd_page_log WHERE {column} IS NOT NULL GROUP BY {column}"""
        for value, row_count, total in run_sql(data_dir, query):
            if row_count >= 0.005 * total:
                assert hot_keys[column, value] == (
                    pytest.approx(row_count, abs=0.001 * total),
                    total,
                )
            elif row_count < 0.004 * total:
                assert (column, value) not in hot_keys


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    key = (
        when(bucket < 333, -1)
        .when(bucket < 338, -2)
        .when(bucket < 341, -3)
        .otherwise(col("id"))
    )
    heavy_hitters_df = distributions.find_heavy_hitters(
        spark.range(400_000).select(key.alias("key")), ["key"]
    )
    assert collect_sorted_rows(heavy_hitters_df, "key_value", "approx_rows") == [
        ("-1", pytest.approx(133_200, abs=400)),
        ("-2", pytest.approx(2000, abs=400)),
    ]


def test_small_category_overlaps_are_exact(spark, data_dir):
    query = """SELECT category3_id, list(mid) FROM dwd_page_log JOIN skus ON id = sku_id::VARCHAR
               WHERE page_id = 'product' AND mid IS NOT NULL AND category3_id IS NOT NULL
               GROUP BY ALL"""
    device_sets = {
        category: set(devices) for category, devices in run_sql(data_dir, query)
    }
    assert collect_sorted_rows(audiences.approx_category_overlap(spark, data_dir)) == [
        (
            a,
            b,
            len(device_sets[a] & device_sets[b]),
            len(device_sets[a] | device_sets[b]),
        )
        for a, b in combinations(sorted(device_sets), 2)
    ]


def test_large_category_overlaps_are_within_tolerance(spark):
    devices_df = spark.range(150_000).selectExpr("id AS mid", "'product' AS page_id")
    views_df = devices_df.filter("mid < 100000").withColumn("sku_id", lit(1))
    views_df = views_df.union(
        devices_df.filter("mid >= 70000").withColumn("sku_id", lit(2))
    )
    skus_df = spark.range(1, 3).selectExpr(
        "string(id) AS id", "string(id) AS category3_id"
    )
    [(_, _, intersection_size, union_size)] = collect_sorted_rows(
        audiences.estimate_category_overlaps(views_df, skus_df)
    )
    assert (intersection_size, union_size) == pytest.approx(
        (30_000, 150_000), abs=0.05 * 150_000
    )
