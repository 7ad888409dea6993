"""Check physical plans for the properties that queries need to scale."""

from __future__ import annotations

import re

import pytest

from tallyhouse import catalog

SINGLE_PASS_REPORTS = (
    "brand_repurchase",
    "buyer_demographics",
    "cdc_column_changes",
    "daily_traffic",
    "device_retention",
    "dim_lookup",
    "dim_miss_report",
    "dim_reconcile",
    "order_amount_check",
    "order_wide_coalesce",
    "payment_reconcile",
    "product_daily_stats",
    "purchase_funnel",
    "rolling_active_devices",
    "sales_cube",
    "top_skus_per_category",
    "approx_category_overlap",
    "approx_hot_keys",
)


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    """Return a function that gets a batch query's physical plan with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(name: str) -> str:
        catalog.discover_batch_queries()[name](session, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_PASS_REPORTS)
def test_plan_has_no_single_partition_cartesian_broadcast_or_python_operators(
    plan_of, name
):
    assert not re.findall(
        "SinglePartition|Cartesian|Broadcast|Python|Pandas", plan_of(name)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<mid:string,last_page_id:string,ts:bigint>" in plan_of(
        "device_retention"
    )
    assert "EqualTo(page_id,search)" in plan_of("search_terms_daily")
    assert "StringEndsWith(topic,.shop_config.table_process)" in plan_of(
        "route_rules_latest"
    )
    assert (
        "ReadSchema: struct<seq:bigint,id:bigint,total_amount:decimal(16,2)>"
        in plan_of("payment_reconcile")
    )


@pytest.mark.parametrize("name", ["approx_arrival_lag", "dim_reconcile"])
def test_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_skus_per_category"))
