"""Test iterative and combinatorial algorithms against brute-force reference results."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from tallyhouse.plans.graphs.identities import resolve_identities
from tallyhouse.plans.sales.baskets import find_frequent_itemsets
from tallyhouse.plans.traffic.journeys import find_top_paths
from tallyhouse.sources.tables import read_table
from tallyhouse.statements import load_statement
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.odd_shop import to_dataframe, view


def test_identity_resolution_handles_long_chains_and_high_degree_devices(spark):
    rng = Random(5)
    users = rng.sample(range(1000), 60)
    edges = {(f"chain{i}", user) for i in range(59) for user in users[i : i + 2]}
    edges |= {("shared", user) for user in range(2000, 2100)} | {
        ("", -1),
        ("alone", 2**40),
    }
    edges |= {(f"d{rng.randrange(50)}", 3000 + rng.randrange(50)) for _ in range(60)}
    pairs = [
        *edges,
        *edges,
        (None, users[0]),
        (None, 2000),
        ("shared", None),
        ("chain0", None),
    ]
    views = [
        view(seq, None, mid, user_id=user) for seq, (mid, user) in enumerate(pairs)
    ]

    components: list[set] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    expected = []
    for mid, user in edges:
        [component] = [component for component in components if mid in component]
        user_ids = [node for node in component if isinstance(node, int)]
        expected.append(
            (mid, user, min(user_ids), len(component) - len(user_ids), len(user_ids))
        )
    assert collect_sorted_rows(
        resolve_identities(to_dataframe(spark, views, "dwd_page_log"))
    ) == sorted(expected)


@pytest.mark.parametrize("min_orders, block", [(1, 4), (3, 256)])
def test_frequent_itemsets_count_support_from_largest_baskets(spark, min_orders, block):
    rng = Random(6)
    baskets = [rng.sample(range(25), size) for size in [25, 24, 20] + [1, 2, 3, 5] * 10]
    items = [(order, sku) for order, basket in enumerate(baskets) for sku in basket * 2]
    items += [(None, 1), (1, None)]
    lines = [
        {"seq": n, "id": n, "order_id": o, "sku_id": s}
        for n, (o, s) in enumerate(items)
    ]
    support_counts = Counter(
        (*itemset, None)[:3]
        for basket in baskets
        for size in (2, 3)
        for itemset in combinations(sorted(basket), size)
    )
    actual = collect_sorted_rows(
        find_frequent_itemsets(
            to_dataframe(spark, lines, "dwd_order_detail"), min_orders, block
        )
    )
    expected = {itemset: n for itemset, n in support_counts.items() if n >= min_orders}
    assert {row[:3]: row[3] for row in actual} == expected


@pytest.mark.parametrize("top", [3, 12, 100])
def test_deferring_long_visits_does_not_change_top_paths(spark, odd_dir, top):
    paths_df = find_top_paths(
        read_table(spark, odd_dir, "dwd_page_log"), top, long_visit=1
    )
    expected_sql = (
        f"SELECT * FROM ({load_statement('top_visit_paths')}) WHERE place <= {top}"
    )
    assert_matches_sql(paths_df, odd_dir, expected_sql)
