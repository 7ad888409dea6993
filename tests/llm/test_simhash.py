from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when, xxhash64

from tallyhouse.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_links,
)
from tallyhouse.llm.reports import near_duplicate_report
from tallyhouse.llm.simhash import drop_near_duplicates, group_near_duplicates, simhash
from tallyhouse.llm.workspace import workspace
from tests.llm import brute_force
from tests.llm.texts import (
    to_multiset,
    assert_column_conflicts_resolved,
    collect_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)


def test_single_shingle_fingerprint_equals_shingle_hash(spark):
    docs_df = documents(spark, [(1, " ONE\x0bÉ\xa0x  "), (2, "A b\tC")])
    expected = xxhash64(when(col("doc_id") == 1, "one É\xa0x").otherwise("a b c"))
    assert docs_df.filter(simhash(col("text")) == expected).count() == 2


@pytest.mark.parametrize("count, distance", [(1, 2), (2, 2), (3, 2), (3, 5), (4, 1)])
def test_thresholds_minimize_cost_under_pigeonhole_constraint(count, distance):
    marginal_costs = (
        np.random.default_rng(0).exponential(size=(count, distance + 1, 30)) ** 3
    )
    costs = np.pad(marginal_costs.cumsum(axis=1), ((0, 0), (1, 0), (0, 0)))
    candidates = product(range(-1, distance + 1), repeat=count)
    feasible = [
        candidate for candidate in candidates if sum(candidate) == distance - count + 1
    ]
    for query, thresholds in enumerate(allocate_thresholds(costs, distance).T):
        optimal = min(
            feasible,
            key=lambda candidate: costs[
                range(count), np.add(candidate, 1), query
            ].sum(),
        )
        assert tuple(thresholds) == optimal


def test_correlated_bits_share_a_partition():
    group_ids = np.arange(64) % 2
    groups = group_correlated_bits(
        np.where(group_ids[:, None] == group_ids, -0.6, 0.1), 2
    )
    assert sorted(map(sorted, groups)) == [list(range(0, 64, 2)), list(range(1, 64, 2))]


@pytest.mark.parametrize(
    "distance, partition_count, max_bucket",
    [(2, None, 2048), (2, 2, 2048), (2, 3, 60), (4, 3, 200)],
)
def test_hamming_link_components_match_brute_force(
    spark, distance, partition_count, max_bucket
):
    rng = Random(distance)

    def flip_random_bits(centre: int, bits: range, max_flips: int) -> int:
        return centre ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips))
        )

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    fingerprints = {
        flip_random_bits(centre, range(64), distance + 1)
        for centre in centres
        for _ in range(8)
    }
    fingerprints |= {
        flip_random_bits(centres[2], range(0, 64, 2), 9) for _ in range(1500)
    }
    signed_fingerprints = np.array(sorted(fingerprints), np.uint64).view(np.int64)
    with workspace(spark, "links") as ws:
        fingerprints_df = spark.createDataFrame(
            pa.table({"fingerprint": signed_fingerprints})
        )
        links = find_hamming_links(
            fingerprints_df, distance, ws, partition_count, max_bucket
        ).collect()
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for src, dst in links:
        if dst % 2**64 not in components[src % 2**64]:
            merged = components[src % 2**64] | components[dst % 2**64]
            components.update(dict.fromkeys(merged, merged))
    assert set(components.values()) == set(
        map(frozenset, brute_force.cluster_by_hamming_distance(fingerprints, distance))
    )


@pytest.fixture(scope="module")
def odd_rows():
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "no id"),
        (None, "NO ID"),
        (None, generate_text(1, 9)),
    ]
    rows += [
        (4, generate_text(1, 9)),
        (4, generate_text(2, 9)),
        (5, generate_text(3, 70_000)),
        (6, "a b a b"),
    ]
    return (
        rows
        + [(7, generate_text(4, 30))] * 200
        + [(n, generate_text(5, 600 + n)) for n in range(10, 60)]
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark, odd_rows):
    docs_df = with_conflicting_columns(
        documents(spark, odd_rows), "fingerprint", "component_id"
    )
    result_df = group_near_duplicates(docs_df)
    expected = brute_force.near_duplicates(odd_rows)
    assert collect_multiset(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == to_multiset(expected)
    assert_column_conflicts_resolved(result_df)


def test_deduplication_keeps_one_row_per_component(spark, odd_rows):
    docs_df = with_conflicting_columns(documents(spark, odd_rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    grouped_rows = brute_force.near_duplicates(odd_rows)
    component_ids = {
        int(fingerprint, 16): component_id
        for _, fingerprint, component_id in grouped_rows
    }
    expected_ids = [
        [component_ids[min(cluster)]]
        for cluster in brute_force.cluster_by_hamming_distance(component_ids, 2)
    ]
    assert collect_multiset(deduplicated_df, "doc_id") == to_multiset(expected_ids)


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_corpus(spark, sample, sample_dir):
    expected = brute_force.near_duplicates(sample("documents", "doc_id", "text"))
    assert collect_multiset(
        near_duplicate_report(spark, sample_dir), "*"
    ) == to_multiset(expected)
