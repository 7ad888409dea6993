"""Link 64-bit fingerprints within a Hamming distance using the general pigeonhole principle.

The bits are split into ``m`` partitions, each with a threshold of at least -1, such that the
thresholds sum to ``distance - m + 1``. Two fingerprints within ``distance`` must then be within the
threshold on at least one partition (Qin et al., 2018). Each fingerprint is indexed in every
partition but probes with its own thresholds, so it can skip a partition with many candidates and
use a larger radius in another. Cost estimates only affect performance: any allocation finds all links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    shiftleft,
    transform,
    xxhash64,
)

from tallyhouse.llm.arrays import find_run_starts, mix_bits, rebatch_by_key
from tallyhouse.llm.workspace import Workspace, broadcast_if_small
from tallyhouse.operators.rows import union_all

BITS = 64

# Partition histograms are built over cells of up to this many bits, assumed to be independent.
_CELL_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 16
_ROWS_PER_BLOCK = 1 << 14
_LINKS_PER_BLOCK = 1 << 18
_ENTRY_SCHEMA = "bucket bigint, fingerprint bigint, indexed boolean, probing boolean"
_LINK_SCHEMA = "a bigint, b bigint"


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions and the distribution of their values across the corpus."""

    cells: Sequence[np.ndarray]
    # Per cell, the fraction of fingerprints at each exact Hamming distance from each cell value.
    shares: Sequence[np.ndarray]

    @property
    def bits(self) -> list[int]:
        return np.concatenate(self.cells).tolist()

    def costs(self, bits: np.ndarray, corpus_size: int) -> np.ndarray:
        """Estimate the search cost of each fingerprint (column) at each threshold from -1 (row)."""
        num_radii = len(self.shares[0])
        counts_by_distance = np.zeros((num_radii, len(bits)))
        counts_by_distance[0] = corpus_size
        for cell, shares in zip(self.cells, self.shares, strict=True):
            cell_shares = shares[:, _cell_values(bits, cell)]
            counts_by_distance = np.stack(
                [
                    (counts_by_distance[: d + 1] * cell_shares[d::-1]).sum(axis=0)
                    for d in range(num_radii)
                ]
            )
        probe_counts = np.array([[comb(len(self.bits), d)] for d in range(num_radii)])
        return np.pad(
            np.cumsum(counts_by_distance + _PROBE_COST * probe_counts, axis=0),
            ((1, 0), (0, 0)),
        )


def find_hamming_links(
    fingerprints: DataFrame,
    distance: int,
    ws: Workspace,
    partition_count: int | None = None,
    max_bucket_size: int = 2048,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``distance``.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Each task
    reduces its verified pairs to star graphs, so a dense cluster yields about one edge per member.
    By default, ``partition_count`` is chosen from the table size. Neither it nor
    ``max_bucket_size``, the row count above which buckets are split, affects connectivity.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1} bits")
    size = max(fingerprints.count(), 1)
    num_partitions = partition_count or _choose_partition_count(size, distance)
    partitions = _choose_partitions(fingerprints, size, num_partitions, distance)
    entries = fingerprints.mapInArrow(
        partial(_generate_bucket_entries, partitions, size, distance), _ENTRY_SCHEMA
    )
    links = ws.store(
        _split_oversized_buckets(entries, distance, max_bucket_size, ws)
        .repartition("bucket")
        .sortWithinPartitions("bucket", desc("indexed"))
        .mapInArrow(partial(_verify_candidates, distance), _LINK_SCHEMA)
    )
    # There are far fewer links than entries, so one task can merge the star graphs from many tasks.
    return links.coalesce(links.count() // _LINKS_PER_BLOCK + 1).mapInArrow(
        _merge_stars, _LINK_SCHEMA
    )


def group_correlated_bits(correlations: np.ndarray, num_groups: int) -> list[list[int]]:
    """Split the bits evenly, greedily adding to each group the bit most correlated with its members."""
    abs_correlations = np.abs(correlations) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, num_groups)):
        group = []
        while len(group) < width:
            scores = abs_correlations[np.ix_(unassigned, group or unassigned)].sum(
                axis=1
            )
            group.append(unassigned.pop(scores.argmax()))
        groups.append(group)
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray], distance: int) -> np.ndarray:
    """Return the minimum-cost thresholds by partition (row) and fingerprint (column).

    ``costs[p][t + 1]`` is the cost of threshold ``t`` on partition ``p``. The values ``t + 1`` must
    sum to ``distance + 1``. This knapsack problem is solved by dynamic programming over partitions.
    """
    budget = distance + 1
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: used + 1] + min_costs[used::-1]
            for used in range(budget + 1)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    fingerprint_indices = np.arange(min_costs.shape[1])
    remaining = np.full(len(fingerprint_indices), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, fingerprint_indices])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


def _choose_partition_count(size: int, distance: int) -> int:
    """Choose the cheapest partition count; wider partitions need more probes but have smaller buckets."""

    def estimate_cost(num_partitions: int) -> float:
        radii = map(len, np.array_split(range(distance + 1), num_partitions))
        num_probes = sum(
            comb(BITS // num_partitions, d) for radius in radii for d in range(radius)
        )
        return num_probes * (_PROBE_COST + size / 2 ** (BITS / num_partitions))

    return min(range(1, distance + 2), key=estimate_cost)


def _choose_partitions(
    fingerprints: DataFrame, size: int, num_partitions: int, distance: int
) -> list[BitPartition]:
    """Group correlated bits into partitions and compute their cell histograms over all fingerprints."""

    def count_bit_pairs(bits: np.ndarray) -> np.ndarray:
        return (bits.T.astype(float) @ bits).ravel()

    cooccurrence = (
        _sum_count_vectors(fingerprints, count_bit_pairs).reshape(BITS, BITS) / size
    )
    covariances = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddevs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
    groups = group_correlated_bits(
        covariances / np.outer(stddevs, stddevs), num_partitions
    )
    partition_cells = [
        np.array_split(group, -(-len(group) // _CELL_BITS)) for group in groups
    ]

    def build_histograms(bits: np.ndarray) -> np.ndarray:
        values = [
            _cell_values(bits, cell) for cells in partition_cells for cell in cells
        ]
        return np.concatenate(
            [np.bincount(v, minlength=1 << _CELL_BITS) for v in values]
        )

    def sum_by_distance(histogram: np.ndarray, width: int) -> np.ndarray:
        values = np.arange(1 << width, dtype=np.uint64)
        neighbours = [
            values ^ _build_flip_masks(range(width), d)[:, None]
            for d in range(distance + 1)
        ]
        return np.stack([histogram[indices].sum(axis=0) for indices in neighbours])

    histograms = iter(
        _sum_count_vectors(fingerprints, build_histograms).reshape(-1, 1 << _CELL_BITS)
        / size
    )
    return [
        BitPartition(
            cells, [sum_by_distance(next(histograms), len(cell)) for cell in cells]
        )
        for cells in partition_cells
    ]


def _sum_count_vectors(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-length count vectors returned by ``count_fn`` over all fingerprints."""
    zero_counts = count_fn(np.zeros((0, BITS), np.uint8))

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (
                count_fn(_to_bit_matrix(_fingerprints_to_numpy(batch)))
                for batch in batches
            ),
            zero_counts,
        )
        slots = total.nonzero()[0]
        yield pa.record_batch({"slot": slots, "n": total[slots].astype(np.int64)})

    totals_df = (
        fingerprints.mapInArrow(sum_batches, "slot bigint, n bigint")
        .groupBy("slot")
        .sum("n")
    )
    slots, sums = totals_df.toArrow().columns
    return np.bincount(slots.to_numpy(), sums.to_numpy(), len(zero_counts))


def _fingerprints_to_numpy(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _to_bit_matrix(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _cell_values(bits: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return bits[:, cell] @ (1 << np.arange(len(cell)))


def _build_flip_masks(bits: Sequence[int], num_flips: int) -> np.ndarray:
    """Return every mask with exactly ``num_flips`` of the given bits set."""
    return np.array(
        [sum(1 << bit for bit in subset) for subset in combinations(bits, num_flips)],
        "u8",
    )


def _generate_bucket_entries(
    partitions: Sequence[BitPartition],
    size: int,
    distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint's index entry per partition, plus probe entries for nearby buckets."""

    def build_entries(
        buckets: np.ndarray, values: np.ndarray, indexed: bool, probing
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "bucket": buckets.view(np.int64),
                "fingerprint": values.view(np.int64),
                "indexed": np.full(len(values), indexed),
                "probing": np.full(len(values), probing),
            }
        )

    for batch in filter(len, batches):
        values = _fingerprints_to_numpy(batch)
        bits = _to_bit_matrix(values)
        allocation = allocate_thresholds(
            [part.costs(bits, size) for part in partitions], distance
        )
        for part, thresholds in zip(partitions, allocation, strict=True):
            (mask,) = _build_flip_masks(part.bits, len(part.bits))
            yield build_entries(
                mix_bits(values & mask) ^ mask, values, True, thresholds >= 0
            )
            for radius in range(1, thresholds.max() + 1):
                probe_values = values[thresholds >= radius]
                for flip in _build_flip_masks(part.bits, radius):
                    yield build_entries(
                        mix_bits(probe_values & mask ^ flip) ^ mask,
                        probe_values,
                        False,
                        True,
                    )


def _split_oversized_buckets(
    entries: DataFrame, distance: int, max_bucket_size: int, ws: Workspace
) -> DataFrame:
    """Repeatedly split oversized buckets on the bits that vary among their members.

    The varying bits are assigned round-robin to ``distance + 1`` masks, so any two fingerprints
    within ``distance`` match exactly under at least one mask.
    """
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    completed_dfs = []
    while True:
        entries = ws.store(entries)
        oversized = ws.store(
            entries.groupBy("bucket")
            .agg(count("*").alias("members"), varying_bits)
            .filter(
                (col("members") > max_bucket_size) & (bit_count("varying") > distance)
            )
            .select(
                "bucket",
                _split_mask_round_robin(col("varying"), distance + 1).alias("masks"),
            )
        )
        num_oversized = oversized.count()
        if not num_oversized:
            return union_all([*completed_dfs, entries])
        oversized = broadcast_if_small(oversized, num_oversized)
        completed_dfs.append(entries.join(oversized, "bucket", "left_anti"))
        sub_bucket = xxhash64(
            "bucket", "mask", col("fingerprint").bitwiseAND(col("mask"))
        )
        entries = (
            entries.join(oversized, "bucket")
            .withColumn("mask", explode("masks"))
            .withColumn("bucket", sub_bucket)
            .drop("mask", "masks")
        )


def _split_mask_round_robin(mask: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``num_masks`` masks."""
    bit_masks = array(*[shiftleft(lit(1).cast("long"), bit) for bit in range(BITS)])
    set_bits = F.filter(bit_masks, lambda bit_mask: mask.bitwiseAND(bit_mask) != 0)
    return transform(
        sequence(lit(0), lit(num_masks - 1)),
        lambda mask_index: aggregate(
            F.filter(set_bits, lambda _, i: i % num_masks == mask_index),
            lit(0).cast("long"),
            lambda acc, bit_mask: acc.bitwiseOR(bit_mask),
        ),
    )


def _verify_candidates(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with its bucket's indexed rows, which must be sorted first in the bucket."""
    for block in rebatch_by_key(batches, "bucket", _ROWS_PER_BLOCK):
        values = _fingerprints_to_numpy(block)
        starts = find_run_starts(block["bucket"].to_numpy())
        indexed_counts = np.add.reduceat(np.asarray(block["indexed"], np.int64), starts)
        probes = np.asarray(block["probing"]).nonzero()[0]
        buckets = np.searchsorted(starts, probes, side="right") - 1
        candidates = starts[buckets]
        ends = (starts + indexed_counts)[buckets]
        links = [np.empty((2, 0), np.uint64)]
        while (is_active := candidates < ends).any():
            probes = probes[is_active]
            candidates = candidates[is_active]
            ends = ends[is_active]
            pairs = np.stack([values[probes], values[candidates]])
            pair_distances = np.bitwise_count(pairs[0] ^ pairs[1])
            links.append(pairs[:, (pair_distances > 0) & (pair_distances <= distance)])
            candidates = candidates + 1
        yield _to_star_links(np.concatenate(links, axis=1).astype(np.int64))


def _merge_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = np.empty((2, 0), np.int64)
    for batch in batches:
        links = np.hstack([links, [batch["a"].to_numpy(), batch["b"].to_numpy()]])
        if links.shape[1] >= _LINKS_PER_BLOCK:
            yield _to_star_links(links)
            links = links[:, :0]
    yield _to_star_links(links)


def _to_star_links(links: np.ndarray) -> pa.RecordBatch:
    """Reduce each connected component to a star graph rooted at its smallest node."""
    nodes, endpoints = np.unique(links.ravel(), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        pairs = np.stack([roots[left], roots[right]])
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_leaf], "b": nodes[roots[is_leaf]]})
