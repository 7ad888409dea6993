from __future__ import annotations

from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from tallyhouse.llm.reports import repeated_passage_report
from tallyhouse.llm.substring_dedup import (
    _build_subtree,
    _with_prefixes,
    remove_repeated_passages,
)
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


def run_and_verify(spark, rows, window=50, **options):
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_words", "n_removed", "removed_spans"
    )
    result_df = remove_repeated_passages(docs_df, window, **options)
    actual = []
    for row in result_df.toArrow().to_pylist():
        kept_words = brute_force.split_on_whitespace(row["text"])
        assert row["n_removed"] == row["n_words"] - len(kept_words)
        actual.append((row["doc_id"], kept_words, row["n_words"], row["removed_spans"]))
    assert to_multiset(actual) == to_multiset(
        brute_force.repeated_passages(rows, window)
    )
    return result_df


def test_keeps_passage_in_first_document_and_preserves_whitespace(spark):
    rows = [
        (3, "b c d e"),
        (1, " a b c a b c "),
        (2, "x\n\na\tb  c d e\ny"),
        (4, "A b c\xa0d"),
    ]
    result_df = run_and_verify(spark, rows, window=3)
    expected_texts = {1: " a b c a b c ", 2: "x\n\nd e\ny", 3: "", 4: "A b c\xa0d"}
    assert dict(collect_multiset(result_df, "doc_id", "text").keys()) == expected_texts
    assert_column_conflicts_resolved(result_df)


@pytest.mark.parametrize(
    "window, max_leaves", [(1, 10), (8, 100_000), (8, 3), (12, 40)]
)
def test_result_is_independent_of_subtree_size(spark, window, max_leaves):
    rng = Random(window)
    rows = [
        (n // 2, " ".join(rng.choices("aab", k=rng.randrange(60)))) for n in range(80)
    ]
    run_and_verify(
        spark,
        rows + [(50, "a " * 90), (51, "a b " * 40)],
        window,
        max_leaves=max_leaves,
    )


def test_handles_nulls_duplicates_skew_and_long_texts(spark):
    passage = generate_text(1, 70)
    long_text = generate_text(2, 140_000)
    cross_chunk_passage = " ".join(long_text.split()[65_500:65_600])
    rows = [
        (-5, None),
        (1, ""),
        (None, passage),
        (2, passage),
        (2, passage),
        (3, generate_text(1, 49)),
    ]
    rows += [
        (4, long_text),
        (5, f"{cross_chunk_passage} then {long_text[-600:]}"),
        (2**40, generate_text(1, 50)),
    ]
    rows += [
        (n, f"{generate_text(n, n % 9)} {passage} {generate_text(-n, n % 5)}")
        for n in range(10, 200)
    ]
    run_and_verify(spark, rows, max_leaves=50)


def test_handles_empty_input(spark):
    run_and_verify(spark, [])


def test_prefixes_are_extended_only_for_oversized_groups(spark):
    leaves_df = spark.range(3000).selectExpr(
        "id AS first_doc",
        "if(id < 2000, 1, 2 + id % 20) AS short",
        "if(id < 1000, 100, 101 + id) AS long",
    )
    with workspace(spark, "prefixes") as ws:
        prefixed_df = _with_prefixes(leaves_df, ["short", "long"], 50, ws)
        group_sizes = collect_multiset(prefixed_df, "prefix", "crowd_first_doc")
    assert group_sizes.pop((100, 0)) == 1000
    assert Counter(group_sizes.values()) == {1: 1000, 50: 20}


def test_build_subtree_returns_branch_depths_of_adjacent_leaves():
    paths = np.array([[2, 5, 1], [1, 7, 7], [2, 4, 1], [2, 5, 0], [2, 5, 1]]).T
    order, branch_depths = _build_subtree(paths, [1, 3, 9])
    assert (order.tolist(), branch_depths.tolist()) == (
        [1, 2, 3, 0, 4],
        [0, 0, 1, 3, 9],
    )


def test_report_matches_brute_force_on_sample_corpus(spark, sample, sample_dir):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, kept_words, n_words, _ in brute_force.repeated_passages(
            sample("documents", "doc_id", "text"), 50
        )
    ]
    assert collect_multiset(
        repeated_passage_report(spark, sample_dir), "*"
    ) == to_multiset(expected)
