from __future__ import annotations

from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.reports import repeated_bytes_report
from tallyhouse.llm.suffix_array_dedup import remove_repeated_bytes
from tallyhouse.llm.suffix_sorting import build_lcp_array, build_suffix_array
from tests.llm import brute_force
from tests.llm.texts import (
    to_multiset,
    assert_column_conflicts_resolved,
    collect_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("kept_bytes", "n_bytes", "removed_spans")


def run_and_verify(spark, rows, length=200, **options):
    docs_df = with_conflicting_columns(documents(spark, rows), *RESULT_COLUMNS)
    result_df = remove_repeated_bytes(docs_df, length, **options)
    assert collect_multiset(result_df, "doc_id", *RESULT_COLUMNS) == to_multiset(
        brute_force.repeated_bytes(rows, length)
    )
    return result_df


@settings(max_examples=500)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 255]), max_size=90),
    st.sampled_from([1, 3, 11, 100]),
)
def test_suffix_and_lcp_arrays_match_brute_force(symbols, depth):
    data = bytes(symbols)
    text = np.array(symbols, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert build_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


def test_removes_all_occurrences_without_crossing_document_boundaries(spark):
    rows = [
        (1, "xabcdy"),
        (2, "abcd"),
        (3, "-zzzzz-"),
        (4, "12"),
        (5, "34"),
        (6, "1234"),
    ]
    result_df = run_and_verify(spark, rows + [(7, "pqré"), (8, "pqrè")], length=4)
    expected_texts = ["xy", "", "--", "12", "34", "1234", "�", "�"]
    assert sorted(collect_multiset(result_df, "doc_id", "text")) == list(
        enumerate(expected_texts, start=1)
    )
    assert_column_conflicts_resolved(result_df)


@pytest.mark.parametrize(
    "length, max_group_bytes", [(1, 1000), (14, 100_000), (14, 60)]
)
def test_splitting_oversized_anchor_groups_preserves_result(
    spark, length, max_group_bytes
):
    rng = Random(length)
    rows = [(n, "".join(rng.choices("aab\0", k=rng.randrange(200)))) for n in range(60)]
    rows += [(60, "a" * 100), (61, "ab" * 8 + "!"), (62, "cd" * 7 + "c")]
    run_and_verify(spark, rows, length, max_group_bytes=max_group_bytes)


def test_handles_nulls_duplicates_skew_and_long_texts(spark):
    passage = generate_text(1, 50)
    long_text = generate_text(2, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (None, passage),
        (3, generate_text(3, 60)),
        (3, generate_text(3, 60)),
        (3, "x"),
    ]
    rows += [
        (4, long_text),
        (5, long_text[57_000:66_000]),
        (6, "y" * 200),
        (7, "z" * 201),
    ]
    rows += [(8, "na " * 50_000)] + [(9, generate_text(4, 40))] * 300
    rows += [
        (n, f"{generate_text(n, n % 9)} {passage} {generate_text(-n, n % 5)}")
        for n in range(10, 200)
    ]
    run_and_verify(spark, rows, max_group_bytes=5000)


def test_handles_empty_input(spark):
    run_and_verify(spark, [])


def test_report_matches_brute_force_on_sample_corpus(spark, sample, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, n_bytes, spans in brute_force.repeated_bytes(
            sample("documents", "doc_id", "text"), 200
        )
    ]
    assert collect_multiset(
        repeated_bytes_report(spark, sample_dir), "*"
    ) == to_multiset(expected)
