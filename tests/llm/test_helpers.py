from __future__ import annotations

import os
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import hash_ngrams, rebatch_by_key
from tallyhouse.llm.learning import fit_logistic, sample_labelled_rows, sigmoid
from tallyhouse.llm.segments import Segmenter
from tallyhouse.llm.workspace import materialize_result, workspace
from tallyhouse.sources.tables import create_local_df
from tests.llm.brute_force import windows
from tests.llm.texts import LABEL, collect_multiset, documents


@settings(max_examples=200)
@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(1, 7))
def test_rebatch_preserves_rows_without_splitting_key_groups(
    keys, input_batch_size, target_batch_size
):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = rebatch_by_key(
        table.to_batches(input_batch_size), "key", target_batch_size
    )
    batches = [batch["key"].to_pylist() for batch in batches]
    assert sum(batches, []) == sorted(keys)
    assert all(
        previous[-1] != current[0] for previous, current in zip(batches, batches[1:])
    )
    assert all(batch.index(batch[-1]) < target_batch_size for batch in batches)


@settings(max_examples=200)
@given(st.lists(st.integers(0, 1), max_size=80), st.integers(1, 20))
def test_hashes_match_iff_ngrams_are_equal(symbols, length):
    ngrams = [ngram for _, ngram in windows(tuple(symbols), length)]
    hashes = hash_ngrams(np.array(symbols, np.uint8), length).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@settings(max_examples=200)
@given(st.text("ab", min_size=8, max_size=120), st.integers(1, 8))
def test_each_window_maps_to_one_segment_and_equal_windows_share_anchor(
    text, ngram_size
):
    segmenter = Segmenter(lambda data: np.frombuffer(data, np.uint8), 8, ngram_size)
    [segments] = segmenter.places(
        [pa.record_batch({"id": [1], "text": [text.encode()]})]
    )
    anchors = {
        segment["start"] + offset: segment["anchor"]
        for segment in segments.to_pylist()
        for offset in range(segment["length"] - 7)
    }
    assert list(anchors) == list(range(len(text) - 7))
    assert max(segments["length"].to_pylist()) < 16
    pairs = {(window, anchors[start]) for start, window in windows(text, 8)}
    assert len(pairs) == len(dict(pairs))


def test_workspace_deletes_intermediate_files_and_keeps_result(spark):
    with workspace(spark, "numbers") as scratch:
        intermediate_df = scratch.store(spark.range(3))
        files = [urlparse(uri).path for uri in intermediate_df.inputFiles()]
        result_df = materialize_result(intermediate_df, "numbers")
    assert files and not any(map(os.path.exists, files))
    assert result_df.count() == 3


def test_sample_is_bounded_with_duplicate_ids_and_skips_invalid_or_conflicting_labels(
    spark,
):
    docs_df = documents(
        spark, [(n % 6, f"text {n}") for n in range(60)] + [(None, "no id")]
    )
    labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (5, 1),
        (None, 1),
    ]
    labels = create_local_df(spark, [(*label, None) for label in labels], LABEL)
    full_sample = collect_multiset(
        sample_labelled_rows(docs_df, labels, "quality", 10), "doc_id", "label"
    )
    assert full_sample == {(0, 1): 1, (4, 0): 1, (5, 1): 1}
    assert sample_labelled_rows(docs_df, labels, "quality", 2).count() == 2


def test_logistic_regression_recovers_weights_with_non_negative_constraint():
    features = np.random.default_rng(0).normal(size=(3, 5000))
    targets = sigmoid(np.array([2, 0.5, -0.01]) @ features - 1)
    weights, intercept = fit_logistic(
        [(np.arange(5000), x) for x in features], targets, 0.1
    )
    assert [*weights, intercept] == pytest.approx([2, 0.5, 0, -1], abs=0.02)
    assert weights[2] == 0
