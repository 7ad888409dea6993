from __future__ import annotations

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from tallyhouse.llm.reports import default_tokenizer_file, packing_report
from tallyhouse.llm.tokens import Encoder
from tests.llm.texts import (
    to_multiset,
    assert_column_conflicts_resolved,
    collect_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

edge_case_fragments = st.sampled_from(
    [" ", "  ", "\n", "\x1c", "\x85", "'s", "'LL", "12", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def tokenize_into_chunks(tokenizer: Tokenizer, rows: list[tuple], capacity: int):
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
        for chunk_index, (start, chunk) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_gapless_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    placements = collect_multiset(packed_df, "sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(placements.elements()):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=300)
@given(
    parts=st.lists(
        st.text() | edge_case_fragments | st.sampled_from(["a" * 600, " " * 600])
    )
)
def test_encoder_matches_reference_tokenizer(encoders, parts):
    encoder, reference_tokenizer = encoders
    [ids] = encoder.encode(pa.array(["".join(parts)]))
    assert (
        ids == reference_tokenizer.encode("".join(parts), add_special_tokens=False).ids
    )


@settings(max_examples=300)
@given(st.lists(st.integers(1, 16)), st.sampled_from([16, 17, 31]))
def test_best_fit_selects_fullest_bin_that_fits(lengths, capacity):
    bin_loads = {}
    for length, bin_id, offset in zip(
        lengths, *pack_best_fit(lengths, capacity), strict=True
    ):
        best_load = max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        assert offset == bin_loads.get(bin_id, 0) == best_load
        bin_loads[bin_id] = offset + length


def test_packing_round_trips_edge_case_documents(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, " a" * 63),
        (4, " a" * 64),
        (5, " a" * 127),
    ]
    rows += (
        [(6, generate_text(1, 20_000))]
        + [(7, "again")] * 40
        + [(n, generate_text(n, n)) for n in range(8, 99)]
    )
    docs_df = with_conflicting_columns(
        documents(spark, rows), "ids", "length", "piece", "start"
    )
    pieces_df = tokenize_and_split(docs_df, default_tokenizer_file(), 64)
    expected = list(tokenize_into_chunks(tokenizer, rows, 64))
    assert collect_multiset(pieces_df, "*") == to_multiset(expected)

    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "sequence_id", "offset"), 64, shard_size=200
    )
    assert_column_conflicts_resolved(packed_df)
    count_gapless_sequences(packed_df, 64)
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        )
    ]
    assert to_multiset(unpacked) == to_multiset(
        (piece[0], piece[-1]) for piece in expected
    )


def test_invalid_lengths_get_null_offset(spark):
    lengths_df = spark.sql("SELECT explode(array(0, 4, 5, NULL)) AS length")
    expected = {(0, None), (4, 0), (5, None), (None, None)}
    assert (
        set(collect_multiset(pack_pieces(lengths_df, 4), "length", "offset"))
        == expected
    )


def test_unassigned_pieces_are_excluded_from_sequences(spark):
    rows = [(1, " a"), *[(n, " a" * 9) for n in range(2, 9)]]
    pieces_df = tokenize_and_split(documents(spark, rows), default_tokenizer_file())
    assert collect_multiset(
        assemble_sequences(pack_pieces(pieces_df, 4)), "length", "doc_ids"
    ) == {(2, (1,)): 1}


def test_handles_empty_input(spark):
    pieces_df = tokenize_and_split(documents(spark, []), default_tokenizer_file())
    assert assemble_sequences(pack_pieces(pieces_df)).collect() == []


def test_packing_is_near_optimal_on_sample_corpus(spark, tokenizer, sample, sample_dir):
    pieces = list(
        tokenize_into_chunks(tokenizer, sample("documents", "doc_id", "text"), 2048)
    )
    report_df = packing_report(spark, sample_dir)
    expected = to_multiset((*piece[:-1], zlib.crc32(piece[-1])) for piece in pieces)
    assert (
        collect_multiset(report_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert (
        count_gapless_sequences(report_df, 2048)
        <= 1.01 * sum(p[3] for p in pieces) / 2048
    )
