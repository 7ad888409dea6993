"""Remove long byte sequences that occur more than once in a corpus (based on Lee et al., 2022).

A suffix array over the whole corpus would not fit on one machine. Because equal substrings have
equal anchors (see :mod:`~tallyhouse.llm.segments`), the distinct segments are partitioned by
anchor, and each task builds suffix arrays over small blocks of complete anchor groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    substring,
)

from tallyhouse.llm.arrays import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    concat_ranges,
    merge_spans,
    rebatch_by_key,
)
from tallyhouse.llm.corpus import (
    join_on_key,
    select_keyed_texts,
    row_key,
    text_bytes,
    with_struct_fields,
)
from tallyhouse.llm.segments import (
    SEGMENT_KEY,
    Segmenter,
    join_segments_to_texts,
    deduplicate_segments,
    find_shared_occurrences,
    collect_spans_by_text,
)
from tallyhouse.llm.suffix_sorting import build_lcp_array, build_suffix_array
from tallyhouse.llm.workspace import (
    Workspace,
    broadcast_if_small,
    materialize_result,
    workspace,
)
from tallyhouse.operators.joins import skew_join

_BLOCK_BYTES = 1 << 18
_RESULT_SCHEMA = (
    f"kept_bytes binary, n_bytes bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
)


def remove_repeated_bytes(
    documents: DataFrame, length: int = 200, max_group_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs at more than one position.

    All occurrences are removed, including the first. Occurrences may be in the same document and
    may overlap, but never cross document boundaries. Ids are ignored, so they may be null or
    duplicated, and a duplicate row counts as another occurrence. Nothing is removed from null,
    empty or short texts.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal spans as end-exclusive byte offsets)
    and ``kept_bytes``, replacing any existing columns with those names. ``text`` is replaced by the
    remaining text, with U+FFFD where a removal split a character. ``max_group_bytes`` is an
    approximate cap on the bytes that one anchor contributes to a suffix array, which bounds memory
    use without affecting the result.
    """
    with workspace(documents.sparkSession, "suffix-arrays") as ws:
        texts = select_keyed_texts(documents).withColumn("copies", lit(1).cast("long"))
        spans = _find_repeated_spans(
            texts, length, -(-length // 4), max_group_bytes, ws
        )
        spans_by_text = materialize_result(
            collect_spans_by_text(spans), "repeated-bytes"
        )
    result_struct = arrow_udf(_remove_byte_spans, _RESULT_SCHEMA)(
        text_bytes(), "removed_spans"
    )
    result = with_struct_fields(
        join_on_key(documents, spans_by_text, row_key()), result_struct
    )
    return result.withColumn("text", make_valid_utf8(col("kept_bytes").cast("string")))


def _find_repeated_spans(
    texts: DataFrame, length: int, ngram_size: int, max_group_bytes: int, ws: Workspace
) -> DataFrame:
    """Return ``(key, start, end)`` for each repeated span, counting each text ``copies`` times."""
    occurrence_count = F.sum(col("copies") + col("anchor_recurs").cast("int"))
    segmenter = Segmenter(partial(np.frombuffer, dtype=np.uint8), length, ngram_size)
    occurrences = find_shared_occurrences(texts, segmenter, occurrence_count > 1, ws)
    segments = ws.store(
        deduplicate_segments(occurrences, F.sum("copies").alias("copies"))
    )

    anchor_sizes = segments.groupBy("anchor").agg(F.sum("length").alias("bytes"))
    skewed_anchors = ws.store(
        anchor_sizes.filter(col("bytes") > max_group_bytes).select("anchor")
    )
    skewed_count = skewed_anchors.count() if ngram_size < length else 0

    content = substring("text", col("start") + 1, col("length")).alias("text")
    segment_texts = (
        join_segments_to_texts(segments, texts)
        .select("text", inline("segments"))
        .select(*SEGMENT_KEY, "copies", content)
    )
    if not skewed_count:
        repeats = _find_segment_repeats(segment_texts, length)
    else:
        # Skew comes from a common phrase in many different contexts. Longer n-grams separate them.
        segment_texts = ws.store(segment_texts)
        skewed_anchors = broadcast_if_small(skewed_anchors, skewed_count)
        skewed_texts = segment_texts.join(skewed_anchors, "anchor", "left_semi").select(
            struct(*SEGMENT_KEY).alias("key"), "text", "copies"
        )
        next_ngram_size = length - (length - ngram_size) // 4
        skewed_spans = _find_repeated_spans(
            skewed_texts, length, next_ngram_size, max_group_bytes, ws
        )
        repeats = _find_segment_repeats(
            segment_texts.join(skewed_anchors, "anchor", "left_anti"), length
        ).unionByName(
            skewed_spans.select(
                "key.*", col("start").alias("from"), col("end").alias("to")
            )
        )
    start = col("start")
    return skew_join(occurrences, ws.store(repeats), SEGMENT_KEY).select(
        "key", (start + col("from")).alias("start"), (start + col("to")).alias("end")
    )


def _find_segment_repeats(segment_texts: DataFrame, length: int) -> DataFrame:
    """Return the repeated byte ranges (``from``, ``to``) within each segment."""
    segments_per_block = max(_BLOCK_BYTES // (2 * length), 1)

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, "anchor", segments_per_block):
            yield _find_block_repeats(block, length)

    by_anchor = segment_texts.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(
        find_partition_repeats, "anchor bigint, digest bigint, `from` int, `to` int"
    )


def _find_block_repeats(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    segment_texts = block["text"].to_pylist()
    sizes = np.fromiter(map(len, segment_texts), np.int64)
    offsets = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(segment_texts), np.uint8)

    # Weight each suffix by its segment's copy count, or by zero if fewer than `length` bytes of
    # the segment remain.
    substring_counts = sizes - length + 1
    weights = np.zeros(len(text), np.int64)
    weights[np.repeat(offsets, substring_counts) + concat_ranges(substring_counts)] = (
        np.repeat(block["copies"].to_numpy(), substring_counts)
    )

    suffix_array = build_suffix_array(text, length)
    substring_ids = np.cumsum(build_lcp_array(text, suffix_array, length) < length)
    occurrence_counts = np.bincount(substring_ids, weights[suffix_array])
    is_repeated = np.zeros(len(text), bool)
    is_repeated[suffix_array] = (occurrence_counts > 1)[substring_ids]
    is_repeated &= weights > 0

    # Break runs at segment boundaries, which they could otherwise cross when `length` is 1.
    continues_run = np.zeros(len(text) + 1, bool)
    continues_run[1:-1] = is_repeated[1:] & is_repeated[:-1]
    continues_run[offsets] = False
    run_starts = (is_repeated & ~continues_run[:-1]).nonzero()[0]
    run_ends = (is_repeated & ~continues_run[1:]).nonzero()[0]
    segment_indices = np.searchsorted(offsets, run_starts, side="right") - 1
    return (
        block.select(SEGMENT_KEY)
        .take(segment_indices)
        .append_column(
            "from", pa.array(run_starts - offsets[segment_indices], pa.int32())
        )
        .append_column(
            "to", pa.array(run_ends + length - offsets[segment_indices], pa.int32())
        )
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for text, text_spans in zip(texts.to_pylist(), merge_spans(spans), strict=True):
        bounds = [0, *(bound for span in text_spans for bound in span), len(text)]
        kept_bytes = b"".join(
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
        results.append((kept_bytes, len(text), len(text) - len(kept_bytes), text_spans))
    fields = {
        "kept_bytes": pa.binary(),
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": ARROW_SPANS_TYPE,
    }
    return pa.array(results, pa.struct(fields))
