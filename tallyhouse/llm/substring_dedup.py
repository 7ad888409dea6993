"""Remove passages duplicated from earlier documents, using prefix-partitioned suffix trees.

The word-level suffix tree of the corpus is never built in full. As in ERA (Mansour et al., 2011),
prefixes are extended until the suffixes under each fit in memory, and tasks build the subtrees
independently. An internal node at least one window deep represents a repeat, and its leaves are
the occurrences. The windows of consecutive leaves merge into the maximal repeated passages.

Only suffixes in shared :mod:`~tallyhouse.llm.segments` can fall under such a node, and one leaf
represents all copies of its segment. Each leaf is shuffled as a *path*: the hashes of its first 3,
9, 27, ... words up to the window size, which is less than a tenth the size of the words themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    concat_ranges,
    hash_ngrams,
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
from tallyhouse.llm.workspace import (
    Workspace,
    broadcast_if_small,
    materialize_result,
    workspace,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.rows import union_all
from tallyhouse.session import get_shuffle_partitions

_SUBTREES_PER_TASK = 4
_SMALL_SUBTREE_SIZE = 1 << 13
_LEAVES_PER_BLOCK = 1 << 15
_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")
_RESULT_SCHEMA = (
    f"text string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, max_leaves: int = 250_000
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. All matches are computed
    against the original input. Rows with equal ids are not deduplicated against each other, and
    rows with a null id are excluded from matching. Nothing is removed from null, empty or short
    texts.

    ``text`` is replaced by the remaining text with its original spacing, or an empty string if it
    was null. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (maximal spans as end-exclusive
    word offsets), replacing any existing columns with those names. ``max_leaves`` caps the number
    of leaves per subtree, which bounds memory use without affecting the result.
    """
    doc_id, start = col("key.id"), col("start")
    texts = select_keyed_texts(documents).filter(doc_id.isNotNull())
    segmenter = Segmenter(_hash_words, window, -(-window // 4))
    with workspace(documents.sparkSession, "suffix-trees") as ws:
        occurrences = find_shared_occurrences(
            texts, segmenter, F.min(doc_id) < F.max(doc_id), ws
        )
        segments = ws.store(
            deduplicate_segments(occurrences).withColumns(
                {"segment": monotonically_increasing_id(), "first_doc": doc_id}
            )
        )
        segment_texts = join_segments_to_texts(segments.drop(*SEGMENT_KEY), texts)
        duplicate_windows = _find_duplicate_windows(
            segment_texts, _comparison_depths(window), max_leaves, ws
        )

        # Later copies of a segment are removed entirely. From the first copy, remove only the
        # windows that occur earlier in other segments.
        def make_span(begin, length):
            return struct(begin.alias("start"), (begin + length).alias("end"))

        removed_spans = when(
            doc_id > col("first_doc"), array(make_span(start, col("length")))
        ).otherwise(
            transform("offsets", lambda offset: make_span(start + offset, window))
        )
        segment_offsets = segments.join(duplicate_windows, "segment", "left")
        joined = skew_join(
            occurrences,
            segment_offsets.select(*SEGMENT_KEY, "first_doc", "offsets"),
            SEGMENT_KEY,
        )
        spans = materialize_result(
            collect_spans_by_text(joined.select("key", inline(removed_spans))),
            "passages",
        )
    result_struct = arrow_udf(_remove_word_spans, _RESULT_SCHEMA)(
        text_bytes(), "removed_spans"
    )
    return with_struct_fields(join_on_key(documents, spans, row_key()), result_struct)


def _comparison_depths(window: int) -> list[int]:
    """Return the depths, in words, at which paths are compared.

    Most paths diverge early. Depth 1 is skipped because nearly all one-word prefixes have too many
    leaves in a large corpus.
    """
    return [
        *(3**power for power in range(1, window.bit_length()) if 3**power < window),
        window,
    ]


def _find_duplicate_windows(
    segment_texts: DataFrame, depths: Sequence[int], max_leaves: int, ws: Workspace
) -> DataFrame:
    """Materialize, per ``segment``, the ``offsets`` of windows found in an earlier document."""
    path_columns = [f"path_{depth}" for depth in depths]
    inner_fields = "".join(f"{name} int, " for name in path_columns[:-1])
    schema = f"segment bigint, first_doc bigint, offset int, {inner_fields}{path_columns[-1]} bigint"
    spark = segment_texts.sparkSession
    with workspace(spark, "leaves") as leaves_ws:
        leaves = leaves_ws.store(
            segment_texts.mapInArrow(partial(_leaves, depths), schema)
        )
        # Each task needs several subtrees for the load to be balanced.
        target_size = leaves.count() // (
            _SUBTREES_PER_TASK * get_shuffle_partitions(spark)
        )
        max_subtree_size = min(max_leaves, max(target_size, _SMALL_SUBTREE_SIZE))
        leaves = _with_prefixes(leaves, path_columns, max_subtree_size, leaves_ws)
        subtree_duplicates = (
            leaves.filter(col("crowd_first_doc").isNull())
            .drop("crowd_first_doc")
            .repartition("prefix")
            .sortWithinPartitions("prefix")
            .mapInArrow(partial(_search_subtrees, depths), "segment bigint, offset int")
        )
        # A prefix that is still oversized at full length is a single window-depth node, so the
        # aggregation has already identified its duplicates.
        oversized_duplicates = leaves.filter(col("crowd_first_doc") < col("first_doc"))
        duplicates = subtree_duplicates.union(
            oversized_duplicates.select("segment", "offset")
        )
        offsets = collect_list("offset").alias("offsets")
        return ws.store(duplicates.groupBy("segment").agg(offsets))


def _with_prefixes(
    leaves: DataFrame, path_columns: Sequence[str], max_leaves: int, ws: Workspace
) -> DataFrame:
    """Add each leaf's shortest ``prefix`` that has at most ``max_leaves`` leaves under it.

    If even the full path exceeds the limit, ``crowd_first_doc`` holds the smallest document id
    among the leaves with that path.
    """
    assigned_dfs = []
    for path_column in path_columns:
        # Each path column hashes all the words up to its depth, so it identifies the whole prefix.
        leaves = leaves.withColumn("prefix", col(path_column).cast("long")).drop(
            "crowd_first_doc"
        )
        oversized_prefixes = ws.store(
            leaves.groupBy("prefix")
            .agg(
                count("*").alias("leaves"), F.min("first_doc").alias("crowd_first_doc")
            )
            .filter(col("leaves") > max_leaves)
            .drop("leaves")
        )
        oversized_count = oversized_prefixes.count()
        if not oversized_count:
            leaves = leaves.withColumn("crowd_first_doc", lit(None).cast("long"))
            break
        oversized_prefixes = broadcast_if_small(oversized_prefixes, oversized_count)
        assigned_dfs.append(leaves.join(oversized_prefixes, "prefix", "left_anti"))
        leaves = ws.store(leaves.join(oversized_prefixes, "prefix"))
    return union_all([*assigned_dfs, leaves])


def _hash_words(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _leaves(
    depths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one leaf row for each window of each input segment."""
    window = depths[-1]
    for batch in filter(len, batches):
        hashed_texts = [_hash_words(text) for text in batch["text"].to_pylist()]
        word_counts = np.fromiter(map(len, hashed_texts), np.int64)
        word_hashes = np.concatenate(hashed_texts)

        segment_lists = batch["segments"]
        segments = pa.RecordBatch.from_struct_array(segment_lists.flatten())
        text_starts = np.repeat(
            np.cumsum(word_counts) - word_counts,
            segment_lists.value_lengths().to_numpy(),
        )
        window_counts = segments["length"].to_numpy() - window + 1
        segment_indices = np.repeat(np.arange(len(segments)), window_counts)
        offsets = concat_ranges(window_counts)
        positions = (text_starts + segments["start"].to_numpy())[
            segment_indices
        ] + offsets

        leaves = segments.select(["segment", "first_doc"]).take(segment_indices)
        leaves = leaves.append_column("offset", pa.array(offsets, pa.int32()))
        for depth in depths:
            hashes = hash_ngrams(word_hashes, depth)[positions]
            path_hashes = hashes.astype(np.int64 if depth == window else np.int32)
            leaves = leaves.append_column(f"path_{depth}", pa.array(path_hashes))
        yield leaves


def _search_subtrees(
    depths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the leaves that share a window-depth node with a leaf from an earlier document."""
    for block in rebatch_by_key(batches, "prefix", _LEAVES_PER_BLOCK):
        paths = [block[f"path_{depth}"].to_numpy() for depth in depths]
        order, branch_depths = _build_subtree(paths, depths)
        # The leaves of a window-depth node are contiguous; a shallower branch starts the next node.
        is_node_start = branch_depths < depths[-1]
        doc_ids = block["first_doc"].to_numpy()[order]
        min_doc_ids = np.minimum.reduceat(doc_ids, is_node_start.nonzero()[0])
        is_duplicate = doc_ids > min_doc_ids[np.cumsum(is_node_start) - 1]
        yield block.select(["segment", "offset"]).take(order[is_duplicate])


def _build_subtree(
    paths: Sequence[np.ndarray], depths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a subtree's leaf order and the depth at which each leaf branches from the previous one.

    The tree is built top-down. Each level splits the nodes that still have multiple leaves into
    child nodes. A leaf that is the only one under its node is skipped at deeper levels.
    """
    order = np.arange(len(paths[0]))
    branch_depths = np.zeros(len(order), np.int64)
    active_slots = np.arange(len(order))
    node_ids = np.zeros(len(order), np.int64)
    for path_hashes, depth in zip(paths, depths, strict=True):
        leaves = order[active_slots]
        order[active_slots] = leaves = leaves[
            np.lexsort((path_hashes[leaves], node_ids))
        ]
        edges = path_hashes[leaves]
        matches_previous = np.zeros(len(active_slots) + 1, bool)
        matches_previous[1:-1] = (node_ids[1:] == node_ids[:-1]) & (
            edges[1:] == edges[:-1]
        )
        branch_depths[active_slots[matches_previous[:-1]]] = depth
        is_internal = matches_previous[:-1] | matches_previous[1:]
        active_slots = active_slots[is_internal]
        node_ids = np.cumsum(~matches_previous[:-1])[is_internal]
    return order, branch_depths


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts = []
    word_counts = []
    removed_counts = []
    merged_spans = list(merge_spans(spans))
    for text, text_spans in zip(texts.to_pylist(), merged_spans, strict=True):
        word_counts.append(len(text.split()))
        removed_counts.append(sum(end - start for start, end in text_spans))
        if text_spans:
            tokens = _WORD_AND_SPACE_PATTERN.findall(text)
            bounds = [0, *(bound for span in text_spans for bound in span), len(tokens)]
            retained_spans = zip(bounds[::2], bounds[1::2], strict=True)
            text = b"".join(
                b"".join(tokens[start:end]) for start, end in retained_spans
            ).rstrip()
        cleaned_texts.append(text)
    return pa.StructArray.from_arrays(
        [
            pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            pa.array(word_counts, pa.int64()),
            pa.array(removed_counts, pa.int64()),
            pa.array(merged_spans, ARROW_SPANS_TYPE),
        ],
        ["text", "n_words", "n_removed", "removed_spans"],
    )
