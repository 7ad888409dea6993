"""Prefilter text for duplicate window detection, with no false negatives.

A window's *anchor* is the minimum hash of its n-grams (a minimizer; Roberts et al., 2004), so
identical windows have identical anchors. Adjacent windows usually share an anchor, and the text
covered by such a run is a *segment*. A segment whose anchor occurs nowhere else has no duplicate
window, and identical segments only need indexing once. Both checks run on rows without the text,
so the suffix structures process each shared segment once, however often it occurs in the corpus.

Segments are treated as duplicates when both their anchors and 64-bit content digests match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, sort_array, struct
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import concat_ranges, hash_ngrams, find_run_starts
from tallyhouse.llm.workspace import Workspace, workspace
from tallyhouse.operators.joins import skew_join

SEGMENT_KEY = ["anchor", "digest"]

_OCCURRENCE_FIELDS = {
    "start": ("int", np.int32),
    "length": ("int", np.int32),
    "anchor": ("bigint", np.int64),
    "digest": ("bigint", np.int64),
    "anchor_recurs": ("boolean", np.bool_),
}

# Long texts are processed in chunks of this many windows. Each hash's low bits are replaced by its
# position in the chunk, so a single minimum gives both the smallest hash and its position.
_CHUNK_SIZE = 1 << 16
_POSITION_MASK = np.uint64((1 << 20) - 1)


@dataclass(frozen=True)
class Segmenter:
    """Segments texts encoded by ``symbols``, with ``window`` and ``gram`` as sizes in symbols."""

    symbols: Callable[[bytes], np.ndarray]
    window: int
    gram: int

    def __post_init__(self):
        if not 1 <= self.gram <= self.window <= _CHUNK_SIZE:
            raise ValueError(
                f"a window has 1 to {_CHUNK_SIZE} symbols, and a gram no more than it"
            )

    def places(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode each row into one row per segment occurrence, dropping ``text``."""
        for batch in batches:
            row_indices, chunk_segments = [], []
            for row_index, text in enumerate(batch["text"].to_pylist()):
                symbols = self.symbols(text)
                for offset in range(0, len(symbols) - self.window + 1, _CHUNK_SIZE):
                    chunk = symbols[offset : offset + _CHUNK_SIZE + self.window - 1]
                    row_indices.append(row_index)
                    chunk_segments.append(self._cut(chunk, offset))
            if chunk_segments:
                counts = [len(segments[0]) for segments in chunk_segments]
                occurrences = batch.drop_columns("text").take(
                    np.repeat(row_indices, counts)
                )
                for (name, (_, dtype)), parts in zip(
                    _OCCURRENCE_FIELDS.items(), zip(*chunk_segments), strict=True
                ):
                    values = np.concatenate(parts).astype(dtype)
                    occurrences = occurrences.append_column(name, pa.array(values))
                yield occurrences

    def _cut(self, symbols: np.ndarray, offset: int) -> tuple[np.ndarray, ...]:
        hashes = hash_ngrams(symbols, self.gram)
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        grams_per_window = self.window - self.gram + 1
        covered = 1
        while covered < grams_per_window:
            step = min(covered, grams_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step

        run_starts = find_run_starts(minimizers)
        starts = run_starts[
            find_run_starts(hashes[minimizers[run_starts] & _POSITION_MASK])
        ]
        ends = np.append(starts[1:], len(minimizers))
        if (ends - starts).max() > self.window:
            # Split long runs, since periodic text can keep the same anchor indefinitely.
            split_counts = -((starts - ends) // self.window)
            starts = np.repeat(starts, split_counts) + self.window * concat_ranges(
                split_counts
            )
            ends = np.append(starts[1:], len(minimizers))

        lengths = ends - starts + self.window - 1
        view = memoryview(symbols)
        extents = zip(starts.tolist(), lengths.tolist(), strict=True)
        digests = np.array(
            [xxh3_64_intdigest(view[s : s + n]) for s, n in extents], np.uint64
        )
        first_minimizers = minimizers[starts]
        anchors = hashes[first_minimizers & _POSITION_MASK]
        return (
            starts + offset,
            lengths,
            anchors,
            digests,
            first_minimizers != minimizers[ends - 1],
        )


def find_shared_occurrences(
    texts: DataFrame, segmenter: Segmenter, is_shared: Column, ws: Workspace
) -> DataFrame:
    """Materialize the segment occurrences whose anchor group satisfies aggregate ``is_shared``.

    Each row has the columns of ``texts`` except ``text``; ``start`` and ``length`` in symbols;
    ``anchor`` and ``digest``; and ``anchor_recurs``, true if the anchor repeats in the segment.
    """
    occurrence_ddl = ", ".join(
        f"{name} {sql_type}" for name, (sql_type, _) in _OCCURRENCE_FIELDS.items()
    )
    schema = f"{texts.drop('text').schema.toDDL()}, {occurrence_ddl}"
    with workspace(texts.sparkSession, "segments") as temp_ws:
        occurrences = temp_ws.store(texts.mapInArrow(segmenter.places, schema))
        shared_anchors = (
            occurrences.groupBy("anchor")
            .agg(is_shared.alias("shared"))
            .filter("shared")
        )
        return ws.store(
            skew_join(occurrences, shared_anchors.select("anchor"), ["anchor"])
        )


def deduplicate_segments(occurrences: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per segment with its first occurrence's ``key``, ``start`` and ``length``."""
    first = F.min(struct("key", "start", "length")).alias("first")
    return (
        occurrences.groupBy(*SEGMENT_KEY)
        .agg(first, *aggregates)
        .select("*", "first.*")
        .drop("first")
    )


def join_segments_to_texts(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per key that has segments, with its ``text`` and an array of ``segments``."""
    segment_list = collect_list(struct(*segments.drop("key").columns)).alias("segments")
    joined = skew_join(
        texts.select("key", "text"), segments.groupBy("key").agg(segment_list), ["key"]
    )
    return joined.dropDuplicates(["key"]).drop("key")


def collect_spans_by_text(spans: DataFrame) -> DataFrame:
    """Aggregate ``(key, start, end)`` rows into sorted, distinct ``removed_spans`` per text."""
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    return spans.groupBy("key").agg(sorted_spans.alias("removed_spans"))
