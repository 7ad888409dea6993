"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: int, end: int>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

# 2 ** 64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * _GOLDEN_RATIO_64
    mixed ^= mixed >> _HALF_WORD_BITS
    mixed *= _GOLDEN_RATIO_64
    return mixed


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each full sliding window of ``ngram_size`` symbols."""
    hashes, window_size = symbols.astype(np.uint64), 1
    while window_size < ngram_size:
        step = min(window_size, ngram_size - window_size)
        hashes = mix_bits(hashes[:-step] + np.uint64(window_size)) + hashes[step:]
        window_size += step
    return mix_bits(hashes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start.nonzero()[0]


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(n)`` for each count ``n``: ``[2, 3]`` becomes ``[0, 1, 0, 1, 2]``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def merge_spans(span_lists: pa.ListArray) -> Iterator[list[tuple[int, int]]]:
    """Merge overlapping or adjacent spans in each list. Each list must be sorted by start."""
    flat = span_lists.flatten()
    spans = zip(
        flat.field("start").to_numpy().tolist(), flat.field("end").to_numpy().tolist()
    )
    for count in span_lists.value_lengths().fill_null(0).to_numpy():
        merged = []
        for _, (start, end) in zip(range(count), spans):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        yield merged


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` to about ``target_rows`` rows, never splitting a group."""
    buffer, buffered_rows, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        boundaries = find_run_starts(keys)[int(keys[0] == last_key) :]
        offset, last_key = 0, keys[-1]
        while (
            i := np.searchsorted(boundaries, offset + target_rows - buffered_rows)
        ) < len(boundaries):
            yield pa.concat_batches(
                [*buffer, batch.slice(offset, boundaries[i] - offset)]
            )
            buffer = []
            buffered_rows = 0
            offset = boundaries[i]
        buffer.append(batch.slice(offset))
        buffered_rows += len(batch) - offset
    if buffered_rows:
        yield pa.concat_batches(buffer)
