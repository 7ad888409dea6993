"""Two-stage suffix sorting of one block of bytes (Itoh and Tanaka, 1999; Ko and Aluru, 2003)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_WORD_BYTES = 8
_PAIR_BATCH_SIZE = 4096


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``text``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successors) are sorted by comparison. They are
    placed at the end of their first-byte bucket. The remaining L-type suffixes are placed by
    induced sorting: each sorts after its successor, so a single scan of the buckets visits the
    successors in order and writes each L-type suffix to the next free slot in its bucket.
    """
    if not len(text):
        return np.empty(0, np.int64)
    is_s_type = _s_type_mask(text)
    s_suffixes = _sort_suffixes_by_prefix(text, is_s_type.nonzero()[0], depth)

    bucket_sizes = np.bincount(text, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    suffix_array = np.empty(len(text), np.int64)

    def fill_buckets(
        starts: np.ndarray, counts: np.ndarray, suffixes: np.ndarray
    ) -> None:
        shifts = np.repeat(starts + counts - np.cumsum(counts), counts)
        suffix_array[np.arange(len(suffixes)) + shifts] = suffixes

    s_counts = np.bincount(text[s_suffixes], minlength=256)
    fill_buckets(bucket_ends - s_counts, s_counts, s_suffixes)

    bucket_heads = bucket_ends - bucket_sizes
    has_l_predecessor = np.append(False, ~is_s_type)

    def induce(successors: np.ndarray) -> None:
        suffixes = successors[has_l_predecessor[successors]] - 1
        buckets = text[suffixes]
        counts = np.bincount(buckets, minlength=256)
        fill_buckets(bucket_heads, counts, suffixes[np.argsort(buckets, kind="stable")])
        bucket_heads[:] += counts

    induce(np.array([len(text)]))
    for bucket in bucket_sizes.nonzero()[0]:
        scan_start = bucket_ends[bucket] - bucket_sizes[bucket]
        # A run of identical bytes appends to the bucket that is currently being scanned.
        while scan_start < (scan_end := bucket_heads[bucket]):
            induce(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce(suffix_array[scan_start : bucket_ends[bucket]])
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, up to ``depth``."""
    lcp = np.zeros(len(suffix_array), np.int64)
    leading_words = _leading_words(text, "<")[suffix_array]
    diff_bits = leading_words[1:] ^ leading_words[:-1]
    lcp[1:] = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8

    prefixes = _prefixes(text, depth + 1)
    unresolved_ranks = (lcp == _WORD_BYTES).nonzero()[0]
    for batch_start in range(0, len(unresolved_ranks), _PAIR_BATCH_SIZE):
        ranks = unresolved_ranks[batch_start : batch_start + _PAIR_BATCH_SIZE]
        mismatches = prefixes[suffix_array[ranks]] != prefixes[suffix_array[ranks - 1]]
        mismatches[:, depth] = True
        lcp[ranks] = mismatches.argmax(axis=1)
    lcp[1:] = np.minimum(
        lcp[1:], len(text) - np.maximum(suffix_array[1:], suffix_array[:-1])
    )
    return np.minimum(lcp, depth)


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. In a run of identical bytes, the next different byte sets the type."""
    run_ends = (text[:-1] != text[1:]).nonzero()[0]
    is_s_type = np.repeat(
        text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)
    )
    return np.pad(is_s_type, (0, len(text) - len(is_s_type)))


def _sort_suffixes_by_prefix(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes.

    Presorting by the leading 64-bit word means the string sort only has to reorder short runs.
    """
    suffixes = suffixes[
        np.argsort(_leading_words(text, ">")[suffixes].astype(np.uint64))
    ]
    prefixes = _prefixes(text, depth)[suffixes].view(f"S{depth}").ravel()
    return suffixes[np.argsort(prefixes, kind="stable")]


def _prefixes(text: np.ndarray, length: int) -> np.ndarray:
    return sliding_window_view(np.pad(text, (0, length)), length)


def _leading_words(text: np.ndarray, byte_order: str) -> np.ndarray:
    return _prefixes(text, _WORD_BYTES).view(f"{byte_order}u{_WORD_BYTES}")[:, 0]
