"""Exact brute-force reference implementations. Documents are ``(doc_id, text)`` pairs."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
from xxhash import xxh64_intdigest

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_consecutive_runs(positions: set[int]) -> list[tuple[int, int]]:
    """Return maximal runs of consecutive positions as half-open ``(start, end)`` spans."""
    grouped = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [
        (run[0][1], run[-1][1] + 1) for run in (list(pairs) for _, pairs in grouped)
    ]


def split_on_whitespace(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def windows(symbols, length: int):
    return (
        (start, symbols[start : start + length])
        for start in range(len(symbols) - length + 1)
    )


def repeated_passages(documents, window: int) -> list[tuple]:
    """Return each document's ID, retained words, original word count and removed spans."""
    min_doc_ids = {}
    for doc_id, text in documents:
        if doc_id is not None:
            for _, words in windows(split_on_whitespace(text), window):
                min_doc_ids[words] = min(doc_id, min_doc_ids.get(words, doc_id))
    results = []
    for doc_id, text in documents:
        words, removed_positions = split_on_whitespace(text), set()
        for start, ngram in windows(words, window):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        retained_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append(
            (
                doc_id,
                retained_words,
                len(words),
                find_consecutive_runs(removed_positions),
            )
        )
    return results


def repeated_bytes(documents, length: int) -> list[tuple]:
    """Return each document's ID, retained bytes, original byte count and removed spans."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    ngram_counts = Counter(
        ngram for _, data in encoded_docs for _, ngram in windows(data, length)
    )
    results = []
    for doc_id, data in encoded_docs:
        duplicate_mask = np.zeros(len(data), bool)
        for start, ngram in windows(data, length):
            if ngram_counts[ngram] > 1:
                duplicate_mask[start : start + length] = True
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (
                doc_id,
                retained_bytes,
                len(data),
                find_consecutive_runs(set(duplicate_mask.nonzero()[0].tolist())),
            )
        )
    return results


def contamination(documents, items, window: int) -> list[tuple]:
    """Return each document's ID, word count, matched spans and matched benchmark item IDs."""

    def tokenize_words(text):
        lowercased = (text or "").translate(_ASCII_LOWER)
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize_words(text):
            for _, ngram in windows(words, min(window, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in documents:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start, ngram in windows(words, length):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(words),
                find_consecutive_runs(matched_positions),
                sorted(matched_ids - {None}),
            )
        )
    return results


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_on_whitespace((text or "").translate(_ASCII_LOWER))
    shingles = [
        ngram for _, ngram in windows(words, min(shingle_size, len(words))) if ngram
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def cluster_by_hamming_distance(fingerprints, max_distance: int) -> list[set[int]]:
    """Return connected components of unsigned fingerprints, linked within ``max_distance`` bits."""
    unvisited = np.array(sorted(set(fingerprints)), np.uint64)
    clusters = []
    while len(unvisited):
        cluster, unvisited = [unvisited[0]], unvisited[1:]
        for member in cluster:
            is_neighbor = np.bitwise_count(unvisited ^ member) <= max_distance
            cluster.extend(unvisited[is_neighbor])
            unvisited = unvisited[~is_neighbor]
        clusters.append(set(map(int, cluster)))
    return clusters


def near_duplicates(
    documents, shingle_size: int = 3, max_distance: int = 2
) -> list[tuple]:
    """Return each document's ID, hex fingerprint and the smallest ID in its cluster."""
    doc_hashes = [(doc_id, simhash(text, shingle_size)) for doc_id, text in documents]
    clusters = cluster_by_hamming_distance(
        [value for _, value in doc_hashes], max_distance
    )
    cluster_by_hash = {
        value: cluster_id
        for cluster_id, cluster in enumerate(clusters)
        for value in cluster
    }
    ids_by_cluster = defaultdict(set)
    for doc_id, value in doc_hashes:
        ids_by_cluster[cluster_by_hash[value]].add(doc_id)
    return [
        (i, f"{v:016x}", min(ids_by_cluster[cluster_by_hash[v]] - {None}, default=None))
        for i, v in doc_hashes
    ]
