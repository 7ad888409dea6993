"""Select predictive words and word stems as features, and match them in texts.

A *term* is a lowercase word, such as ``idiot``, or a word prefix, such as ``idiot*``. A term with
a trailing ``+`` counts once for every two occurrences: abusive words tend to repeat within a text,
whereas a benign word with the same stem tends to appear only once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    desc,
    explode,
    octet_length,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import hash_ngrams

_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTHS = (4, 5, 6, 7, 8)
_MAX_WORD_LENGTH = 40
_MAX_PENDING_TERMS = 400_000

# Terms are modeled as either neutral or predictive. These are the prior probability that a term
# is predictive, and the positive rate among texts that contain a predictive term.
_PREDICTIVE_TERM_PRIOR = 0.001
_PREDICTIVE_TERM_PRECISION = 0.9
_MIN_LOG_ODDS = -2


def tokenize_words(text: bytes) -> list[str]:
    """Split text into lowercase runs of word characters."""
    return _WORD_PATTERN.findall(text.decode(errors="replace").lower())


def predictive_log_odds(positive_counts, text_counts, base_rate: float):
    """Return the log-odds that a term is predictive, given its positive and total text counts.

    The counts may be arrays or columns. ``base_rate`` is the positive rate across all texts.
    """
    neutral_rate = min(max(base_rate, 1e-4), 0.5)
    positive_weight = log(_PREDICTIVE_TERM_PRECISION / neutral_rate)
    negative_weight = log((1 - _PREDICTIVE_TERM_PRECISION) / (1 - neutral_rate))
    log_likelihood_ratio = (
        positive_counts * positive_weight
        + (text_counts - positive_counts) * negative_weight
    )
    return log_likelihood_ratio + log(_PREDICTIVE_TERM_PRIOR)


class TermFinder:
    """Matches multiple terms in a single pass over a text, using Aho-Corasick."""

    def __init__(self, terms: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for term_index, term in enumerate(terms):
            pattern = f" {term.removesuffix('+')} ".removesuffix("* ")
            entry = (term_index, 2 if term.endswith("+") else 1)
            self._automaton.add_word(
                pattern, (*self._automaton.get(pattern, ()), entry)
            )
        self._automaton.make_automaton()

    def count(self, text: bytes) -> dict[int, int]:
        """Return the count of each term found in ``text``, keyed by term index."""
        if not len(self._automaton):
            return {}
        padded_text = f" {' '.join(tokenize_words(text))} "
        match_counts = Counter(
            entries for _, entries in self._automaton.iter(padded_text)
        )
        return {
            term_index: occurrences // min_occurrences
            for entries, occurrences in match_counts.items()
            for term_index, min_occurrences in entries
            if occurrences >= min_occurrences
        }


@dataclass(frozen=True)
class TermMatrix:
    """A sparse document-term matrix in coordinate (COO) format.

    Text ``rows[i]`` contains term ``columns[i]`` with a count of ``counts[i]``.
    """

    terms: list[str]
    targets: np.ndarray
    text_bytes: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    def log_odds(self, mask: np.ndarray | bool = True) -> np.ndarray:
        """Return the log-odds that each term is predictive, using the texts selected by ``mask``."""
        mask = np.broadcast_to(mask, self.targets.shape)
        positive_counts, text_counts = (
            np.bincount(self.columns, weights[self.rows], len(self.terms))
            for weights in (mask * self.targets, mask)
        )
        return predictive_log_odds(
            positive_counts, text_counts, self.targets[mask].sum() / max(mask.sum(), 1)
        )


def thin_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates from a bounded sample so their shared words do not appear predictive.

    A row is kept if it has the smallest ``doc_id`` among rows sharing any of its ``text`` sketches.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        def sketch_text(text: bytes) -> list[int]:
            word_hashes = np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            min_hashes = (
                np.sort(hash_ngrams(word_hashes, min(n, len(word_hashes))))[:2]
                for n in (3, 4, 5, 6)
            )
            return [xxh3_64_intdigest(pair) >> 1 for pair in min_hashes]

        return pa.array(map(sketch_text, texts.to_pylist()), pa.list_(pa.int64()))

    sketches_df = sample.select(
        "doc_id", explode(arrow_udf(compute_sketches, "array<bigint>")("text"))
    )
    doc_ids, sketches = (
        column.to_numpy() for column in sketches_df.toArrow().sort_by("doc_id").columns
    )
    _, first_indices, group_ids = np.unique(
        sketches, return_index=True, return_inverse=True
    )
    duplicate_ids = pa.table(
        {"doc_id": np.unique(doc_ids[doc_ids != doc_ids[first_indices[group_ids]]])}
    )
    duplicates_df = sample.sparkSession.createDataFrame(duplicate_ids)
    return sample.join(broadcast(duplicates_df), "doc_id", "left_anti")


def select_predictive_terms(sample: DataFrame, limit: int) -> TermMatrix:
    """Return a document-term matrix of up to ``limit`` terms that may predict a high ``target``.

    ``sample`` is a bounded DataFrame with ``doc_id``, ``text`` and a ``target`` between 0 and 1.
    """
    (base_rate,) = sample.agg(zeroifnull(avg("target"))).first()
    log_odds = predictive_log_odds(F.sum("positives"), F.sum("texts"), base_rate)
    top_terms = (
        sample.select("text", "target")
        .mapInArrow(_count_terms, "term string, texts bigint, positives double")
        .groupBy("term")
        .agg(F.round(log_odds, 6).alias("log_odds"))
        .filter(col("log_odds") > _MIN_LOG_ODDS)
        .orderBy(desc("log_odds"), "term")
        .limit(limit)
    )
    terms = top_terms.toArrow()["term"].to_pylist()

    def count_terms(texts: pa.Array) -> pa.Array:
        finder = TermFinder(terms)
        term_counts = [list(finder.count(text).items()) for text in texts.to_pylist()]
        return pa.array(
            term_counts, pa.list_(pa.struct({"term": pa.int32(), "n": pa.int32()}))
        )

    matches = arrow_udf(count_terms, "array<struct<term: int, n: int>>")("text").alias(
        "found"
    )
    size = octet_length("text").alias("size")
    table = sample.select("doc_id", "target", size, matches).toArrow().sort_by("doc_id")
    match_lists = table["found"].combine_chunks()
    columns, counts = (field.to_numpy() for field in match_lists.flatten().flatten())
    rows = match_lists.value_parent_indices().to_numpy()
    targets = table["target"].to_numpy()
    sizes = table["size"].to_numpy()
    return TermMatrix(terms, targets, sizes, rows, columns, counts)


def _extract_terms(text: bytes) -> list[str]:
    counts = Counter(
        word for word in tokenize_words(text) if len(word) <= _MAX_WORD_LENGTH
    )
    words = [*counts, *(word for word, count in counts.items() if count > 1)]
    counts.update(
        [f"{word[:n]}*" for n in _STEM_LENGTHS for word in words if len(word) >= n]
    )
    return [*counts, *(f"{term}+" for term, count in counts.items() if count > 1)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text_counts = Counter()
    positive_counts = Counter()

    def flush() -> pa.RecordBatch:
        columns = {
            "term": pa.array(text_counts.keys(), pa.string()),
            "texts": pa.array(text_counts.values(), pa.int64()),
            "positives": pa.array(
                [positive_counts.get(term, 0.0) for term in text_counts], pa.float64()
            ),
        }
        text_counts.clear()
        positive_counts.clear()
        return pa.record_batch(columns)

    for batch in batches:
        for text, target in zip(batch["text"].to_pylist(), batch["target"].to_pylist()):
            terms = _extract_terms(text)
            text_counts.update(terms)
            if target:
                positive_counts.update(dict.fromkeys(terms, target))
            if len(text_counts) > _MAX_PENDING_TERMS:
                yield flush()
    yield flush()
