"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., 2003).

The fingerprint of a sliding word window is its minimum n-gram hash. Identical windows have the same
fingerprint, so joining on it finds every shared window using only about two rows per seven words.
Each fingerprint hit is expanded to the windows that selected it, which are then verified by exact
match. Only built-in expressions and joins are used.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallyhouse.llm.corpus import join_on_key, prepare, row_key, text_or_empty
from tallyhouse.llm.workspace import MAX_BROADCAST_ROWS, materialize_result, workspace
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.rows import evaluate_once

# A word is a run of ASCII letters, digits and non-ASCII characters. Characters are listed explicitly
# because Java then uses a single lookup table, which is three times as fast as checking ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    ngram_size: int = 5,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Flag document words in any run of ``window`` words that also appears in a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Items shorter than ``window`` form a single
    window, and items with no words are ignored. Matching is case-insensitive for ASCII letters and
    treats ASCII punctuation as a word separator.

    Adds or replaces ``n_words``, ``n_hit``, ``hit_spans`` (maximal runs as end-exclusive word
    offsets), ``item_ids`` (sorted and distinct) and ``contaminated``. Null text is treated as empty.
    Each row is evaluated on its own text, even if its id is null or duplicated. Items with a null id
    still produce matches but are omitted from ``item_ids``.

    Benchmarks with at most ``max_broadcast_rows`` fingerprints are broadcast, so the search only
    shuffles hits. Larger benchmarks use a shuffle join, with the same result.
    """
    if min(window, ngram_size) < 1:
        raise ValueError("windows and grams need at least one word")
    with workspace(prepare(documents.sparkSession), "decontamination") as ws:
        windows = ws.store(_explode_item_windows(benchmark, window))
        # Short items need a smaller winnowing window. There are at most ``window`` distinct lengths.
        lengths = [row[0] for row in windows.select(size("words")).distinct().collect()]
        window_by_ngram = {
            min(ngram_size, n): n for n in sorted(lengths or [window], reverse=True)
        }

        benchmark_index = ws.store(
            windows.groupBy(
                _first_fingerprint(window_by_ngram).alias("fingerprint")
            ).agg(collect_set(size("words")).alias("lengths"))
        )
        texts = documents.select(row_key().alias("key"), text_or_empty().alias("text"))
        hits = _match_fingerprints(
            texts,
            benchmark_index,
            window_by_ngram,
            benchmark_index.count() <= max_broadcast_rows,
        )

        phrases = windows.select(
            "item_id", array_join("words", " ").alias("phrase")
        ).distinct()
        matches = ws.store(
            skew_join(
                _expand_hits_to_phrases(hits),
                phrases.select("phrase").distinct(),
                ["phrase"],
            )
        )
        summary = materialize_result(
            _summarize_matches(matches, phrases), "contamination"
        )
    return join_on_key(documents, summary, row_key()).withColumns(
        {
            "n_words": regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long"),
            "n_hit": zeroifnull("n_hit").cast("long"),
            "hit_spans": coalesce("hit_spans", array()),
            "item_ids": coalesce("item_ids", array()),
            "contaminated": col("n_hit").isNotNull(),
        }
    )


def _with_words(df: DataFrame) -> DataFrame:
    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    return evaluate_once(
        df, words=regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)
    ).drop("text")


def _window_starts(values: Column | str, length: Column | int) -> Column:
    """Return the zero-based start index of every full window of ``length`` array elements."""
    last_start = size(values) - length
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array())


def _explode_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = _with_words(benchmark.select("item_id", "text")).filter(size("words") > 0)
    length = least(size("words"), lit(window))
    windows = transform(
        _window_starts("words", length), lambda pos: F.slice("words", pos + 1, length)
    )
    return items.select("item_id", explode(windows).alias("words"))


def _hash_word_ngrams(words: Column, ngram_size: int) -> Column:
    return transform(
        _window_starts(words, ngram_size),
        lambda pos: xxhash64(*[words[pos + i] for i in range(ngram_size)]),
    )


def _first_fingerprint(window_by_ngram: Mapping[int, int]) -> Column:
    """Return the fingerprint a matching document selects at the start of the item window ``words``."""
    cases = [
        when(
            size("words") >= window_size,
            array_min(_hash_word_ngrams(F.slice("words", 1, window_size), ngram_size)),
        )
        for ngram_size, window_size in sorted(window_by_ngram.items(), reverse=True)
    ]
    return coalesce(*cases)


def _winnow(df: DataFrame, window_by_ngram: Mapping[int, int]) -> DataFrame:
    """Return one row per selected ``fingerprint``, with the ``first`` and ``last`` window to select it."""
    for ngram_size, window_size in window_by_ngram.items():
        df = _with_selected_fingerprints(
            df, ngram_size, window_size - ngram_size + 1, f"selected_{ngram_size}"
        )
    selected = concat(*[f"selected_{ngram_size}" for ngram_size in window_by_ngram])
    return df.select("key", "words", inline(selected))


def _with_selected_fingerprints(
    df: DataFrame, ngram_size: int, ngrams_per_window: int, output_col: str
) -> DataFrame:
    ngram_hashes = col("grams")
    min_hashes = col("lowest")
    run_starts = col("changes")

    def get_min_hash(pos: Column) -> Column:
        candidates = [ngram_hashes[pos + i] for i in range(ngrams_per_window)]
        return least(*candidates) if ngrams_per_window > 1 else candidates[0]

    def build_selection(pos: Column, run_index: Column) -> Column:
        last = coalesce(get(run_starts, run_index + 1), size(min_hashes)) - 1
        return struct(
            min_hashes[pos].alias("fingerprint"), pos.alias("first"), last.alias("last")
        )

    steps = {
        "grams": _hash_word_ngrams(col("words"), ngram_size),
        "lowest": transform(
            _window_starts(ngram_hashes, ngrams_per_window), get_min_hash
        ),
        "changes": F.filter(
            _window_starts(min_hashes, 1),
            lambda pos: _differs_from_neighbour(min_hashes, pos, -1, 0),
        ),
        output_col: transform(run_starts, build_selection),
    }
    for col_name, expr in steps.items():
        df = evaluate_once(df, **{col_name: expr})
    return df.drop("grams", "lowest", "changes")


def _differs_from_neighbour(
    values: Column, pos: Column, offset: int, delta: int
) -> Column:
    """Check whether ``values[pos + offset]`` is missing or differs from ``values[pos] + delta``."""
    expected = values[pos] + delta if delta else values[pos]
    return ~get(values, pos + offset).eqNullSafe(expected)


def _match_fingerprints(
    texts: DataFrame,
    benchmark_index: DataFrame,
    window_by_ngram: Mapping[int, int],
    broadcast: bool,
) -> DataFrame:
    """Return the selections that match a benchmark fingerprint, with their document's ``words``."""
    selections = _winnow(_with_words(texts), window_by_ngram)
    if broadcast:
        return selections.join(F.broadcast(benchmark_index), "fingerprint")
    # Restore the words after the join to avoid shuffling a copy of them for every fingerprint.
    hits_by_key = (
        selections.drop("words")
        .join(benchmark_index, "fingerprint")
        .groupBy("key")
        .agg(collect_set(struct("first", "last", "lengths")).alias("hits"))
    )
    return _with_words(skew_join(texts, hits_by_key, ["key"])).select(
        "key", "words", inline("hits")
    )


def _expand_hits_to_phrases(hits: DataFrame) -> DataFrame:
    """Return the ``phrase`` of each document window that selected a benchmark fingerprint."""
    start, length = col("start"), col("length")
    phrase = array_join(F.slice("words", start + 1, length), " ")
    return (
        hits.withColumn("start", explode(sequence("first", "last")))
        .withColumn("length", explode("lengths"))
        .filter(start + length <= size("words"))
        .select("key", "start", "length", phrase.alias("phrase"))
    )


def _summarize_matches(matches: DataFrame, phrases: DataFrame) -> DataFrame:
    """Aggregate matches into ``n_hit``, ``hit_spans`` and ``item_ids`` per document."""
    hit_positions = col("hit")
    position = explode(sequence("start", col("start") + col("length") - 1)).alias(
        "position"
    )
    spans = zip_with(
        F.filter(
            hit_positions,
            lambda _, i: _differs_from_neighbour(hit_positions, i, -1, -1),
        ),
        F.filter(
            hit_positions, lambda _, i: _differs_from_neighbour(hit_positions, i, 1, 1)
        ),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
    word_hits = (
        matches.select("key", position)
        .groupBy("key")
        .agg(sort_array(collect_set("position")).alias("hit"))
        .select("key", size(hit_positions).alias("n_hit"), spans.alias("hit_spans"))
    )
    matched_items = (
        skew_join(matches.select("key", "phrase").distinct(), phrases, ["phrase"])
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return word_hits.join(matched_items, "key")
