"""Score document quality by combining a text classifier with site-level priors.

The classifier maps each text to ``evidence``, a log-likelihood ratio of good versus junk. The
prior is the fraction of good pages under the page's path, shrunk towards the host mean, which is in
turn shrunk towards the corpus mean. Shrinkage strength is estimated from the between-group variance
at each level (beta-binomial empirical Bayes). The prior therefore decides ambiguous pages, strong
text evidence overrides it, and sites with few pages have little effect.
"""

from __future__ import annotations

import string
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    try_divide,
    try_parse_url,
    when,
)

from tallyhouse.llm.corpus import (
    join_on_key,
    prepare,
    row_key,
    text_bytes,
    text_or_empty,
)
from tallyhouse.llm.learning import fit_logistic, sample_labelled_rows
from tallyhouse.llm.workspace import materialize_result, workspace
from tallyhouse.operators.joins import skew_join

# Uppercase letters, digits, exclamation and question marks, and ASCII symbols rare in prose.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CLASS_OF_BYTE = np.array(
    [[chr(b) in chars for chars in _CHARACTER_CLASSES] for b in range(256)]
)

# Smoothing terms added to the denominators so that very short texts do not get extreme ratios.
_ASSUMED_BYTES = 60
_ASSUMED_WORDS = 10
_ASSUMED_LINES = 3

_L2_PENALTY = 0.3
_MAX_PRIOR = 0.999
# Cap on a site's weight, in pages, when estimating between-site variance.
_MAX_SITE_WEIGHT = 100


def url_host(url: Column) -> Column:
    """Extract a URL's lowercased host without a leading ``www.`` or ``m.``, or null if absent."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def url_section(url: Column) -> Column:
    """Extract the first directory of a URL's path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), r"^/([^/]*)/", 1)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_labelled: int = 50_000,
) -> DataFrame:
    """Estimate the probability that each document is good quality.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good). The text classifier is fitted on at most
    ``max_labelled`` of those rows; site statistics cover all documents. ``host`` and ``path`` are
    expressions such as :func:`url_host` and :func:`url_section`; nulls become empty strings.

    Adds ``text_score``, ``host_prior``, ``path_prior``, the combined ``quality_score``, and
    ``keep``, replacing existing columns with those names. Null or blank texts score 0. Duplicate
    texts count once per path and are excluded from their own prior there. Ids are used only to look
    up labels and may be null or duplicated. With no labels, every non-blank text is kept.
    """
    host, path = (coalesce(level.cast("string"), lit("")) for level in (host, path))
    key = row_key(host, path)
    signals = arrow_udf(_compute_junk_signals, "array<float>")(text_bytes())
    with workspace(prepare(documents.sparkSession), "quality") as ws:
        features = ws.store(
            documents.select(
                key.alias("key"),
                host.alias("host"),
                path.alias("path"),
                text_or_empty().rlike(r"\S").alias("has_words"),
                signals.alias("signals"),
            ).dropDuplicates(["key"])
        )
        examples = features.select(col("key.id").alias("doc_id"), "signals")
        sample = sample_labelled_rows(examples, labels, "quality", max_labelled)
        log_odds, base_log_odds = _fit_text_model(sample)
        pages = features.withColumns(
            {"evidence": log_odds - base_log_odds, "text_score": _sigmoid(log_odds)}
        )
        path_stats = ws.store(_aggregate_path_stats(pages))

        prior = greatest(least("path_prior", lit(_MAX_PRIOR)), lit(1 - _MAX_PRIOR))
        posterior = F.round(_sigmoid(col("evidence") + log(prior / (1 - prior))), 9)
        score = when(col("has_words"), posterior).otherwise(0.0)
        scores = _with_priors(pages, path_stats).select(
            "key",
            "text_score",
            "host_prior",
            "path_prior",
            score.alias("quality_score"),
            (score >= threshold).alias("keep"),
        )
        return join_on_key(documents, materialize_result(scores, "quality"), key)


def _compute_junk_signals(texts: pa.Array) -> pa.Array:
    """Compute ratios that are low in prose and high in spam, menus and repetitive machine text."""
    rows = []
    for text in texts.to_pylist():
        words, lines = text.split(), list(filter(None, text.splitlines()))
        word_counts = Counter(words)
        class_counts = (
            np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF_BYTE
        )
        adjacent_repeats = sum(map(eq, words, words[1:]))
        top_word_repeats = max(word_counts.values(), default=1) - 1
        punct_tokens = sum(
            word_counts[bytes([mark])] for mark in string.punctuation.encode()
        )
        rows.append(
            [
                *class_counts / (len(text) + _ASSUMED_BYTES),
                *(
                    n / (len(words) + _ASSUMED_WORDS)
                    for n in (adjacent_repeats, top_word_repeats, punct_tokens)
                ),
                (len(lines) - len(set(lines))) / (len(lines) + _ASSUMED_LINES),
            ]
        )
    return pa.array(rows, pa.list_(pa.float32()))


def _fit_text_model(sample: DataFrame) -> tuple[Column, float]:
    """Fit the classifier; return the log-odds of good given ``signals``, and the base log-odds."""
    table = sample.toArrow().sort_by("doc_id")
    if not table.num_rows:
        return lit(0.0), 0.0
    signals = np.array(table["signals"].to_pylist())
    is_junk = 1.0 - table["label"].to_numpy()
    mean = signals.mean(axis=0)
    scale = signals.std(axis=0) + 0.01
    row_indices = np.arange(len(signals))
    columns = [(row_indices, values) for values in ((signals - mean) / scale).T]
    weights, intercept = fit_logistic(columns, is_junk, _L2_PENALTY)
    junk_score = sum(
        (col("signals")[i] - float(mean[i])) * float(weight / scale[i])
        for i, weight in enumerate(weights)
    )
    base_odds = (len(is_junk) - is_junk.sum() + 0.5) / (is_junk.sum() + 0.5)
    return -(junk_score + intercept), float(np.log(base_odds))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _aggregate_path_stats(pages: DataFrame) -> DataFrame:
    """Compute the count, score sum and sum of squared scores of each path's distinct texts."""
    score = col("text_score")
    texts = pages.select("key.content", "host", "path", score).distinct()
    return texts.groupBy("host", "path").agg(
        count("*").alias("n"),
        F.sum(score).alias("good"),
        F.sum(score * score).alias("squares"),
    )


def _with_priors(pages: DataFrame, path_stats: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior``, the leave-one-out posterior rates of good pages."""
    host_stats = path_stats.groupBy("host").agg(
        *[F.sum(c).alias(c) for c in ("n", "good", "squares")]
    )
    (corpus_mean,) = path_stats.agg(try_divide(F.sum("good"), F.sum("n"))).first()
    corpus_prior = lit(corpus_mean).cast("double")
    host_strength = _estimate_prior_strength(host_stats, corpus_prior)

    def shrink_mean(
        score_sum: Column, n: Column, prior_mean: Column, strength: float
    ) -> Column:
        return (score_sum + strength * prior_mean) / (n + strength)

    host_sum = col("host_good")
    host_n = col("host_n")
    text_score = col("text_score")
    host_totals = host_stats.select(
        "host", col("good").alias("host_good"), col("n").alias("host_n")
    )
    site_stats = skew_join(path_stats, host_totals, ["host"])
    path_strength = _estimate_prior_strength(
        site_stats, shrink_mean(host_sum, host_n, corpus_prior, host_strength)
    )

    host_prior = shrink_mean(
        host_sum - text_score, host_n - 1, corpus_prior, host_strength
    )
    path_prior = shrink_mean(
        col("good") - text_score, col("n") - 1, host_prior, path_strength
    )
    return skew_join(pages, site_stats, ["host", "path"]).withColumns(
        {"host_prior": host_prior, "path_prior": path_prior}
    )


def _estimate_prior_strength(group_stats: DataFrame, prior_mean: Column) -> float:
    """Estimate the prior's strength, as a pseudo-count of pages, by the method of moments.

    Under a beta prior of strength ``k``, two pages of one group have correlation ``1 / (k + 1)``.
    """
    n, score_sum = col("n"), col("good")
    residual_sum = score_sum - n * prior_mean
    squared_residual_sum = (
        col("squares") - 2 * prior_mean * score_sum + n * prior_mean * prior_mean
    )
    covariance = (residual_sum * residual_sum - squared_residual_sum) / n / (n - 1)
    weight = least(n, lit(_MAX_SITE_WEIGHT))
    estimate = try_divide(
        F.sum(weight * covariance), F.sum(weight * prior_mean * (1 - prior_mean))
    )
    (correlation,) = group_stats.filter(n > 1).agg(estimate).first()
    return 1 / min(max(correlation or 0, 1e-4), 0.5) - 1
