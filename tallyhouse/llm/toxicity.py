"""Toxicity scoring with weak supervision.

1. Handwritten labeling functions (:mod:`~tallyhouse.llm.voters`) are combined with lexicons mined
   from any available labels.
2. They vote on every document, and only the count of each vote pattern is collected to the driver.
3. The :mod:`~tallyhouse.llm.label_model` learns their accuracies and correlations from the counts.
4. Its posteriors label a sample of the corpus, on which a linear classifier over terms is trained.
   The classifier also learns terms that are in no lexicon but co-occur with lexicon terms.
5. Vote weights are fitted to capture what the terms miss, such as a rare word or a regex match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.llm.corpus import prepare, text_bytes, with_struct_fields
from tallyhouse.llm.label_model import LabelModel, fit_label_model
from tallyhouse.llm.learning import fit_logistic, sample_labelled_rows, sigmoid
from tallyhouse.llm.terms import (
    TermFinder,
    TermMatrix,
    select_predictive_terms,
    thin_near_duplicates,
)
from tallyhouse.llm.voters import (
    ENGLISH_VOTERS,
    VoterEnsemble,
    Voter,
    mine_lexicons,
    votes,
)
from tallyhouse.llm.workspace import workspace

_L2_PENALTY = 1.0
# Cap on a term's frequency within one text.
_MAX_TERM_COUNT = 2
# Unlike terms, votes are not spurious features, so a single example is enough to support a weight.
_VOTE_L2_PENALTY = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over term, brevity and vote features, with its voters and label model."""

    weights: Mapping[str, float]
    brevity_weight: float
    intercept: float
    voters: Sequence[Voter]
    label_model: LabelModel
    vote_weights: Sequence[float] = ()

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``toxicity`` column, a score from 0 to 1, without a shuffle.

        The score depends only on the full ``text``, so duplicate rows get the same score. A null
        or empty text scores like any very short text with no predictive terms.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.chances(texts.to_pylist()))

        prepare(documents.sparkSession)
        toxicity = arrow_udf(score_batch, "double")(text_bytes())
        return with_struct_fields(documents, struct(toxicity.alias("toxicity")))

    def chances(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the toxicity probability of each text in an in-memory batch."""
        ensemble = VoterEnsemble(self.voters, self.weights)
        weights = [self.weights.get(term, 0.0) for term in ensemble.terms]
        counts = list(map(TermFinder(ensemble.terms).count, texts))
        term_scores = [
            sum(weights[term] * min(n, _MAX_TERM_COUNT) for term, n in freqs.items())
            for freqs in counts
        ]
        vote_masks = ensemble.ballots(pa.array(texts, pa.large_binary()), counts)
        vote_scores = sum(
            weight * (vote_masks >> bit & 1)
            for bit, weight in enumerate(self.vote_weights)
        )
        brevity = _brevity_feature(np.fromiter(map(len, texts), float))
        return sigmoid(
            self.intercept + self.brevity_weight * brevity + term_scores + vote_scores
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = ENGLISH_VOTERS,
    num_mined_lexicons: int = 12,
    max_examples: int = 20_000,
    max_terms: int = 2048,
) -> ToxicityModel:
    """Fit a toxicity model on a corpus and its ``labels``, which may be empty.

    ``labels`` has ``doc_id`` and ``toxic``; null and conflicting labels are ignored. The label model
    uses vote counts from all documents. Lexicons are mined from at most ``max_examples`` labelled
    texts, and the classifier is fitted on these plus a corpus sample of at most ``max_examples``,
    stratified by vote pattern. It uses all voters and at most ``max_terms`` terms. Ids are used only
    to join labels, and may be null or duplicated.
    """
    texts = documents.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    with workspace(prepare(documents.sparkSession), "toxicity") as scratch:
        labelled = scratch.store(
            sample_labelled_rows(texts, labels, "toxic", max_examples)
        )
        labelled = thin_near_duplicates(labelled).withColumn(
            "target", col("label").cast("double")
        )
        voters = [
            *voters,
            *mine_lexicons(
                select_predictive_terms(labelled, max_terms), num_mined_lexicons
            ),
        ]

        # From here on, doc_id is the hash of the text. The smallest hashes form a uniform sample.
        text_hash = xxhash64("text").alias("doc_id")
        vote_mask = votes(voters, "text").alias("votes")
        corpus_votes = scratch.store(texts.select(text_hash, vote_mask).distinct())
        labelled_votes = scratch.store(labelled.select(text_hash, vote_mask, "target"))
        label_model = _fit_label_model(voters, corpus_votes, labelled_votes)

        examples = _sample_training_examples(corpus_votes, labelled_votes, max_examples)
        soft_labels = pa.array(
            label_model.posterior(_unpack_votes(examples["votes"], voters)).round(2)
        )
        target = examples["target"].fill_null(soft_labels)
        targets = documents.sparkSession.createDataFrame(
            pa.table({"doc_id": examples["doc_id"], "target": target})
        )
        sample = texts.select(text_hash, "text").join(broadcast(targets), "doc_id")
        sample = thin_near_duplicates(scratch.store(sample.dropDuplicates(["doc_id"])))
        matrix = select_predictive_terms(sample, max_terms)
        training = examples.join(
            sample.select("doc_id").toArrow(), "doc_id", join_type="left semi"
        )
    return _fit_classifier(matrix, training.sort_by("doc_id"), voters, label_model)


def _sample_training_examples(
    corpus_votes: DataFrame, labelled_votes: DataFrame, limit: int
) -> pa.Table:
    """Return the labelled texts plus a sample of up to ``limit`` texts, stratified by vote pattern.

    The columns are ``doc_id``, ``votes``, ``target``, ``drawn`` and ``mass``. Common patterns are
    sampled proportionally, and rare ones are oversampled as if they were of average size. ``mass``
    is the sample weight that corrects for this: 1 for labelled texts, and 1 on average for the rest.
    """
    strata = corpus_votes.groupBy("votes").count().toArrow().sort_by("votes")
    counts = strata["count"].to_numpy()
    capped_size = least("count", lit(float(counts.sum()) / max(len(counts), 1)))
    sort_key = (col("doc_id") / 2.0**64 + 0.5) * capped_size
    candidates = corpus_votes.join(
        broadcast(corpus_votes.sparkSession.createDataFrame(strata)), "votes"
    )
    examples = (
        candidates.orderBy(sort_key, "doc_id")
        .limit(limit)
        .unionByName(labelled_votes, allowMissingColumns=True)
        .groupBy("doc_id", "votes")
        .agg(avg("target").alias("target"), count("count").alias("drawn"))
        .toArrow()
    )
    stratum_ids = np.searchsorted(
        strata["votes"].to_numpy(), examples["votes"].to_numpy()
    )
    n_sampled = np.bincount(stratum_ids, examples["drawn"].to_numpy(), len(counts))
    weights = counts / np.maximum(n_sampled, 1) * n_sampled.sum() / max(counts.sum(), 1)
    is_labelled = ~np.isnan(examples["target"].to_numpy())
    return examples.append_column(
        "mass", pa.array(np.where(is_labelled, 1.0, weights[stratum_ids]))
    )


def _fit_label_model(
    voters: Sequence[Voter], corpus_votes: DataFrame, labelled_votes: DataFrame
) -> LabelModel:
    vote_counts = (
        corpus_votes.unionByName(labelled_votes, allowMissingColumns=True)
        .groupBy("votes", "target")
        .count()
        .toArrow()
        .sort_by([("votes", "ascending"), ("target", "ascending")])
    )
    vote_matrix = _unpack_votes(vote_counts["votes"], voters)
    targets = vote_counts["target"].to_numpy()
    counts = vote_counts["count"].to_numpy().astype(float)
    is_labelled = ~np.isnan(targets)
    # Give labelled texts the same total weight as the corpus, so they anchor the model at any scale.
    counts[is_labelled] *= counts[~is_labelled].sum() / max(
        counts[is_labelled].sum(), 1
    )
    p_all_wrong = np.prod(1 - vote_matrix * [voter.trust for voter in voters], axis=1)
    return fit_label_model(
        vote_matrix,
        counts,
        np.where(is_labelled, targets, 1 - p_all_wrong),
        is_labelled,
    )


def _fit_classifier(
    matrix: TermMatrix,
    examples: pa.Table,
    voters: Sequence[Voter],
    label_model: LabelModel,
) -> ToxicityModel:
    """Fit term and brevity weights, then vote weights. ``examples`` must align with the matrix rows.

    Each term's counts are scaled by the probability that it is predictive, so uncertain terms are
    regularized more (after Wang and Manning, 2012). Votes are fitted second because they generated
    the targets and would leave no signal for the terms. They need no sample weights, because
    sampling depended only on the votes.
    """
    scales = sigmoid(matrix.log_odds())
    counts = np.minimum(matrix.counts, _MAX_TERM_COUNT)
    masks_and_scales = (
        (matrix.columns == term, scale) for term, scale in enumerate(scales)
    )
    columns = [
        (matrix.rows[has_term], scale * counts[has_term])
        for has_term, scale in masks_and_scales
    ]
    brevity = (np.arange(len(matrix.targets)), _brevity_feature(matrix.text_bytes))
    columns = [*columns, brevity]
    sample_weights = examples["mass"].to_numpy()
    weights, intercept = fit_logistic(
        columns, matrix.targets, _L2_PENALTY, sample_weights
    )
    term_weights = dict(
        zip(matrix.terms, (weights[:-1] * scales).tolist(), strict=True)
    )

    log_odds = np.full(len(sample_weights), intercept)
    for weight, (rows, values) in zip(weights, columns, strict=True):
        log_odds[rows] += weight * values
    rows_by_voter = map(np.flatnonzero, _unpack_votes(examples["votes"], voters).T)
    vote_columns = [(rows, np.ones(len(rows))) for rows in rows_by_voter]
    vote_weights, _ = fit_logistic(
        vote_columns, matrix.targets, _VOTE_L2_PENALTY, offsets=log_odds
    )
    return ToxicityModel(
        term_weights,
        float(weights[-1]),
        intercept,
        voters,
        label_model,
        vote_weights.tolist(),
    )


def _brevity_feature(n_bytes: np.ndarray) -> np.ndarray:
    """Return a length correction, zero at about a page: longer texts match more terms by chance."""
    return 3 * (1 - np.log1p(n_bytes / 1000))


def _unpack_votes(vote_masks: pa.ChunkedArray, voters: Sequence[Voter]) -> np.ndarray:
    return vote_masks.to_numpy()[:, None] >> np.arange(len(voters)) & 1
