"""Cheap, noisy toxicity labeling functions: handwritten lexicons and regexes, and mined lexicons."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress, cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.terms import TermFinder, TermMatrix

# Capped because the label model stores a count for each observed vote pattern.
MAX_VOTERS = 24

_BAGGING_FRACTION = 0.8
# Log-odds thresholds above which a term counts as confidently or possibly predictive.
_SURE, _POSSIBLE = 2, -1


@dataclass(frozen=True)
class Voter:
    """A labeling function that fires on ``min_hits`` matches of ``terms``, or on its RE2 ``pattern``.

    ``trust`` is an initial estimate of its precision, which the label model refines.
    """

    name: str
    terms: Sequence[str] = ()
    pattern: str | None = None
    min_hits: int = 1
    trust: float = 0.8


# Common English abuse. Other languages and in-group slang are left to the mined lexicons.
ENGLISH_VOTERS = (
    Voter(
        "insults",
        "bastard* cretin* dimwit* idiot* imbecile* jerk loser* moron*".split(),
    ),
    Voter(
        "contempt",
        "brainless despicable disgusting dumb pathetic stupid worthless".split(),
    ),
    Voter(
        "dehumanising", "filth garbage scum* subhuman* trash vermin".split(), trust=0.6
    ),
    Voter(
        "profanity",
        "asshole* bitch* bullshit fuck* motherfuck* shit shitty wanker*".split(),
    ),
    Voter(
        "name_calling",
        pattern=r"(?i)\byou(?:'re| are) (?:such )?an? (?:clown|fool|joke|pig)\b",
    ),
    Voter(
        "threats",
        pattern=r"(?i)\b(?:will|'ll|gonna|going to) (?:beat|hurt|kill|shoot) you\b",
    ),
    Voter(
        "dismissals", pattern=r"(?i)\b(?:drop dead|go to hell|kill yourself|shut up)\b"
    ),
    Voter(
        "masked_swearing",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    ),
    Voter("shouting", pattern=r"[A-Z]{3,} [A-Z]{3,}!{3}", trust=0.2),
)


class VoterEnsemble:
    """Voters evaluated together. ``terms`` holds their terms plus any others to count in one pass."""

    def __init__(self, voters: Sequence[Voter], extra_terms: Iterable[str] = ()):
        self.terms = sorted(
            {term for voter in voters for term in voter.terms}.union(extra_terms)
        )
        self._lexicons = np.array(
            [np.isin(self.terms, list(voter.terms)) for voter in voters]
        )
        self._min_hits = np.array([voter.min_hits for voter in voters])
        self._patterns = {
            bit: voter.pattern for bit, voter in enumerate(voters) if voter.pattern
        }

    def ballots(
        self, texts: pa.Array, term_counts: Iterable[Mapping[int, int]]
    ) -> np.ndarray:
        """Return each text's :func:`votes` bitmask, given its counts keyed by index in ``terms``."""
        vote_masks = np.zeros(len(texts), np.int64)
        bits = 1 << np.arange(len(self._min_hits))
        for row, freqs in enumerate(term_counts):
            if freqs:
                hits = self._lexicons[:, list(freqs)] @ list(freqs.values())
                vote_masks[row] = bits @ (hits >= self._min_hits)
        for bit, pattern in self._patterns.items():
            vote_masks |= (
                np.asarray(pc.match_substring_regex(texts, pattern), np.int64) << bit
            )
        return vote_masks


def votes(voters: Sequence[Voter], text: Column | str) -> Column:
    """Return a bitmask column with bit ``i`` set if voter ``i`` fires on the binary ``text``."""
    if not 1 <= len(voters) <= MAX_VOTERS:
        raise ValueError(f"there must be 1 to {MAX_VOTERS} voters")
    ensemble = VoterEnsemble(voters)

    def compute_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            ensemble.ballots(
                texts, map(TermFinder(ensemble.terms).count, texts.to_pylist())
            )
        )

    return arrow_udf(compute_votes, "bigint")(text)


def mine_lexicons(labelled: TermMatrix, num_lexicons: int) -> list[Voter]:
    """Mine lexicons of predictive terms, each from a different random subset of the labelled texts.

    To decorrelate their errors, the lexicons cycle through three firing rules: one confidently
    predictive term, any two possibly predictive words, or one possibly predictive term twice.
    """
    suffixes = np.array([term[-1] for term in labelled.terms], str)
    rules = [
        ("sure_term", True, _SURE, 1),
        ("two_words", ~np.isin(suffixes, ["*", "+"]), _POSSIBLE, 2),
        ("burst", suffixes == "+", _POSSIBLE, 1),
    ]
    rng, lexicons = np.random.default_rng(0), []
    for index, (name, is_allowed, threshold, min_hits) in zip(
        range(num_lexicons), cycle(rules)
    ):
        in_bag = rng.random(len(labelled.targets)) < _BAGGING_FRACTION
        terms = compress(
            labelled.terms, is_allowed & (labelled.log_odds(in_bag) > threshold)
        )
        lexicons.append(Voter(f"{name}_{index}", list(terms), min_hits=min_hits))
    return lexicons
