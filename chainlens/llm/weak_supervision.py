"""Combine votes of heuristic rules into probabilities, without labelled rows.

Each rule votes 1 (good), -1 (bad) or 0 (abstains). Expectation-maximisation estimates how often
each rule's votes are right from how far the rules agree with one another.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Votes that each rule counts as having cast before the data's, and how many of them were right.
PRIOR_VOTES, PRIOR_RIGHT = 20.0, 16.0


@dataclass(frozen=True)
class VoteModel:
    """How often each rule is right where it votes, and the number of rows this is estimated from."""

    accuracies: tuple[float, ...]
    rows: int

    def probability(self, votes: list[Column]) -> Column:
        """The probability that a row with these votes is good; a half where all rules abstain."""
        score = F.lit(0.0)
        for vote, accuracy in zip(votes, self.accuracies):
            score = score + vote * float(np.log(accuracy / (1 - accuracy)))
        return 1 / (1 + F.exp(-score))


def fit_votes(rows: DataFrame, votes: list[Column], steps: int = 200) -> VoteModel:
    """Fit the model to the votes on all rows.

    Rows with the same votes are alike to the model, so Spark counts them and only one count for
    each combination, 3 ** len(votes) at most, reaches the estimate. With no rows at all, the rules
    keep the accuracies they start from. A rule is never taken to be worse than a coin.
    """
    names = [f"vote_{i}" for i in range(len(votes))]
    counts = rows.groupBy(*[vote.cast("int").alias(name) for vote, name in zip(votes, names)]).count().collect()
    seen = np.array([row[:-1] for row in counts], float).reshape(-1, len(votes))
    weight = np.array([row[-1] for row in counts], float)
    accuracy = np.full(len(votes), PRIOR_RIGHT / PRIOR_VOTES)
    for _ in range(steps):
        good = 1 / (1 + np.exp(-seen @ np.log(accuracy / (1 - accuracy))))
        right = (weight * good) @ (seen > 0) + (weight * (1 - good)) @ (seen < 0)
        before, accuracy = accuracy, np.clip((right + PRIOR_RIGHT) / (weight @ (seen != 0) + PRIOR_VOTES), 0.5, 0.999)
        if np.abs(accuracy - before).max() < 1e-6:
            break
    return VoteModel(tuple(accuracy.tolist()), int(weight.sum()))
