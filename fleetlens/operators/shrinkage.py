"""Binary outcome prediction from per-key history, with shrinkage towards the global rate."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIOR_STRENGTHS = (2, 4, 8, 16, 32, 64, 128, 512, 4096)


@dataclass(frozen=True)
class BetaBinomialModel:
    """A beta-binomial model with prior mean `share`, weighted as `strength` pseudo-observations."""

    share: float
    strength: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, trials_col: str, successes_col: str, label_col: str
    ) -> Self:
        """Fit the prior, choosing the strength that minimises log loss.

        The trial and success counts must cover only the history before each labelled outcome.
        """
        positives, total = train_df.agg(
            F.count_if(label_col), F.count(label_col)
        ).first()
        candidates = [
            cls((positives + 0.5) / (total + 1), strength)
            for strength in PRIOR_STRENGTHS
        ]
        probabilities = [
            candidate.predict(trials_col, successes_col) for candidate in candidates
        ]
        likelihoods = [
            F.when(F.col(label_col), p).otherwise(1 - p) for p in probabilities
        ]
        losses = train_df.agg(*[-F.sum(F.log(p)) for p in likelihoods]).first()
        return min(zip(candidates, losses), key=lambda pair: pair[1] or 0.0)[0]

    def predict(self, trials_col: str, successes_col: str) -> Column:
        """The chance of a hit after `hits` in `rows`, strictly between 0 and 1."""
        return (F.col(successes_col) + self.share * self.strength) / (
            F.col(trials_col) + self.strength
        )
