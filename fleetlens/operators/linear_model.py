"""Training data, predictions and metrics for linear models of categorical features.

Features are one-hot encoded: each level is an unscaled 0/1 indicator, called a term and written
`feature=level`. Terms not seen in training have weight 0. Features must not be null.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.joins import Lookup

INTERCEPT = "intercept="

_SQUARED_ERROR = "sum(support * (variance + pow(total / support - prediction, 2)))"
_SQUARED_DEVIATION = "sum(support * variance) + (sum(total * total / support) - pow(sum(total), 2) / sum(support))"


def feature_term(feature: str) -> Column:
    return F.concat(F.lit(f"{feature}="), F.col(feature).cast("string"))


def aggregate_level_cells(df: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    """Aggregate each level combination to one cell of sufficient statistics for fitting and scoring.

    `support` is the row count. The other aggregates summarize the label.
    """
    return df.groupBy(*by).agg(
        F.count("*").cast("double").alias("support"),
        F.sum(label).alias("total"),
        F.var_pop(label).alias("variance"),
        F.min(label).alias("least"),
        F.max(label).alias("greatest"),
    )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one `weight` per `term`, including the intercept."""

    features: Sequence[str]
    weights: Lookup

    @classmethod
    def of(
        cls, spark: SparkSession, features: Sequence[str], fitted_weights: pd.DataFrame
    ) -> Self:
        """Create a model from a pandas DataFrame of fitted weights."""
        table = pa.Table.from_pandas(fitted_weights, preserve_index=False)
        return cls(features, Lookup.local(spark, table))

    @classmethod
    def from_coefficients(
        cls, features: Sequence[str], coefficients: DataFrame
    ) -> Self:
        """Load a model from a stored `coefficients` table."""
        weights = coefficients.selectExpr(
            "concat(feature, '=', level) AS term", "support", "weight"
        )
        return cls(features, Lookup.stored(weights))

    def coefficients(self) -> DataFrame:
        """Return each term's `feature`, `level`, `weight` and `support` (training row count)."""
        return self.weights.rows.selectExpr(
            "substring_index(term, '=', 1) AS feature",
            "substr(term, instr(term, '=') + 1) AS level",
            "support",
            "weight",
        )

    def predict(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Add the `prediction` and the number of `unseen_levels` to rows or cells.

        A model trained on empty data predicts null. If the weights hold several models, the `by`
        columns select the model for each row.
        """
        weight_columns = [*by, "term AS _term", "weight AS _weight"]
        weights = self.weights.view(
            lambda weights_df: weights_df.selectExpr(*weight_columns)
        )
        intercepts = weights.view(
            lambda weights_df: weights_df.where(F.col("_term") == INTERCEPT)
        )
        if by:
            scored = intercepts.join(df, by, "left")
        else:
            scored = df.withColumn(
                "_weight", intercepts.rows.select("_weight").scalar()
            )
        scored = scored.select(
            *df.columns, F.expr("_weight AS prediction"), F.expr("0 AS unseen_levels")
        )
        for term in map(feature_term, self.features):
            keyed = scored.withColumn("_term", term)
            sample_source = df.withColumn("_term", term)
            scored = weights.join(keyed, [*by, "_term"], "left", sample_source).select(
                *df.columns,
                F.expr("prediction + coalesce(_weight, 0) AS prediction"),
                F.expr("unseen_levels + IF(_weight IS NULL, 1, 0) AS unseen_levels"),
            )
        return scored


def rmse() -> Column:
    """Compute the row-level RMSE from `aggregate_level_cells` output with predictions."""
    return F.expr(f"sqrt({_SQUARED_ERROR} / sum(support))")


def r2_score(if_constant: float | None = None) -> Column:
    """Compute the row-level R-squared of a group of scored cells, about the group's own mean."""
    r_squared = F.expr(f"1 - try_divide({_SQUARED_ERROR}, {_SQUARED_DEVIATION})")
    return F.when(F.min("least") < F.max("greatest"), r_squared).otherwise(if_constant)
