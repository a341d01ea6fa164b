"""Sparse one-hot encoding of categorical columns, stored as the indices of the nonzero entries."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import Lookup
from fleetlens.operators.ranking import add_row_numbers
from fleetlens.sources.workspace import checkpoint_with_metrics


@dataclass(frozen=True)
class OneHot:
    """A fitted encoder that maps feature levels to 0-based indices in one vector of size `width`."""

    features: Sequence[str]
    levels: Lookup
    width: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Index the distinct levels of each feature, in the ascending order of its data type."""
        grouped = df.groupingSets([[name] for name in features], *features)
        levels = grouped.agg(F.grouping_id().alias("_feature")).dropna(
            "all", subset=features
        )
        levels, metrics = checkpoint_with_metrics(levels, width=F.count("*"))
        indexed_levels = add_row_numbers(
            levels, None, F.struct("_feature", *features), "_number"
        )
        return cls(features, Lookup.computed(indexed_levels), metrics["width"])

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `<feature>_slot` index per feature. Unseen levels get null, meaning all zeros."""
        for name in self.features:
            df = self._slots_of(name).join(df, [name], "left")
        return df

    def _slots_of(self, name: str) -> Lookup:
        slot = (F.col("_number") - 1).cast("int").alias(f"{name}_slot")
        return self.levels.view(lambda df: df.dropna(subset=name).select(name, slot))
