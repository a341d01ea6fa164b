"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Evaluate `expr` once per row, regardless of how it is used downstream.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    does not inline generator output, so wrapping the expression in `explode` prevents this.
    """
    return F.explode(F.array(expr))
