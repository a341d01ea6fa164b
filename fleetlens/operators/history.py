"""Running counts and rates over each row's history.

A row's history is all rows with the same key at or before its timestamp, including the row itself
and any ties. A row with a null key or timestamp has no history and is excluded from all others.
A row is a hit if `condition` is true. A null condition is not a hit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.ranking import first_n_per_key
from fleetlens.operators.skew import Sample
from fleetlens.operators.slices import (
    ORDER_COLUMN,
    SLICE_COLUMN,
    Slices,
    is_on_boundary,
)

# State needed for incremental updates: row count, hit count and hit count in the first n rows.
HISTORY_COUNT_COLUMNS = ("history_rows", "history_hits", "history_early_hits")


def add_prior_counts(
    df: DataFrame,
    key: str,
    time_col: str,
    condition: Column,
    *,
    inclusive: bool = True,
    like: DataFrame | Sample | None = None,
) -> DataFrame:
    """Add the running row count `rows_so_far` and the running hit count `hits_so_far`.

    If `inclusive` is false, only strictly earlier rows are counted.
    """
    slices = _slice_history(df, key, time_col, condition, like)
    with_counts = slices.add_preceding(
        slices.sums_within(_running_count_inputs(), inclusive),
        _running_count_inputs(),
        inclusive,
    )
    return with_counts.select(*df.columns, "rows_so_far", "hits_so_far")


def first_n_rate(
    df: DataFrame,
    key: str,
    time_col: str,
    row_id: str,
    condition: Column,
    n: int,
    *,
    like: DataFrame | Sample | None = None,
) -> DataFrame:
    """Add the hit rate over the full history and over its first `n` rows.

    The columns are `cumulative_rate` and `first_n_rate`. `row_id` breaks ties at the cutoff.
    """
    with_initial_counts = df.withColumns(dict.fromkeys(HISTORY_COUNT_COLUMNS, F.lit(0)))
    with_rates = add_incremental_first_n_rate(
        with_initial_counts, key, time_col, row_id, condition, n, like=like
    )
    return with_rates.select(*df.columns, "cumulative_rate", "first_n_rate")


def add_incremental_first_n_rate(
    df: DataFrame,
    key: str,
    time_col: str,
    row_id: str,
    condition: Column,
    n: int,
    *,
    like: DataFrame | Sample | None = None,
) -> DataFrame:
    """Like `first_n_rate`, but resume from the state in `HISTORY_COUNT_COLUMNS`.

    Each input row must carry the counts for its key's history before `df`. In the result, a key's
    maximum counts cover its full history and can be used as the state for the next increment.
    """
    prior_rows, prior_hits, prior_early_hits = map(F.col, HISTORY_COUNT_COLUMNS)
    slices = _slice_history(df, key, time_col, condition, like)
    in_first_n = prior_rows + F.row_number().over(slices.window(row_id)) <= n
    early_hit = F.when(in_first_n, F.col("_hit")).otherwise(0)
    with_counts = slices.sums_within(
        {"_early_hits": early_hit, **_running_count_inputs()}
    )
    with_counts = slices.add_preceding(with_counts, _running_count_inputs())
    new_early_hits = F.col("_early_hits")
    if slices.heavy is not None:
        earliest = first_n_per_key(
            slices.heavy, [key], [ORDER_COLUMN, row_id], n, "_place"
        )
        early_hit = F.when(prior_rows + F.col("_place") <= n, F.col("_hit")).otherwise(
            0
        )
        early_hits_by_key = earliest.groupBy(key).agg(
            F.sum(early_hit).alias("_heavy_early_hits")
        )
        with_counts = with_counts.join(F.broadcast(early_hits_by_key), key, "left")
        new_early_hits = F.coalesce("_heavy_early_hits", new_early_hits)
    row_count = prior_rows + F.col("rows_so_far")
    hits = prior_hits + F.col("hits_so_far")
    early_hits = prior_early_hits + new_early_hits
    has_history = F.col("rows_so_far") > 0
    cumulative_rate = F.when(has_history, F.try_divide(hits, row_count))
    first_n_rate = F.when(has_history & (row_count > n), early_hits / n).otherwise(
        cumulative_rate
    )
    return with_counts.select(
        *df.drop(*HISTORY_COUNT_COLUMNS).columns,
        *[
            count.alias(name)
            for name, count in zip(HISTORY_COUNT_COLUMNS, (row_count, hits, early_hits))
        ],
        cumulative_rate.alias("cumulative_rate"),
        first_n_rate.alias("first_n_rate"),
    )


def roll_back_counts(
    counts: DataFrame, latest_rows: DataFrame, key: str, condition: Column, n: int
) -> DataFrame:
    """Restore each key's `HISTORY_COUNT_COLUMNS` to their values before `latest_rows`."""
    delta_exprs = F.count("*").alias("_rows"), F.count_if(condition).alias("_hits")
    joined = counts.join(
        latest_rows.groupBy(key).agg(*delta_exprs).hint("merge"), key, "left"
    )
    joined = joined.fillna(0, ["_rows", "_hits"])
    total_rows, total_hits, early_hits = map(F.col, HISTORY_COUNT_COLUMNS)
    row_count = total_rows - F.col("_rows")
    hits = total_hits - F.col("_hits")
    prior_counts = row_count, hits, F.when(row_count < n, hits).otherwise(early_hits)
    return joined.select(
        key,
        *[
            count.alias(name)
            for name, count in zip(HISTORY_COUNT_COLUMNS, prior_counts)
        ],
    )


def last_n_rate(
    df: DataFrame,
    key: str,
    time_col: str,
    row_id: str,
    condition: Column,
    n: int,
    *,
    like: DataFrame | Sample | None = None,
) -> DataFrame:
    """Add the rolling hit rate and row count over the last `n` rows of the history.

    The columns are `last_n_rate` and `last_n_rows`. `row_id` breaks ties at the cutoff.
    """
    slices = _slice_history(df, key, time_col, condition, like)
    # Each row evicts the row n positions back from the window. A running sum of the deltas costs
    # the same for any n, whereas Spark would recompute a sliding frame for every row.
    hit_delta = F.col("_hit") - F.lag("_hit", n, 0).over(slices.window(row_id))
    with_counts = slices.sums_within({"_rows": F.lit(1), "_hits": hit_delta})
    row_count = F.least("_rows", F.lit(n))
    hits = F.col("_hits")
    if slices.heavy is not None:
        preceding = _preceding_hits(slices.heavy, key, row_id, n)
        with_counts = with_counts.join(
            F.broadcast(preceding), [key, SLICE_COLUMN], "left"
        )
        lookback_flags = F.when(
            row_count < n, F.slice("_preceding", 1, (n - row_count).cast("int"))
        )
        hits += F.coalesce(F.array_size(F.array_remove(lookback_flags, 0)), F.lit(0))
        row_count += F.coalesce(F.array_size(lookback_flags), F.lit(0))
    return with_counts.select(
        *df.columns,
        row_count.alias("last_n_rows"),
        F.try_divide(hits, row_count).alias("last_n_rate"),
    )


def _slice_history(
    df: DataFrame,
    key: str,
    time_col: str,
    condition: Column,
    like: DataFrame | Sample | None,
) -> Slices:
    flagged = df.withColumn("_hit", F.when(condition, 1).otherwise(0))
    return Slices.of(flagged, key, F.col(time_col), like)


def _running_count_inputs() -> dict[str, Column]:
    return {"rows_so_far": F.lit(1), "hits_so_far": F.col("_hit")}


def _preceding_hits(
    hot_key_rows: DataFrame, key: str, row_id: str, n: int
) -> DataFrame:
    """Return the hit flags of the `n` rows preceding each slice, newest first.

    Rows on a slice boundary count as preceding their own slice. Slices are never empty, so a
    lookback of `n` slices is always enough.
    """
    latest = first_n_per_key(
        hot_key_rows,
        [key, SLICE_COLUMN],
        [F.desc(ORDER_COLUMN), F.desc(row_id)],
        n,
        "_place",
    )
    flags = F.sort_array(F.collect_list(F.struct("_place", "_hit")))["_hit"]
    tails = latest.groupBy(key, SLICE_COLUMN).agg(flags.alias("_tail"))
    lookback_window = (
        Window.partitionBy(key).orderBy(F.desc(SLICE_COLUMN)).rowsBetween(1, n)
    )
    tails = tails.withColumn(
        "_before", F.flatten(F.collect_list("_tail").over(lookback_window))
    )
    preceding = F.when(is_on_boundary(), F.concat("_tail", "_before")).otherwise(
        F.col("_before")
    )
    return tails.select(key, SLICE_COLUMN, F.slice(preceding, 1, n).alias("_preceding"))
