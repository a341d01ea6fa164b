"""Time range filters, and row validation with rejection reasons."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import is_finite
from fleetlens.functions.times import to_local_time

_MAX_UTC_OFFSET = "INTERVAL 18 HOURS"


def time_range_filter(df: DataFrame, time_col: str, start: str, end: str) -> DataFrame:
    """Keep rows where `time_col` is between `start` and `end`, inclusive."""
    return df.filter(
        F.col(time_col).between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
    )


def local_time_filter(
    df: DataFrame, time_col: str, timezone_col: str, start: str, end: str
) -> DataFrame:
    """Like `time_range_filter`, but convert `time_col` from UTC to each row's time zone first.

    Per-row conversion cannot be pushed down to the scan, so a prefilter on a range wide enough for
    any UTC offset is also applied.
    """
    start_ts = timestamp_ntz_literal(start)
    end_ts = timestamp_ntz_literal(end)
    margin = F.expr(_MAX_UTC_OFFSET)
    candidates = df.filter(F.col(time_col).between(start_ts - margin, end_ts + margin))
    return candidates.filter(
        to_local_time(time_col, timezone_col).between(start_ts, end_ts)
    )


def timestamp_ntz_literal(text: str) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.lit(text).cast("timestamp_ntz")


def first_matching_reason(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is true, or null if there is none."""
    return F.coalesce(*[F.when(condition, name) for name, condition in checks.items()])


def has_valid_coordinates() -> Column:
    """Return whether `lng` and `lat` are both finite. The result is never null."""
    return _is_valid_coordinate("lng") & _is_valid_coordinate("lat")


def split_valid_points(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split points into (accepted, rejected) by whether both coordinates are finite.

    Accepted rows are unchanged. Rejected rows get a `reason` column (`missing` or `not_finite`)
    and a `bad_field` column (`lng`, `lat` or `both`).
    """
    is_valid = has_valid_coordinates()
    reason = F.expr("IF(lng IS NULL OR lat IS NULL, 'missing', 'not_finite')")
    bad_field = (
        F.when(_is_valid_coordinate("lng"), "lat")
        .when(_is_valid_coordinate("lat"), "lng")
        .otherwise("both")
    )
    rejected = points.filter(~is_valid).withColumns(
        {"reason": reason, "bad_field": bad_field}
    )
    return points.filter(is_valid), rejected


def _is_valid_coordinate(coordinate: str) -> Column:
    return F.isnotnull(coordinate) & is_finite(coordinate)
