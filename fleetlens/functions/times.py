"""Date parsing and local time conversion, independent of the session time zone."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_DATE_PATTERN = (
    r"\A *+(?:\d\d?+/\d\d?+/(?!0000)\d\d(?:\d\d)?+|(?!0000)\d{4}-\d\d-\d\d) *+\z"
)
_UTC_OFFSET_PATTERN = r"\A[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)\z"

# Fixed-offset IANA ids that Spark accepts although the JVM does not list them.
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd, M/d/yyyy or M/d/yy (20yy) date, returning null if it is invalid.

    Surrounding spaces are ignored. Reordering the text and casting is several times faster than
    trying `to_date` patterns in sequence, where each failed attempt throws an exception.
    """
    trimmed = F.trim(text)
    year = F.lpad(F.substring_index(trimmed, "/", -1), 4, "20")
    month_and_day = F.replace(
        F.substring_index(trimmed, "/", 2), F.lit("/"), F.lit("-")
    )
    normalized = F.when(
        text.contains("/"), F.concat_ws("-", year, month_and_day)
    ).otherwise(text)
    return F.when(text.rlike(_DATE_PATTERN), normalized).try_cast("date")


def valid_zone_or_null(spark: SparkSession, zone: Column) -> Column:
    """Return `zone` if it exactly matches an IANA id or is a signed HH:MM offset, otherwise null.

    The ids come from the JVM because Spark applies the JVM's time zone rules.
    """
    java = spark._jvm.java
    jvm_zone_ids = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    zone_ids = sorted(
        {name for name in jvm_zone_ids if not name.startswith("SystemV/")}
        | {*_UNLISTED_ZONES}
    )
    is_known_zone = F.array_contains(F.split(F.lit(",".join(zone_ids)), ","), zone)
    return F.when(is_known_zone | zone.rlike(_UTC_OFFSET_PATTERN), zone)


def to_local_time(utc_time: Column | str, zone: Column | str) -> Column:
    """Convert UTC to local time in `zone`. Invalid zones raise; use `valid_zone_or_null` first."""
    return F.convert_timezone(F.lit("UTC"), zone, utc_time)


def month_start(time_col: str) -> Column:
    return F.trunc(F.col(time_col).cast("date"), "month")


def month_end_after(date: Column | str, months: Column | int = 1) -> Column:
    """Return the last day of the month that is `months` months after `date`."""
    return F.last_day(F.add_months(date, months))
