import csv
import io
import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.functions.geocoder import extract_admin_areas, parse_geocoder_results
from fleetlens.functions.numbers import parse_grouped_number, parse_integer, percent
from fleetlens.functions.text import split_csv_line, csv_unquote, strip_prefix
from fleetlens.functions.times import parse_date, to_local_time, valid_zone_or_null
from fleetlens.operators.aggregates import merge_totals, pooled_rate
from fleetlens.plans.accidents.cleaning import validate_reports
from fleetlens.sources.tables import SCHEMAS
from tests.awkward import make_geocode_result
from tests.support import assert_same_rows, make_df, collect_rows


def assert_column_function_results(spark, column_fn, cases):
    input_df = make_df(spark, "text string", zip(cases))
    assert (
        dict(collect_rows(input_df.select("text", column_fn(F.col("text"))))) == cases
    )


def test_parse_grouped_number(spark):
    valid = {"1,234,567": 1234567, " -1,0.5 ": -10.5, "1.5E3": 1500}
    valid |= {"+.5": 0.5, "7.": 7, "007": 7}
    invalid = [
        "",
        " ",
        ",",
        ".",
        "-",
        "NaN",
        "Infinity",
        "12d",
        "0x1p3",
        "1e999",
        "1 2",
        "1\n",
        "٣",
    ]
    assert_column_function_results(
        spark, parse_grouped_number, valid | dict.fromkeys([*invalid, None])
    )


def test_parse_integer_after_stripping_prefix(spark):
    valid = {"City 12": 12, "CITY 007 ": 7, "Çitÿ_3": 3, "City -3": -3, "City  +4": 4}
    invalid = [
        "City",
        "City x",
        "City 1.0",
        "City 1e2",
        "City 2147483648",
        "City 1\t",
        None,
    ]
    cases = valid | dict.fromkeys(invalid)
    assert_column_function_results(
        spark, lambda text: parse_integer(strip_prefix(text, 5), "int"), cases
    )


def test_parse_date(spark):
    valid = {
        "2016-02-29": date(2016, 2, 29),
        " 01/05/2016 ": date(2016, 1, 5),
        "1/5/16": date(2016, 1, 5),
        "12/31/99": date(2099, 12, 31),
    }
    invalid = [
        "2015-02-29",
        "2016-1-5",
        "13/1/16",
        "0/1/16",
        "1/5/016",
        "1/5/0000",
        "1/5/16\n",
    ]
    invalid += ["2016", "2016-01-05T00", "", None]
    assert_column_function_results(spark, parse_date, valid | dict.fromkeys(invalid))


def test_to_local_time(spark):
    utc_timestamp = F.expr("TIMESTAMP_NTZ '2016-07-01 03:00:00.25'")
    local_times = {
        "America/New_York": datetime(2016, 6, 30, 23, 0, 0, 250_000),
        "-05:00": datetime(2016, 6, 30, 22, 0, 0, 250_000),
        "EST": datetime(2016, 6, 30, 22, 0, 0, 250_000),
        "+05:45": datetime(2016, 7, 1, 8, 45, 0, 250_000),
        "GMT+0": datetime(2016, 7, 1, 3, 0, 0, 250_000),
    }
    invalid_zones = [
        "america/new_york",
        " UTC",
        "PST",
        "Z",
        "UTC+1",
        "05:00",
        "+0500",
        "+25:00",
        "",
        None,
    ]
    assert_column_function_results(
        spark,
        lambda zone: to_local_time(utc_timestamp, valid_zone_or_null(spark, zone)),
        local_times | dict.fromkeys(invalid_zones),
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a,"\\ é', max_size=6), min_size=1, max_size=5), max_size=40
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    cases = dict(zip(buffer.getvalue().splitlines(), records))
    assert_column_function_results(
        spark, lambda line: F.transform(split_csv_line(line), csv_unquote), cases
    )


def test_split_csv_line_accepts_long_lines_and_rejects_unclosed_quotes(spark):
    cases = {'a,"b': None, '"a"",b': None, '"' + 'x"",' * 100_000 + '",b': 2}
    assert_column_function_results(
        spark, lambda line: F.array_size(split_csv_line(line)), cases
    )


def test_extract_admin_areas_from_geocoder_response(spark):
    # Synthetic responses, some intentionally malformed.
    ohio = json.dumps(make_geocode_result("Ohio"))
    single_type = json.dumps(
        make_geocode_result("Ohio", ["administrative_area_level_1"])
    )
    responses = {
        f"[{ohio}, {single_type}, {ohio}]": [0, 2],
        f'[1, null, {{"types": "x"}}, {ohio}]': [3],
        f'[{{"a": 1, "a": 2}}, {ohio}]': [1],
        " [] ": [],
    }
    malformed = [ohio, f"[{ohio}", f"[{ohio}] x", f"[{ohio}]]", f"[{ohio},]"]
    malformed += [
        f"[{ohio}]{suffix}" for suffix in ("}", "} junk", ',"status":"OK"', '],"a":[1')
    ]
    malformed += ["['a']", "null", "", None]
    assert_column_function_results(
        spark,
        lambda text: extract_admin_areas(parse_geocoder_results(text))["result_no"],
        responses | dict.fromkeys(malformed),
    )


@pytest.mark.parametrize(
    ("changes", "reason"),
    [
        ({"miles": "1,000,000", "reported_accidents": 1999}, None),
        ({"miles": "1,000,000", "reported_accidents": 2000}, "outlier"),
        ({"reported_accidents": 0, "segment": " "}, None),
        ({"miles": "0", "reported_accidents": -1}, "no_miles"),
        ({"miles": "NaN", "city": "City"}, "bad_miles"),
        ({"month_ending": " ", "miles": "x"}, "bad_date"),
        ({"month_ending": "soon", "segment": ""}, "missing"),
    ],
)
def test_validate_reports_assigns_first_matching_rejection_reason(
    spark, changes, reason
):
    report = {
        "row_id": 1,
        "month_ending": "1/31/16",
        "segment": "Segment A",
        "city": "City 1",
        "product": "Product 1",
        "miles": "50,000",
        "reported_accidents": 1,
        "received_on": date(2016, 2, 1),
    }
    raw_df = make_df(
        spark, SCHEMAS["accident_reports"], [list((report | changes).values())]
    )
    assert collect_rows(validate_reports(raw_df).select("reason")) == [(reason,)]


def test_percentages(spark):
    two, three, zero = F.lit(2), F.lit(3), F.lit(0)
    percentages = (
        percent(two, three),
        percent(two, three, truncate=True),
        percent(two, zero),
    )
    assert_same_rows(spark.range(1).select(*percentages), [(200 / 3, 66.0, None)])


def test_pooled_rate_is_ratio_of_sums(spark):
    reports = make_df(spark, "accidents bigint, miles double", [(1, 1e6), (9, 3e6)])
    assert_same_rows(reports.agg(pooled_rate("accidents", "miles")), [(2.5,)])


def test_merge_totals_preserves_unmatched_keys(spark):
    left_df = make_df(spark, "state string, total double", [("a", 1.0), ("b", 2.0)])
    right_df = make_df(spark, "total double, state string", [(3.0, "b"), (4.0, "c")])
    assert_same_rows(
        merge_totals([left_df, right_df], ["state"]),
        [("a", 1.0), ("b", 5.0), ("c", 4.0)],
    )
