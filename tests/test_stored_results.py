"""Tests for batch job outputs and rerun behaviour."""

import math
from datetime import date, datetime

import pandas as pd
import pytest

from fleetlens.plans import accidents, deliveries, trends, trips, widgets
from fleetlens.plans.accidents import sql as accidents_sql
from fleetlens.plans.deliveries_sql import ACCIDENT_CSV_INGEST, UPLOADED_POINTS
from fleetlens.plans.trips import sql as trips_sql
from fleetlens.plans.widgets import sql as widgets_sql
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.stored import SnapshotTable
from tests import awkward
from tests.brute_force import (
    load_clean_reports,
    forecast_rates,
    month_end,
    compute_rate_series,
)
from tests.support import (
    append_input_rows,
    assert_same_rows,
    temporary_conf,
    to_pandas,
    published,
    collect_rows,
    sql,
    inject_failure_after,
    list_table_versions,
)


def write_tables_with_overrides(folder, **overrides):
    return append_input_rows(folder, **(awkward.generate_tables() | overrides))


def read_published_table(spark, output, name):
    return OutputFolder(spark.newSession(), str(output)).published(name)


def test_accident_analysis_summary_matches_output_tables(spark, source, tmp_path):
    records = collect_rows(
        sql(source, f"FROM ({ACCIDENT_CSV_INGEST}) WHERE NOT malformed")
    )
    reports = [
        (row_id, *record[3:], date(2017, 1, 1)) for row_id, record in enumerate(records)
    ]
    table_source = append_input_rows(tmp_path / "table", accident_reports=reports)
    clean_reports = load_clean_reports(table_source)
    rates = compute_rate_series(clean_reports)

    summary = accidents.accident_analysis_job(spark, source, str(tmp_path))
    predictions = published(tmp_path, "test_predictions")
    squared_error = (predictions["actual_rate"] - predictions["predicted_rate"]) ** 2
    expected = (
        len(reports),
        len(clean_reports),
        len(rates),
        clean_reports["reported_accidents"].sum() / clean_reports["miles"].sum() * 1e6,
        month_end(rates.index[-1]),
        *forecast_rates(rates),
        len(clean_reports) - len(predictions),
        1 - squared_error.mean() / predictions["actual_rate"].var(ddof=0),
    )
    assert_same_rows(summary, [expected], 1e-7)
    assert len(clean_reports) - len(predictions) == math.floor(
        0.85 * len(clean_reports)
    )
    assert len(published(tmp_path, "monthly_forecast")) == len(rates) + 1
    for name, statement in [
        ("rates", accidents_sql.ACCIDENT_RATES_BY_DIMENSION),
        ("product_boxes", accidents_sql.PRODUCT_RATE_BOX_STATS),
    ]:
        assert_same_rows(published(tmp_path, name), sql(table_source, statement))


def test_accident_analysis_handles_empty_input(spark, empty_source):
    summary = accidents.accident_analysis_job(spark, empty_source)
    assert collect_rows(summary) == [(0, 0, 0, None, None, None, 0, None)]


def test_accident_analysis_reads_csv_files(spark, empty_source, tmp_path):
    (tmp_path / "reports.csv").write_text(
        "\N{BYTE ORDER MARK}Miles,Month_Ending,Segment,City,Product,Reported_Accidents,Note\r\n"
        '"1,000,000",1/31/16,Segment A,City 1,Product 1,1,\r\n'
        '"3,000,000",2/29/16,Segment B,City 2,Product 1,9,checked\r\n'
        "0,2/29/16,Segment B,City 2,Product 1,two,\r\n"
    )
    summary = accidents.accident_analysis_job(spark, empty_source, files=str(tmp_path))
    assert_same_rows(summary, [(3, 2, 2, 2.5, None, None, 1, None)])


def test_accident_analysis_is_the_same_for_files_and_uploads(
    spark, awkward_source, tmp_path
):
    for _, feed, name, body in sorted(awkward.generate_tables()["csv_uploads"]):
        if feed == "accidents":
            (tmp_path / name).write_bytes(body.encode())
    upload_summary = collect_rows(
        accidents.accident_analysis_job(spark, awkward_source, rate_limit=150)
    )
    with temporary_conf(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        options = {"files": str(tmp_path), "rate_limit": 150}
        assert_same_rows(
            accidents.accident_analysis_job(spark, "unused", **options), upload_summary
        )
    assert upload_summary[0][3] < 150


def test_widget_map_job_writes_output_of_every_step(spark, awkward_source, tmp_path):
    classes = widgets.widget_map_job(spark, awkward_source, str(tmp_path))
    uploaded_rows = collect_rows(sql(awkward_source, UPLOADED_POINTS))
    points = [
        (point_id, *row[3:], datetime(2016, 1, 1))
        for point_id, row in enumerate(uploaded_rows)
    ]
    table_source = write_tables_with_overrides(tmp_path / "table", widget_points=points)

    profile = sql(table_source, widgets_sql.WIDGET_TRIM_PROFILE)
    assert_same_rows(published(tmp_path, "widget_profile"), profile)
    rejected = sql(table_source, widgets_sql.REJECTED_WIDGET_POINTS)
    assert len(published(tmp_path, "rejected_points")) == rejected.num_rows > 0
    totals = pd.read_csv(tmp_path / "state_totals.csv")
    assert_same_rows(totals, sql(table_source, widgets_sql.STATE_WIDGET_TOTALS))
    map_data = published(tmp_path, "map_data")
    assert_same_rows(
        map_data[["map_file", "feature_no"]], classes.select("map_file", "feature_no")
    )
    edges = (totals["total_widgets"] / 1e6).quantile(
        [0, 0.3, 0.6, 0.75, 0.9, 0.95, 0.99, 1]
    )
    assert list(map_data["class_edges"][0]) == pytest.approx(list(edges))


def test_widget_map_job_reads_csv_files_with_built_in_state_codes(spark, tmp_path):
    (tmp_path / "points.csv").write_text(
        "lat,lng,widgets\n1,1,2e6\n1.5,1,2e6\nnan,1,5\n"
    )
    source = append_input_rows(
        tmp_path / "tables",
        state_layer=[(0, "Ohio")],
        state_vertices=awkward.make_vertex_rows(
            [[[awkward.make_box_ring(0, 0, 2, 2)]]]
        ),
    )
    (tmp_path / "more.csv").write_text("widgets,lat,lng\n1,1,1\n1,1,1,234\n")
    (tmp_path / "map").write_text(
        '{"type": "FeatureCollection", "features": [{"id": "OH"}]}'
    )
    paths = {"files": f"{tmp_path}/*.csv", "maps": str(tmp_path / "map")}
    classes = widgets.widget_map_job(spark, source, **paths, side="both", us_codes=True)
    assert collect_rows(classes) == [("map", 0, "OH", 4.0, 6)]


@pytest.mark.parametrize(
    ("job", "report"),
    [
        (widgets.state_widget_totals, "rejected_points"),
        (widgets.geocoded_state_totals, "failed_answers"),
    ],
)
def test_state_totals_overwrite_existing_csv(
    spark, awkward_source, tmp_path, job, report
):
    (tmp_path / "state_totals.csv").write_text(
        "state,total_widgets\n" + "Earlier,1\n" * 99
    )
    totals = job(spark, awkward_source, str(tmp_path))
    exported = pd.read_csv(tmp_path / "state_totals.csv")
    assert list(exported.columns) == ["state", "total_widgets"]
    assert list(exported["state"]) == sorted(exported["state"])
    assert_same_rows(exported, totals.select("state", "total_widgets"))
    assert len(published(tmp_path, report)) > 0


def test_union_of_accepted_and_rejected_points_equals_input(
    spark, awkward_source, tmp_path
):
    widgets.rejected_widget_points(spark, awkward_source, str(tmp_path))
    accepted = published(tmp_path, "accepted_points")
    rejected = published(tmp_path, "rejected_points")
    input_points = sql(awkward_source, "FROM widget_points").to_pandas()
    assert_same_rows(pd.concat([accepted, rejected[accepted.columns]]), input_points)


def test_quarantined_reports_keep_their_raw_fields(spark, awkward_source, tmp_path):
    accidents.rejected_accident_reports(spark, awkward_source, str(tmp_path))
    reasons_sql = accidents_sql.REJECTED_ACCIDENT_REPORTS
    expected_sql = f"FROM accident_reports JOIN ({reasons_sql}) USING (row_id)"
    assert_same_rows(
        published(tmp_path, "rejected_reports"), sql(awkward_source, expected_sql)
    )


def test_malformed_lines_are_quarantined_with_their_text(spark, tmp_path):
    # A synthetic file with two deliberately malformed lines.
    body = 'City,Miles\r\nCity 1,"1,5\r\n\r\nCity 2,7\r\nCity 3'
    source = append_input_rows(
        tmp_path / "in", csv_uploads=[(4, "accidents", "may.csv", body)]
    )
    deliveries.accident_csv_ingest(spark, source, str(tmp_path))
    expected = [(4, "may.csv", 2, 'City 1,"1,5'), (4, "may.csv", 5, "City 3")]
    assert_same_rows(published(tmp_path, "malformed_lines"), expected)
    loaded = published(tmp_path, "raw_reports")[["line_no", "city", "miles"]]
    assert_same_rows(loaded, [(4, "City 2", "7")])


def test_city_report_lists_cities_strictly_above_threshold(
    spark, awkward_source, tmp_path
):
    cities = sql(
        awkward_source, f"{trips_sql.TRIPS_PER_DRIVER_BY_CITY} ORDER BY 2 DESC"
    )
    (name, _, _, average, _), (_, runner_up_trips, *_), *_ = collect_rows(cities)
    trips.trips_per_driver_by_city(
        spark, awkward_source, str(tmp_path), threshold=runner_up_trips
    )
    assert_same_rows(published(tmp_path, "large_city_report"), [(average, name)])


def test_trips_without_driver_are_retained_when_no_test_accounts_exist(spark, tmp_path):
    source = write_tables_with_overrides(tmp_path, driver=[("d0", False), ("d1", None)])
    rates = collect_rows(trips.cancellation_rate_table(spark, source))
    assert len(rates) == len(awkward.generate_tables()["trips"])
    assert_same_rows(rates, sql(source, trips_sql.CANCELLATION_RATE_TABLE))


def test_rerun_overwrites_only_month_partitions_in_input(
    spark, awkward_source, tmp_path
):
    output = str(tmp_path / "out")
    july = datetime(2016, 7, 15)
    initial_rows = collect_rows(
        trips.city_month_trip_metrics(spark, awkward_source, output)
    )
    july_source = write_tables_with_overrides(
        tmp_path, trips=[("t", "d0", "c0", "cancelled", july, None, july)]
    )
    other_months = [row for row in initial_rows if row[1] != date(2016, 7, 1)]
    expected = [*other_months, ("c0", date(2016, 7, 1), 1, 1, 0, 1, 1.0, 1.0)]
    assert_same_rows(
        trips.city_month_trip_metrics(spark, july_source, output), expected
    )
    assert_same_rows(
        read_published_table(spark, output, "city_month_metrics"), expected
    )


def test_overlapping_runs_do_not_double_count_quarters(spark, awkward_source, tmp_path):
    points = awkward.generate_tables()["widget_points"]
    for run, months in enumerate([range(4, 13), range(1, 7)]):
        batch = [point for point in points if point[-1].month in months]
        source = write_tables_with_overrides(tmp_path / str(run), widget_points=batch)
        merged_df = widgets.merge_state_totals(spark, source, str(tmp_path / "out"))
    assert_same_rows(merged_df, sql(awkward_source, widgets_sql.MERGE_STATE_TOTALS))
    quarters = read_published_table(spark, tmp_path / "out", "quarter_totals")
    assert_same_rows(
        quarters.groupBy("state").count(), merged_df.select("state", "batches")
    )


def test_repeated_refresh_writes_no_new_version(spark, awkward_source, tmp_path):
    expected = sql(awkward_source, trips_sql.CANCELLATION_RATE_REFRESH)
    for _ in range(2):
        refreshed = to_pandas(
            trips.cancellation_rate_refresh(spark, awkward_source, str(tmp_path))
        )
        assert_same_rows(refreshed, expected)
    assert_same_rows(
        read_published_table(spark, tmp_path, "cancellation_rates"), expected
    )
    assert_same_rows(spark.table("cancellation_rates"), expected)
    assert len(list_table_versions(tmp_path, "cancellation_rates")) == len(
        ["built", "merged"]
    )


def test_accident_totals_resume_mid_year(spark, awkward_source, tmp_path):
    output = str(tmp_path / "out")
    reports = awkward.generate_tables()["accident_reports"]
    initial_reports = [report for report in reports if report[-1] < date(2016, 7, 1)]
    accidents.accident_totals_upsert(
        spark, append_input_rows(tmp_path, accident_reports=initial_reports), output
    )
    expected = sql(awkward_source, accidents_sql.ACCIDENT_TOTALS_UPSERT)
    for _ in range(2):
        assert_same_rows(
            accidents.accident_totals_upsert(spark, awkward_source, output), expected
        )
    assert_same_rows(
        read_published_table(spark, output, "city_month_accidents"), expected
    )
    commits = [
        pd.read_parquet(path)
        for path in list_table_versions(tmp_path, "out/city_month_accidents")
    ]
    assert len(commits) == len([2015, 2016, 2016, 2017])
    for commit in commits:
        assert set(expected.column_names) < set(commit.columns)
        assert not commit.duplicated(["month_ending", "city"]).any()


def test_accident_totals_recover_from_failure_and_include_late_reports(spark, tmp_path):
    def make_report(row_id, count, year):
        fields = "1/31/15", "Segment A", "City 1", "Product 1", "1,000,000"
        return row_id, *fields, count, date(year, 6, 1)

    output = str(tmp_path / "out")
    key = (date(2015, 1, 31), 1)
    source = append_input_rows(
        tmp_path, accident_reports=[make_report(0, 1, 2015), make_report(1, 2, 2016)]
    )
    with inject_failure_after(
        SnapshotTable, "write", times=len(["totals by file", "first batch"])
    ):
        accidents.accident_totals_upsert(spark, source, output)
    assert collect_rows(
        read_published_table(spark, output, "city_month_accidents")
    ) == [(*key, 1, 1e6, 1.0, 1.0, 1)]
    totals = accidents.accident_totals_upsert(spark, source, output)
    assert_same_rows(totals, [(*key, 3, 2e6, 1.5, 1.0, 2)])
    append_input_rows(tmp_path, accident_reports=[make_report(2, 40, 2015)])
    totals = accidents.accident_totals_upsert(spark, source, output)
    assert_same_rows(totals, [(*key, 43, 3e6, 43 / 3, 20.5, 2)])


def test_accident_totals_reflect_updated_and_deleted_reports(spark, tmp_path):
    def make_report(row_id, city, year):
        return (
            row_id,
            "1/31/15",
            "Segment A",
            city,
            "Product 1",
            "1,000,000",
            5,
            date(year, 6, 1),
        )

    runs = [
        [
            make_report(0, "City 1", 2015),
            make_report(1, "City 3", 2015),
            make_report(2, "City 3", 2016),
        ],
        [
            make_report(0, "City 2", 2015),
            make_report(1, "City 3", 2015),
            make_report(2, "City 3", 2016),
        ],
        [make_report(0, "no city", 2015), make_report(2, "City 3", 2016)],
        [],
    ]
    for run, reports in enumerate(runs):
        source = append_input_rows(tmp_path / str(run), accident_reports=reports)
        totals = accidents.accident_totals_upsert(spark, source, str(tmp_path / "out"))
        assert_same_rows(totals, sql(source, accidents_sql.ACCIDENT_TOTALS_UPSERT))


def test_rate_trends_need_only_stored_tables_in_new_session(spark, tmp_path):
    counts = {"1/31/15": 2, "12/31/15": 4, "1/31/16": 12}
    reports = [
        (
            n,
            month,
            "Segment A",
            "City 1",
            "Product 1",
            "1,000,000",
            count,
            date(2016, 2, 1),
        )
        for n, (month, count) in enumerate(counts.items())
    ]
    output = str(tmp_path / "out")
    trends.stored_rate_trends(
        spark, append_input_rows(tmp_path, accident_reports=reports), output
    )
    windows = [
        (date(2015, 1, 1), 1, 2.0, None),
        (date(2015, 12, 1), 2, 3.0, None),
        (date(2016, 1, 1), 2, 8.0, 2.0),
    ]
    members = [("city", "1"), ("segment", "Segment A")]
    expected = [(*member, *window) for member in members for window in windows]
    assert_same_rows(trends.rate_trends(spark.newSession(), output), expected)


def test_refresh_handles_late_trips_rewritten_files_and_unflagged_accounts(
    spark, tmp_path
):
    def make_trip(trip_uuid, driver, status, day):
        return (
            trip_uuid,
            driver,
            None,
            status,
            datetime(2016, 1, day),
            None,
            datetime(2016, 1, day),
        )

    def refresh_rates():
        rates = trips.cancellation_rate_refresh(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return dict(collect_rows(rates.select("trip_uuid", "pct_cancelled")))

    initial_trips = [
        make_trip("a", "d", "completed", 5),
        make_trip("x", "flagged", "completed", 5),
    ]
    append_input_rows(tmp_path, trips=initial_trips, driver=[("flagged", True)])
    assert refresh_rates() == {"a": 0.0}
    append_input_rows(tmp_path, trips=[make_trip("b", "d", "cancelled", 1)])
    assert refresh_rates() == {"a": 0.5, "b": 1.0}

    append_input_rows(
        tmp_path / "new",
        trips=[make_trip("c", "d", "cancelled", 1)],
        driver=[("flagged", False)],
    )
    for table, part, expected in [
        ("trips", 1, {"a": 2 / 3, "b": 1.0, "c": 1.0}),
        ("driver", 0, {"a": 2 / 3, "b": 1.0, "c": 1.0, "x": 0.0}),
    ]:
        content = (
            tmp_path / "new" / f"{table}.parquet" / "part-0.parquet"
        ).read_bytes()
        (tmp_path / f"{table}.parquet" / f"part-{part}.parquet").write_bytes(content)
        assert refresh_rates() == expected


def test_refresh_removes_trips_of_newly_flagged_accounts(spark, tmp_path):
    day = datetime(2016, 1, 1)
    output = str(tmp_path / "out")
    trip_rows = [
        (trip_uuid, trip_uuid.upper(), None, "cancelled", day, None, day)
        for trip_uuid in "ab"
    ]
    for run, (is_flagged, expected) in enumerate(
        [(False, "ab"), (True, "a"), (False, "ab")]
    ):
        source = append_input_rows(
            tmp_path / str(run), trips=trip_rows, driver=[("B", is_flagged)]
        )
        rates = trips.cancellation_rate_refresh(spark, source, output)
        assert_same_rows(
            rates.select("trip_uuid", "pct_cancelled"), [(n, 1.0) for n in expected]
        )


def test_trip_metrics_job_fails_if_rate_table_exists(spark, awkward_source, tmp_path):
    summary = trips.trip_metrics_job(
        spark, awkward_source, str(tmp_path), threshold=0
    ).first()
    assert (
        summary.busy_cities
        == summary.cities
        == len(published(tmp_path, "trips_per_driver"))
    )
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError):
        trips.trip_metrics_job(spark, awkward_source, str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_trip_metrics_job_can_be_retried_after_failure(spark, awkward_source, tmp_path):
    with inject_failure_after(SnapshotTable, "write"):
        trips.trip_metrics_job(spark, awkward_source, str(tmp_path))
    summary = trips.trip_metrics_job(spark, awkward_source, str(tmp_path))
    assert_same_rows(summary, sql(awkward_source, trips_sql.TRIP_METRICS_JOB))
    for name, statement in {
        "real_driver_share": trips_sql.REAL_DRIVER_SHARE,
        "completed_trip_count": trips_sql.COMPLETED_TRIP_COUNT,
        "trips_per_driver": trips_sql.TRIPS_PER_DRIVER_BY_CITY,
        "cancellation_rate": trips_sql.CANCELLATION_RATE_TABLE,
    }.items():
        assert_same_rows(spark.table(name), sql(awkward_source, statement))


def test_geocode_backlog_shrinks_as_responses_arrive(spark, tmp_path):
    output = str(tmp_path / "out")
    now = datetime(2016, 1, 1)
    points = [
        (1, 0.0, 5.0, 1.0, now),
        (2, -0.0, 5.0, 1.0, now),
        (3, 7.0, 7.0, 1.0, now),
    ]
    source = append_input_rows(
        tmp_path, widget_points=points, geocode_responses=[(3, now, None)]
    )
    failed_row = (3, 7.0, 7.0, 1, 1.0, True)
    backlog = widgets.geocode_backlog(spark, source, output)
    assert_same_rows(backlog, [(1, 0.0, 5.0, 2, 2.0, False), failed_row])
    append_input_rows(tmp_path, geocode_responses=[(2, now, "[]")])
    assert_same_rows(widgets.geocode_backlog(spark, source, output), [failed_row])
