"""Test the live geocoding job against stub responses served from file URLs."""

import json
import time
from datetime import datetime

import pytest

from fleetlens.plans import widgets
from fleetlens.plans.widgets.live_geocoding import geocode_and_aggregate
from fleetlens.sources.geocoding_service import Geocoder
from fleetlens.sources.sinks import OutputFolder
from fleetlens.sources.tables import SCHEMAS
from tests.awkward import make_geocode_result
from tests.support import (
    append_input_rows,
    assert_same_rows,
    make_df,
    published,
    collect_rows,
)


def test_reports_failed_requests_and_retries_only_failures_on_rerun(spark, tmp_path):
    def stub_response(lat, body):
        (tmp_path / f"{lat:.7f}_9.0000000.json").write_text(json.dumps(body))

    stub_response(1, [make_geocode_result("Ohio")])
    stub_response(
        2,
        {
            "status": "OK",
            "results": [make_geocode_result("Utah"), make_geocode_result("Utah")],
        },
    )
    stub_response(3, {"status": "OVER_QUERY_LIMIT", "results": []})
    stub_response(4, {"status": "ZERO_RESULTS"})
    latitudes = [1.0, 1.0, 2.0, 3.0, 4.0, 5.0, None]
    points = [
        (n, lat, 9.0, 10.0, datetime(2016, 1, 1)) for n, lat in enumerate(latitudes)
    ]
    source = append_input_rows(tmp_path, widget_points=points)
    output = tmp_path / "out"

    def run_job():
        url = tmp_path.as_uri() + "/{lat}_{lng}.json"
        return widgets.live_reverse_geocoding(spark, source, str(output), url=url)

    assert_same_rows(run_job(), [("Ohio", 2, 20.0), ("Utah", 2, 20.0)])
    failures = published(output, "failed_calls")[["lat", "error"]]
    assert_same_rows(
        failures, [(3.0, "ServiceRefusal OVER_QUERY_LIMIT"), (5.0, "URLError")]
    )
    assert list(published(output, "rejected_points")["point_id"]) == [6]

    for lat in (1, 3, 4, 5):
        stub_response(lat, [make_geocode_result("Iowa")])
    assert_same_rows(
        run_job(), [("Ohio", 2, 20.0), ("Utah", 2, 20.0), ("Iowa", 2, 20.0)]
    )
    assert published(output, "failed_calls").empty


def test_committed_responses_are_reused_after_restart(spark, tmp_path):
    rows = [(n, float(n), 0.0, 1.0, datetime(2016, 1, 1)) for n in range(40)]
    points = make_df(spark, SCHEMAS["widget_points"], rows)
    output = OutputFolder(spark, str(tmp_path))
    ohio, utah = (json.dumps([make_geocode_result(name)]) for name in ("Ohio", "Utah"))

    def fail_after_first_commit(lat, lng):
        if list(tmp_path.glob("place_answers/*/_SUCCESS")):
            raise RuntimeError("stopped for the test")
        return ohio

    def run_job(request_fn):
        return geocode_and_aggregate(
            points, Geocoder(request_fn, 1000, 2), output, seconds_per_commit=0.02
        )

    with pytest.raises(Exception, match="stopped for the test"):
        run_job(fail_after_first_commit)
    totals = dict(
        collect_rows(run_job(lambda lat, lng: utah).select("state", "results"))
    )
    assert totals["Ohio"] + totals["Utah"] == 40


def test_requests_are_retried_and_rate_limited(spark):
    failed_once = set()

    def time_out_on_first_attempt(lat, lng):
        if lat not in failed_once:
            failed_once.add(lat)
            raise TimeoutError
        return str(time.monotonic())

    locations = make_df(
        spark, "lat double, lng double", [(float(n), 0.0) for n in range(4)]
    )
    responses = Geocoder(
        time_out_on_first_attempt, calls_per_second=20, callers=1, first_pause=0
    ).answer(locations)
    timestamps = [
        float(response) for (response,) in collect_rows(responses.select("response"))
    ]
    assert max(timestamps) - min(timestamps) >= 6 / 20 - 0.01
