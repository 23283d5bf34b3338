"""Tests for service requests and polling. The service is faked, so no network is used."""

import io
import json
import sys
import threading
import time
import urllib.error
import urllib.parse
import urllib.request
import urllib.response
from datetime import datetime, timedelta

import pytest
from pyspark import cloudpickle

from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    NOW,
    SECOND,
    TICK,
    description,
    feature,
    make_df,
    poll,
    records,
    make_response,
    values,
)
from windvane.functions.clock import timestamp_lit
from windvane.loading.incremental import load_stations
from windvane.operators.worklist import build_single_request
from windvane.plans.drills.faults import ManualClock, UnreliableFeed
from windvane.schemas import RESPONSES_SCHEMA, TIMESTAMP_COL
from windvane.sources.http import HttpTransport, open_url
from windvane.sources.landing import LandingFolder
from windvane.sources.runs import RunFolder
from windvane.sources.service import RecordedTransport, Service
from windvane.sources.store import Store
from windvane.sources.tables import DatePartitionedTable
from windvane.streaming.polling import Poller

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def echoing_opener(request, timeout):
    """Echo the request details, or raise a 404 for ID "missing" and a timeout for ID "slow"."""
    url = request.full_url
    if "/missing" in url:
        raise urllib.error.HTTPError(
            url, 404, "Not Found", {}, io.BytesIO(b"no such station")
        )
    if "/slow" in url:
        raise TimeoutError("timed out")
    echo = {"url": url, "agent": request.get_header("User-agent"), "timeout": timeout}
    body = json.dumps(echo | {"answered_at": time.time_ns()})
    return urllib.response.addinfourl(io.BytesIO(body.encode()), {}, url, 200)


def test_requests_are_sent_once_as_configured_and_failures_are_recorded_as_rows(
    spark, tmp_path
):
    transport = HttpTransport(
        "https://service.example/", connections=2, opener=echoing_opener
    )
    service = Service(transport, user_agent="tester")
    run = RunFolder(spark, tmp_path)
    windows_df = spark.createDataFrame(
        [("Ø 1?",), ("missing",), ("slow",)], "requested_id string"
    )
    windows_df = windows_df.withColumns(
        {"window_start": timestamp_lit(NOW - TICK), "window_end": timestamp_lit(NOW)}
    )

    responses_df = service.observations(windows_df, run)
    not_found, timed_out, successful = records(responses_df.orderBy("requested_id"))
    assert (not_found["http_status"], not_found["body"]) == (404, "no such station")
    assert (timed_out["http_status"], timed_out["fetch_error"]) == (
        None,
        "TimeoutError: timed out",
    )
    echo = json.loads(successful["body"])
    assert (echo["agent"], echo["timeout"]) == ("tester", 30)
    assert echo["url"] == (
        "https://service.example/stations/%C3%98%201%3F/observations"
        "?start=2024-03-12T23%3A59%3A59.999999%2B00%3A00&end=2024-03-13T00%3A00%3A00%2B00%3A00"
    )
    assert values(service.observations(windows_df, run)) == values(responses_df)

    echo = json.loads(
        records(service.stations(windows_df, run).filter("http_status = 200"))[0][
            "body"
        ]
    )
    assert (echo["url"], echo["timeout"]) == (
        "https://service.example/stations/%C3%98%201%3F",
        10,
    )


def test_station_ids_are_url_encoded_and_response_id_order_ignores_partitioning(
    spark, tmp_path
):
    ids_df = spark.createDataFrame(
        [("..",), ("../alerts",), ("A",)], "requested_id string"
    )

    def fetch_stations(connections: int) -> list[dict]:
        service = Service(
            HttpTransport("https://service.example", connections, echoing_opener)
        )
        responses_df = service.stations(
            ids_df, RunFolder(spark, tmp_path / str(connections))
        )
        return records(responses_df.orderBy("response_id"))

    first = fetch_stations(1)
    time.sleep(1)
    second = fetch_stations(3)
    assert [row["requested_id"] for row in first] == [
        row["requested_id"] for row in second
    ]
    assert first[-1]["response_id"] < second[0]["response_id"]
    paths = {
        urllib.parse.urlsplit(json.loads(row["body"])["url"]).path for row in first
    }
    assert paths == {"/stations/%2E%2E", "/stations/..%2Falerts", "/stations/A"}


def test_redirects_are_not_followed(monkeypatch):
    def redirect(handler, request):
        headers = {"location": "/other"}
        response = urllib.response.addinfourl(
            io.BytesIO(), headers, request.full_url, 301
        )
        response.msg = "Moved"
        return response

    monkeypatch.setattr(urllib.request.HTTPHandler, "http_open", redirect)
    with pytest.raises(urllib.error.HTTPError, match="^HTTP Error 301: Moved$"):
        open_url(urllib.request.Request("http://service.example/stations/A"), timeout=1)


def test_landing_folder_json_round_trip_is_lossless(spark, tmp_path):
    rows = [
        make_response(1, " Ø\n", '{"a":\r\n"\\u00d8\u2028', fetched_at=NOW - TICK),
        make_response(2, "007", "", status=204),
        make_response(3, "", None, status=None),
    ]
    landing = LandingFolder(spark, str(tmp_path), RESPONSES_SCHEMA)
    landing.land(make_df(spark, RESPONSES_SCHEMA, rows))
    assert values(landing.read()) == values(make_df(spark, RESPONSES_SCHEMA, rows))


@pytest.fixture
def poller(spark, tmp_path) -> Poller:
    polls = [poll(1, "A", feature("A", NOW - 2 * DAY), feature("A", NOW - HOUR))]
    lookups = [description(1, "A")]
    transport = RecordedTransport(
        make_df(spark, RESPONSES_SCHEMA, polls),
        make_df(spark, RESPONSES_SCHEMA, lookups),
    )
    store = Store(spark, tmp_path)
    request = build_single_request(spark, NOW, default_selector="A")
    return Poller(
        store, Service(transport), request, retry_delay=timedelta(), now=lambda: NOW
    )


def fail_writes(num_failures: int, monkeypatch) -> None:
    """Make the next `num_failures` upserts write only the latest reading and then fail."""
    original_upsert = DatePartitionedTable.upsert
    failures = iter(range(num_failures))

    def flaky_upsert(table, readings):
        if next(failures, None) is None:
            return original_upsert(table, readings)
        original_upsert(table, readings.filter(readings[TIMESTAMP_COL] == NOW - HOUR))
        raise OSError("made-up outage")

    monkeypatch.setattr(DatePartitionedTable, "upsert", flaky_upsert)


def test_failed_poll_is_retried_once_and_restart_resumes_incrementally(
    poller, monkeypatch
):
    fail_writes(1, monkeypatch)
    poller.poll(every=None).awaitTermination()
    assert values(poller.result(), "load_mode", "message") == [
        ("first", "2 rows upserted")
    ]
    assert poller.store.readings().count() == 2

    poller.poll(every=None).awaitTermination()
    assert values(poller.result(), "load_mode", "outcome") == [
        ("first", "loaded"),
        ("incremental", "empty"),
    ]
    assert values(poller.attempts(), "run_id", "error") == [
        ("poll-0", None),
        ("poll-0", "OSError: made-up outage"),
        ("poll-1", None),
    ]


def test_next_poll_loads_rows_missed_by_failed_poll(poller, monkeypatch):
    fail_writes(2, monkeypatch)
    query = poller.poll(every="1 second")
    deadline = time.monotonic() + 600
    while not poller.store.run("poll-1").has("report") and time.monotonic() < deadline:
        query.awaitTermination(1)
    poller.stop()
    assert values(poller.store.readings(), TIMESTAMP_COL) == [
        (NOW - 2 * DAY,),
        (NOW - HOUR,),
    ]
    assert not poller.store.run("poll-0").has("report")


def test_stop_does_not_wait_for_retry(poller, monkeypatch):
    failed = threading.Event()

    def fail(*_args):
        failed.set()
        raise OSError("made-up outage")

    monkeypatch.setattr("windvane.streaming.polling.load_requests", fail)
    poller.retry_delay = timedelta(minutes=2)
    query = poller.poll(every="1 second")
    assert failed.wait(120)
    failed.clear()
    poller.stop()
    assert not query.isActive and not failed.is_set()


def hourly_opener(request, timeout):
    """Serve station A with hourly readings from NOW - 19h to NOW + 1h; other IDs raise URLError."""
    url = urllib.parse.urlsplit(request.full_url)
    if url.path == "/stations/A":
        body = {"properties": {"name": "Hill"}}
    elif url.path == "/stations/A/observations":
        start, end = (
            datetime.fromisoformat(text)
            for _, text in urllib.parse.parse_qsl(url.query)
        )
        timestamps = (NOW + hour * HOUR for hour in range(1, -20, -1))
        observations = (
            {"station": "A", "timestamp": ts.isoformat()}
            for ts in timestamps
            if start <= ts <= end
        )
        body = {
            "features": [{"properties": observation} for observation in observations]
        }
    else:
        raise urllib.error.URLError("made-up outage")
    return urllib.response.addinfourl(
        io.BytesIO(json.dumps(body).encode()), {}, url.path, 200
    )


def test_http_poll_window_starts_one_second_after_watermark_and_retry_uses_current_time(
    spark, tmp_path
):
    clock = ManualClock(NOW)
    request = build_single_request(spark, NOW, ["A", "B"])
    service = Service(HttpTransport("https://service.example", 2, hourly_opener))
    feed = UnreliableFeed(service, lambda: clock.time == NOW)
    poller = Poller(
        Store(spark, tmp_path), feed, request, now=clock.now, wait=clock.wait
    )
    for clock.time in (NOW, NOW + HOUR):
        poller.poll(every=None).awaitTermination()

    retry_at = NOW + 5 * MINUTE
    columns = ["run_at", "requested_id", "window_start", "message"]
    assert values(poller.result(), *columns, "station_name") == [
        (retry_at, "A", retry_at - 7 * DAY, "20 rows upserted", "Hill"),
        (retry_at, "B", retry_at - 7 * DAY, "observations: unreachable", None),
        (NOW + HOUR, "A", NOW + SECOND, "1 rows upserted", "Hill"),
        (NOW + HOUR, "B", NOW + HOUR - 7 * DAY, "observations: unreachable", None),
    ]
    assert values(poller.attempts().filter("error IS NOT NULL"), "run_at") == [(NOW,)]


def test_oversized_window_is_fetched_in_chunks(spark, tmp_path):
    store = Store(spark, tmp_path)

    def run_load(max_body_bytes: int) -> list[tuple]:
        transport = HttpTransport(
            "https://service.example", 1, hourly_opener, max_body_bytes
        )
        run_id = f"up-to-{max_body_bytes}"
        load_stations(store, run_id, Service(transport), "A", as_of=NOW)
        return values(store.run(run_id).read("report"), "rows_upserted", "message")

    assert (0, "observations: too_large") in run_load(50) and store.readings().isEmpty()
    chunk_sizes = [row_count for row_count, _ in run_load(400)]
    assert max(chunk_sizes) <= 5 and sum(chunk_sizes) == store.readings().count() == 20
