"""Tests for the live feed, using fake fetchers instead of network calls."""

import gzip
import io
import json
from datetime import date
from pathlib import Path
from urllib import error, request

import pytest

from tests.awkward import response_body, api_record
from tests.support import assert_rows_equal
from yearbook.plans.extract import ExtractReport, extract, land, read_audit
from yearbook.sources.feed import HttpPages, LiveFeed

DAY = date(2025, 1, 8)


def page_record(indicator: str, page: int) -> dict:
    return api_record(indicator=indicator, year=str(2000 + page), extra=[page])


def scripted_feed(calls_dir: Path):
    """Return a fake fetcher: ``LONG`` has three pages, ``FLAKY`` fails once on page 2, ``DOWN`` never responds."""
    page_counts = {"LONG": 3, "FLAKY": 2}
    bodies = {
        (name, page): response_body([page_record(name, page)], pages, total=pages)
        for name, pages in page_counts.items()
        for page in range(1, pages + 1)
    }

    def fetch(indicator, page):
        counter_path = calls_dir / f"{indicator}-{page}"
        is_first_call = not counter_path.exists()
        with counter_path.open("a") as file:
            file.write("x")
        if (indicator, page) == ("FLAKY", 2) and is_first_call:
            return 503, "busy"
        return (
            (200, bodies[indicator, page]) if indicator in page_counts else (None, None)
        )

    calls_dir.mkdir()
    return fetch


def test_extract_retries_only_incomplete_indicators(lake, tmp_path):
    calls_dir = tmp_path / "calls"
    feed = LiveFeed(
        scripted_feed(calls_dir),
        ["LONG", "FLAKY", "DOWN"],
        lake.responses,
        connections=2,
    )

    assert extract(lake, feed, DAY) == ExtractReport([DAY], 3, 1, 5, 5)

    call_counts = {path.name: len(path.read_text()) for path in calls_dir.iterdir()}
    fetched_once = dict.fromkeys(["LONG-1", "LONG-2", "LONG-3"], 1)
    assert call_counts == {**fetched_once, "FLAKY-1": 2, "FLAKY-2": 2, "DOWN-1": 3}
    audit = read_audit(lake, DAY).select(
        "indicator_id", "attempts", "accepted_attempt", "status"
    )
    assert_rows_equal(
        audit,
        [("LONG", 1, 1, "ok"), ("FLAKY", 2, 2, "ok"), ("DOWN", 3, None, "failed")],
    )


def test_rerun_overwrites_raw_partition_and_preserves_unknown_fields(lake, tmp_path):
    feed = LiveFeed(
        scripted_feed(tmp_path / "calls"), ["LONG"], lake.responses, connections=2
    )
    for _ in range(2):
        extract(lake, feed, DAY)
        assert land(lake, DAY) == [DAY]

    assert read_audit(lake, DAY).first().accepted_attempt == 2
    files = Path(lake.raw.root.uri, "year=2025/month=01/day=08").glob("part-*")
    contents = (gzip.decompress(path.read_bytes()).decode() for path in files)
    landed = [
        json.loads(line) for text in contents for line in text.splitlines() if line
    ]
    expected = [page_record("LONG", page) for page in (1, 2, 3)]
    assert sorted(landed, key=lambda record: record["date"]) == expected


def test_land_rejects_missing_extract_and_invalid_date(lake):
    with pytest.raises(FileNotFoundError):
        land(lake, DAY)
    with pytest.raises(ValueError):
        land(lake, "2025-02-30")


def test_fetcher_requests_json_with_timeout(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        return FakeResponse(f"{url} {timeout}".encode())

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    url = "https://feed.example/v2/country/all/indicator/A%2FB?format=json&per_page=1000&page=3"
    assert HttpPages("https://feed.example/v2/")("A/B", 3) == (200, f"{url} 60")


@pytest.mark.parametrize(
    ("failure", "response"),
    [
        (
            error.HTTPError("", 429, "Too Many Requests", {}, None),
            (429, "Too Many Requests"),
        ),
        (TimeoutError(), (None, None)),
        (error.URLError("no route"), (None, None)),
    ],
)
def test_fetcher_returns_error_response_on_request_failure(
    monkeypatch, failure, response
):
    def failing_urlopen(url, timeout):
        raise failure

    monkeypatch.setattr(request, "urlopen", failing_urlopen)
    assert HttpPages("https://feed.example")("GDP", 1) == response
