"""Tests for strict, lossless JSON ingestion. All documents, valid or malformed, are synthetic."""

import gzip
import json
import math
from datetime import date
from decimal import Decimal
from pathlib import Path

from tests.golden import DAY_1, TIME_1
from tests.support import assert_rows_equal, create_df
from yearbook.functions import documents
from yearbook.operators import cleaning, pages, snapshots
from yearbook.plans.extract import extract, land, land_archive
from yearbook.schemas import API_PAGES
from yearbook.sources.archive import Archive
from yearbook.sources.feed import ReplayFeed
from yearbook.sources.mirror import RawMirror

HIGH_PRECISION_JSON = """{
  "country": {"id": "XX"}, "country": {"id": "AA", "value": "Île \\n  😀"},
  "value": 21433226000000.123456, "x": 1, "x": 0.12345678901234567890123, "huge": 1e400
}"""


def write_snapshot(folder, day: str, content: str) -> None:
    path = Path(folder.uri, f"GDP/year=2024/month=03/day={day}/data.json")
    path.parent.mkdir(parents=True)
    path.write_text(content)


def read_landed_records(lake) -> list[dict]:
    files = Path(lake.raw.root.uri).rglob("part-*")
    lines_per_file = (
        gzip.decompress(path.read_bytes()).decode().split("\n") for path in files
    )
    return [
        json.loads(line, parse_float=Decimal)
        for lines in lines_per_file
        for line in lines
        if line
    ]


def test_parser_accepts_only_single_complete_array_of_objects(spark):
    malformed = [
        "[{}] x",
        "[{}][{}]",
        "[{}],[{}]",
        "[{}]]",
        "[{}",
        "[{},]",
        "[,{}]",
        "[{} {}]",
        "{}",
    ]
    malformed += [
        "[{'a': 1}]",
        "[{}, null]",
        "[[{}]]",
        '["{}"]',
        '[{"a": "\n"}]',
        "[]]",
        "",
        None,
    ]
    malformed.append('[{}],"end of document"] junk')
    valid_cases = {
        " [ ]\n": [],
        '[{"a": "],"}\r\n,{\n  "b": NaN}]': ['{"a": "],"}', '{"b": NaN}'],
    }
    texts_df = create_df(
        spark,
        "text string, copy string",
        [(text, text) for text in [*valid_cases, *malformed]],
    )
    expected = [
        (text, len(valid_cases[text]), item)
        for text in valid_cases
        for item in [None, *valid_cases[text]]
    ]
    expected += [(text, None, None) for text in malformed]
    assert_rows_equal(documents.explode_json_arrays(texts_df, "copy"), expected)


def test_duplicate_key_uses_last_value_and_unquoted_nan_is_numeric(spark):
    content = f'[{HIGH_PRECISION_JSON}, {{"value": 1, "value": NaN, "date": 2020}}, {{"value": -Infinity}}]'
    path = "raw/year=2024/month=03/day=01/data.json"
    files_df = create_df(spark, "path string, content string", [(path, content)])
    records_df = cleaning.flatten(
        snapshots.extract_records(snapshots.parse_files(files_df))
    )
    expected = [
        ("AA", None, 21433226000000.125),
        (None, "2020", math.nan),
        (None, None, -math.inf),
    ]
    assert_rows_equal(records_df.select("country_iso3", "date", "value"), expected)
    usage_df = snapshots.profile_field_usage(files_df).filter(
        "field_path IN ('x', 'value')"
    )
    assert_rows_equal(
        usage_df.select(usage_df.columns[:3]),
        [("x", "number", 1), ("value", "number", 3)],
    )


def test_raw_layer_preserves_numeric_precision_of_extracted_records(spark, lake):
    body = f'[{{"pages": 9, "pages": 1, "total": 1}}, [{HIGH_PRECISION_JSON}]]'
    feed = ReplayFeed(
        create_df(spark, API_PAGES, [("GDP", DAY_1, 1, 1, TIME_1, 200, body)])
    )
    assert extract(lake, feed, DAY_1).fetched_records == 1
    land(lake, DAY_1)
    assert read_landed_records(lake) == [
        json.loads(HIGH_PRECISION_JSON, parse_float=Decimal)
    ]
    assert (
        pages.with_record_fields(lake.extracts.read([DAY_1])).first().country_iso3
        == "AA"
    )


def test_import_preserves_numeric_precision_and_reports_all_skipped_files(lake, folder):
    for day, content in {
        "01": f"[{HIGH_PRECISION_JSON}]",
        "02": "",
        "32": "[{}]",
    }.items():
        write_snapshot(folder / "an archive", day, content)
    for day in range(3, 30):
        write_snapshot(folder / "an archive", f"{day:02}", "[{")
    land_archive(lake, Archive(folder / "an archive"))

    assert read_landed_records(lake) == [
        json.loads(HIGH_PRECISION_JSON, parse_float=Decimal)
    ]
    format_path = f"file:{folder.uri}/an%20archive/GDP/year=2024/month=03/day={{:02}}/data.json".format
    expected = [
        (format_path(32), "undated"),
        *((format_path(day), "unreadable") for day in range(2, 30)),
    ]
    assert_rows_equal(
        lake.archive_problems.read_parquet("path string, problem string"), expected
    )


def test_import_backfills_partially_landed_date_without_duplicates(spark, lake, folder):
    def make_record(indicator: str | None, value: int) -> dict:
        return {"indicator": {"id": indicator}, "value": value}

    first_day = date(2024, 3, 1)
    second_day = date(2024, 3, 2)
    rows = [
        (first_day, json.dumps(make_record(name, 1))) for name in ("GDP", "OWN", None)
    ]
    lake.raw.land(create_df(spark, "ingest_date date, record string", rows))
    mirror = RawMirror(folder / "mirror", lake.raw)
    assert mirror.read().count() == 3
    archive_json = json.dumps([make_record(name, 2) for name in ("GDP", "POP", None)])
    for day in ("01", "02"):
        write_snapshot(folder / "archive", day, archive_json)

    expected = [
        (first_day, "GDP", "1"),
        (first_day, "OWN", "1"),
        (first_day, None, "1"),
        (first_day, "POP", "2"),
    ]
    expected += [
        (second_day, "GDP", "2"),
        (second_day, "POP", "2"),
        (second_day, None, "2"),
    ]
    for reported_days in ([first_day], [first_day, first_day, second_day]):
        land_archive(lake, Archive(folder / "archive"))
        for layer in (lake.raw, mirror):
            assert_rows_equal(
                layer.read().select("ingest_date", "indicator.id", "value"), expected
            )
        problems_df = lake.archive_problems.read_parquet(
            "ingest_date date, problem string"
        )
        assert_rows_equal(
            problems_df, [(day, "already_landed") for day in reported_days]
        )


def test_reads_all_records_from_file_over_128_mib(folder):
    record = json.dumps({"value": 2, "footnote": "x" * 10_000})
    content = f"[{','.join([record] * 13_500)}]"
    assert len(content) > 128 * 1024**2
    write_snapshot(folder, "01", content)
    assert_rows_equal(
        Archive(folder).scan().records.groupBy("value").count(), [("2", 13_500)]
    )


def test_record_with_type_mismatch_and_duplicate_key_is_not_corrupt(spark, lake):
    line = '{"country": "AA", "x": 1, "x": NaN, "date": "2020"}'
    lake.raw.land(create_df(spark, "ingest_date date, record string", [(DAY_1, line)]))
    assert_rows_equal(lake.raw.read().select("country", "date"), [(None, "2020")])


def test_reads_undeclared_fields_at_any_nesting_depth(spark, lake):
    lines = [
        '{"country": {"id": "AA", "value": "A"}, "footnote": "\\"x\\": 1", "unit": {"known": 1}}',
        '{"indicator": {"id": "GDP", "date": " d "}, "id": 1, "id": "7", "date": "2020"}',
        '{"country": {"id": "AA"}, "Value": [true, null, [], {}, {"a.b": [-1e400]}]}',
        '{"\\u0075nit": "declared", "country": ["declared"]}',
    ]
    rows = [(DAY_1, line) for line in [*lines, lines[2]]]
    lake.raw.land(create_df(spark, "ingest_date date, record string", rows), [DAY_1])
    nested_fields = [
        ("Value[0]", None, None, True),
        ("Value[4].a.b[0]", None, -math.inf, None),
    ]
    expected = [
        (DAY_1, "GDP", None, "2020", "indicator.date", " d ", None, None),
        (DAY_1, "GDP", None, "2020", "id", "7", None, None),
        *((DAY_1, None, "AA", None, *field) for field in 2 * nested_fields),
    ]
    assert_rows_equal(lake.raw.read_undeclared(), expected)
