"""Small edge-case tables for tests. All rows are synthetic, including the malformed JSON."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta

from yearbook import schemas

NAN, INF = math.nan, math.inf

DAYS = [date(2024, 12, 29), date(2024, 12, 31), date(2025, 1, 2), date(2025, 1, 7)]
CODES = ["AA", "aa", "", "010", "1E1", "😀é", "￮", "BB", "CC", "DD", "EE", "FF"]
NAMES = ["Arland", "arland", "Zedonia ", "", "Île 😀", "Île ￮", 'Quote "Q"\nLand', None]
DATES = [
    "2019",
    "2020",
    " 2020 ",
    "2020.5",
    ".5",
    "-15",
    "1995",
    "2031",
    "2e3",
    "9" * 11,
    None,
]
VALUES = [
    "1",
    "1.0",
    "2",
    "0",
    "-0.0",
    "-7",
    " 2.5e3\t",
    "5d",
    "0x1p3",
    "..",
    "",
    "1,204.5",
    None,
]
NON_FINITE = ["NaN", "Infinity", "-Infinity"]
YEARS = [year for year in range(1985, 2024) if year != 2000] + [2_000_000_000]


def raw_observation_row(day, indicator, code, name, year, value, status=""):
    """Build a ``raw_observations`` row."""
    country = {"id": code, "value": name}
    return (
        day,
        {"id": indicator, "value": "title"},
        country,
        "",
        year,
        value,
        "",
        status,
        None,
    )


def api_record(
    code="AA", name="Arland", indicator="GDP", year="2020", value=1.5, **extra_fields
) -> dict:
    """Build a record in the API response format."""
    keys = {
        "country": {"id": code, "value": name},
        "indicator": {"id": indicator},
        "date": year,
    }
    return {**keys, "value": value, **extra_fields}


def response_body(records, pages=1, total=None) -> str:
    total = len(records or []) if total is None else total
    return json.dumps([{"pages": pages, "total": total}, records], indent=1)


def build_edge_case_tables() -> dict[schemas.Table, list[tuple]]:
    rng = random.Random(7)
    return {
        schemas.RAW_OBSERVATIONS: _raw_observation_rows(rng),
        schemas.API_PAGES: _api_page_rows(),
        schemas.SNAPSHOT_FILES: _snapshot_file_rows(),
        schemas.OVERLAP_FILES: _overlap_file_rows(),
        schemas.STAGING: _staging_rows(rng),
        schemas.FACT: _fact_rows(rng),
        schemas.DIM_COUNTRY: [
            (
                code,
                f"Old {code}",
                [None, "North", "South"][i % 3],
                [None, "Low", "High", ""][i % 4],
            )
            for i, code in enumerate([*CODES, "ZZ"])
        ],
        schemas.DIM_TIME: [
            (
                year,
                year,
                year // 10 * 10,
                {1987: None, 2012: "Census"}.get(year, _era(year)),
            )
            for year in YEARS
        ],
        schemas.DIM_INDICATOR: [
            ("GDP", "Output"),
            ("gdp", None),
            ("", ""),
            ("COPY", "COPY"),
        ],
        schemas.COUNTRY_PROFILES: [
            (
                rng.choice([*CODES[:8], "??", None]),
                rng.choice(
                    [date(1990, 1, 1), date(2005, 1, 1), date(2005, 12, 31), None]
                ),
                rng.choice([" East ", "West", "\tWest", " ", "x" * 101, None]),
                rng.choice(["Low ", "High", "", "y" * 50 + " ", "z" * 51, None]),
            )
            for _ in range(60)
        ],
        schemas.RETIRED_KEYS: [
            *[("country", "aa")] * 2,
            *[
                ("country", "10"),
                ("country", "BB "),
                ("Country", "CC"),
                ("country", None),
            ],
            *[("time", "1995"), ("time", "01996"), ("time", "1997.0"), (None, "1998")],
            *[("indicator", ""), ("indicator", "AA")],
        ],
    }


def _era(year: int) -> str:
    return "Pre-1990" if year < 1990 else f"{min(year // 10 * 10, 2020)}s"


def _raw_observation_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(900):
        code = rng.choice([*CODES[:6], "BB     ", None])
        values = VALUES + NON_FINITE if code == "aa" else VALUES
        indicator = rng.choice(["GDP", "GDP", "gdp", "NEW" + " " * 20, None])
        fields = rng.choice(NAMES), rng.choice(DATES), rng.choice(values)
        status = rng.choice(["", "E", None])
        rows.append(
            raw_observation_row(rng.choice(DAYS), indicator, code, *fields, status)
        )
    return [
        *rows,
        *rows[:40],
        (DAYS[0], *[None] * 8),
        (date(2025, 1, 9), *[None] * 7, 'a "footnote"\non two lines'),
        raw_observation_row(DAYS[0], "GONE", "CC", "Cedonia", "2019", "4"),
        raw_observation_row(date(2024, 12, 30), "GONE", None, None, None, None),
    ]


def _staging_rows(rng: random.Random) -> list[tuple]:
    return [
        (
            rng.choice(NAMES),
            rng.choice([*CODES[:6], "NEW", "AA ", None]),
            rng.choice(["GDP", "", "NEW", None]),
            rng.choice([1995, 2019, 2031, -15, 0, None]),
            rng.choice([1.0, 2.0, 0.0, -0.0, -3.0, NAN, INF, None, None]),
        )
        for _ in range(400)
    ]


def _fact_rows(rng: random.Random) -> list[tuple]:
    growth_series = [[rng.gauss(0.02, 0.05) for _ in YEARS] for _ in range(2)]
    facts = {}
    for indicator in ("GDP", "gdp", ""):
        for country_idx, code in enumerate(CODES):
            log_value = rng.uniform(3, 20)
            for year, growth in list(
                zip(YEARS, growth_series[country_idx % 2], strict=True)
            )[country_idx:-1]:
                log_value += growth + rng.gauss(0, 0.02)
                anomaly = rng.choice(
                    [None, NAN, INF, -INF, 0.0, -5.0, math.exp(log_value) * 1000]
                )
                if rng.random() > 0.05:
                    is_anomaly = rng.random() < 0.05
                    facts[code, year, indicator] = (
                        anomaly if is_anomaly else math.exp(log_value)
                    )
    for year in YEARS[:-1]:
        facts["EE", year, "gdp"] = 7.0
        facts["FF", year, "gdp"] = 2.0 ** (year - 1985)
    facts["AA", YEARS[-1], ""] = -1.0
    facts["BB", 2010, "COPY"] = 3.0
    facts |= {
        ("CC", k[1], "COPY"): value
        for k, value in facts.items()
        if k[::2] == ("AA", "GDP")
    }
    timestamps = [
        datetime(2024, 11, 1),
        datetime(2025, 1, 8, 6),
        datetime(2030, 1, 1),
        None,
    ]
    return [
        (2**33 + 3 * i, *key, value, rng.choice(timestamps))
        for i, (key, value) in enumerate(facts.items())
    ]


def _api_page_rows() -> list[tuple]:
    edge_case_records = [
        api_record(
            value=" 12.5 ",
            footnote='said "no"\nthen',
            origin={"deep": [1, {"x": None}]},
        ),
        api_record("😀é", "Île 😀", value=100.0, year=2021),
        api_record(value=1e22, indicator=None),
        {"country": "AA", "indicator": [], "date": "2018", "value": 3, "footnote": 5},
        {"country": None, "value": True},
        {},
    ]
    single_page = response_body([api_record()])
    multi_page = response_body([api_record(), api_record()], pages=2, total=3)
    scenarios = {
        "plain": [[(200, response_body(edge_case_records))]],
        "retried": [
            [(200, multi_page), (500, single_page)],
            [(200, multi_page), (200, single_page)],
        ],
        "last try fails": [[(200, single_page)], [(200, multi_page)]],
        "twice": [
            [(200, single_page)],
            [(304, response_body([api_record(value=9)], total=0))],
        ],
        "never mixed": [
            [(200, multi_page), (None, None)],
            [(200, "<html>"), (200, single_page)],
        ],
        "surplus": [
            [
                (200, response_body([api_record()], total=5)),
                (404, "gone"),
                (200, single_page),
            ]
        ],
        "no pages": [[(200, response_body(None, pages=0))]],
        "endless": [[(200, response_body([api_record()], pages=10**12))]],
        "quoted count": [[(200, response_body([api_record()], pages="1"))]],
        "fractional total": [[(200, response_body([api_record()], total=1.5))]],
        "timed out": [[(None, single_page)]],
    }
    malformed_bodies = [single_page[:-3], single_page + "]", single_page + single_page]
    malformed_bodies += ['[{"pages": 1, "total": 0}]', "[[], []]", "{}", ""]
    malformed_bodies += [
        response_body(records)
        for records in ([api_record(), None], ["{}"], [[api_record()]], {}, "[]")
    ]
    scenarios |= {
        f"bad {i}": [[(200, body)]] for i, body in enumerate(malformed_bodies)
    }
    start = datetime(2025, 1, 8, 23, 30)
    rows = [
        (
            name,
            date(2025, 1, 8),
            attempt,
            page,
            start + timedelta(minutes=5 * (i + page)),
            *response,
        )
        for i, (name, attempts) in enumerate(scenarios.items())
        for attempt, responses in enumerate(attempts, 1)
        for page, response in enumerate(responses, 1)
    ]
    empty_response_row = (
        "plain",
        date(2025, 1, 7),
        2,
        1,
        start,
        200,
        response_body([]),
    )
    failed_response_row = ("plain", date(2025, 1, 2), 2, 1, start, 503, single_page)
    return [*rows, *rows[:4], empty_response_row, failed_response_row]


def _snapshot_file_rows() -> list[tuple]:
    def to_json(*records) -> str:
        return json.dumps(records, indent=2)

    def build_path(feed: str, day: str, name: str = "data.json") -> str:
        return f"raw/{feed}/year=2024/month=11/day={day}/{name}"

    valid_json = to_json(
        api_record(), api_record(value="9"), api_record("NEW     ", "Newland", value=-2)
    )
    schema_drift_record = {"country": "AA", "Value": 1, "a b": {"c": {"d": 1}, "": 1.5}}
    files = {
        build_path("a", "01"): valid_json,
        build_path("a", "02"): to_json(
            api_record(name="Aaland", value=1), api_record(None, None, tags=["x"])
        ),
        build_path("a", "03"): to_json(
            api_record(value=77), *[api_record("ABCD")] * 2, api_record("AAA\t")
        ),
        build_path("a", "04"): to_json(api_record(value=88), api_record("NIL", None)),
        build_path("a", "05"): to_json(
            api_record("😀😀😀", "é" * 100, year=2021), api_record("LONG", value=None)
        ),
        build_path("b", "03"): to_json(
            api_record(name="n" * 101 + " ", indicator="i" * 21)
        ),
        build_path("b", "05"): to_json(schema_drift_record, {}),
        build_path("b", "06"): to_json(
            api_record("NAN", value=NAN), api_record("INF", value=-INF)
        ),
        build_path("c", "31"): valid_json,
        build_path("c", "7"): valid_json,
        build_path("_hidden/../../sp ace+%20{x}:é/", "01"): valid_json,
        build_path("d", "01", "Data.json"): valid_json,
        build_path("d", "01", "data.json.tmp"): valid_json,
        build_path("d", "01", "extra/data.json"): valid_json,
        build_path("e", "01"): " [ ]\n",
    }
    malformed_contents = [
        valid_json[:-20],
        valid_json + valid_json,
        valid_json + "\n  }\n]",
        "",
        " \n",
    ]
    malformed_contents += ["{}", "null", "[1]", "[{}, null]"]
    files |= {
        build_path(f"damaged{i}", "02"): text
        for i, text in enumerate(malformed_contents)
    }
    return [(path, datetime(2024, 12, 1), text) for path, text in files.items()]


def _overlap_file_rows() -> list[tuple]:
    payload = json.dumps(
        [api_record(indicator=name) for name in ("GDP", "POP", "POP", "GONE", None)]
    )
    contents_by_day = {
        29: payload,
        30: payload,
        28: payload,
        32: payload,
        31: payload[:-9],
        27: "[]",
    }
    return [
        (f"raw/a/year=2024/month=12/day={day}/data.json", datetime(2025, 1, 3), text)
        for day, text in contents_by_day.items()
    ]
