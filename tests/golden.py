"""Golden test data: two synthetic snapshots and their hand-computed expected results."""

from datetime import date, datetime

from tests.awkward import raw_observation_row

DAY_1, DAY_2 = date(2024, 3, 1), date(2024, 3, 2)
TIME_1 = datetime(2024, 3, 1, 6)
TIME_2 = datetime(2024, 3, 2, 6)

DAY_1_ROWS = [
    raw_observation_row(DAY_1, "GDP", "AA", "Arland", "1989", "100"),
    raw_observation_row(DAY_1, "GDP", "AA", "Arland", "1990", "200"),
    raw_observation_row(DAY_1, "GDP", "BB", "Borvia", "1999", "50"),
    raw_observation_row(DAY_1, "GDP", "BB", "Borvia", "2000", None),
    raw_observation_row(DAY_1, "GDP", "CC", "Zedonia", "2009", "10"),
    raw_observation_row(DAY_1, "GDP", None, "Nowhere", "2010", "7"),
    raw_observation_row(DAY_1, "GDP", "DD", "Dunmar", "2019Q1", "30"),
    raw_observation_row(DAY_1, None, "EE", "Estmark", "2019", "5"),
]

# AA/1990 is revised down, BB/1999 becomes null, BB/2000 is populated, and CC is renamed.
DAY_2_ROWS = [
    raw_observation_row(DAY_2, "GDP", "AA", "Arland", "1989", "100"),
    raw_observation_row(DAY_2, "GDP", "AA", "Arland", "1990", "180"),
    raw_observation_row(DAY_2, "GDP", "BB", "Borvia", "1999", None),
    raw_observation_row(DAY_2, "GDP", "BB", "Borvia", "2000", "70"),
    raw_observation_row(DAY_2, "GDP", "CC", "Cedonia", "2009", "12"),
    raw_observation_row(DAY_2, "GDP", "FF", "Farrow", "2020", "0"),
    raw_observation_row(DAY_2, "GDP", "FF", "Farrow", "2031", "-4"),
]

EXPECTED_SUMMARY = [
    ("Arland", "AA", 145.0, 4),
    ("Borvia", "BB", 60.0, 2),
    ("Dunmar", "DD", 30.0, 1),
    ("Cedonia", "CC", 12.0, 1),
    ("Zedonia", "CC", 10.0, 1),
    ("Nowhere", None, 7.0, 1),
    ("Estmark", "EE", 5.0, 1),
    ("Farrow", "FF", -2.0, 2),
]

EXPECTED_FACTS = [
    ("AA", 1989, 100.0),
    ("AA", 1990, 200.0),
    ("BB", 1999, 50.0),
    ("BB", 2000, 70.0),
    ("CC", 2009, 12.0),
    ("FF", 2020, 0.0),
    ("FF", 2031, -4.0),
]

EXPECTED_COUNTRY_NAMES = {
    "AA": "Arland",
    "BB": "Borvia",
    "CC": "Zedonia",
    "DD": "Dunmar",
    "EE": "Estmark",
    "FF": "Farrow",
}

EXPECTED_DIM_TIME = [
    (1989, 1989, 1980, "Pre-1990"),
    (1990, 1990, 1990, "1990s"),
    (1999, 1999, 1990, "1990s"),
    (2000, 2000, 2000, "2000s"),
    (2009, 2009, 2000, "2000s"),
    (2010, 2010, 2010, "2010s"),
    (2019, 2019, 2010, "2010s"),
    (2020, 2020, 2020, "2020s"),
    (2031, 2031, 2030, "2020s"),
]
