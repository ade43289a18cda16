"""Small input tables covering edge cases. All names, values and malformed response bodies are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from macropanel.config import MEASURES
from macropanel.sources.tables import SCHEMAS
from tests.helpers import make_arrow_table, write_input_file

EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, event_type string, value double"
START_TIME = datetime(2024, 9, 1, 23, 30, tzinfo=UTC)

INDICATOR_CATALOG = list(
    zip(("GDP", "WEALTH", "PRICES", "JOBLESS", "PEOPLE"), MEASURES)
)
LIMITS = [
    ("gdp_per_capita_usd", 1000.0, 15000.0, 80000.0),
    ("inflation_annual_pct", -2.0, 3.0, 10.0),
    ("unemployment_pct", 0.0, 5.0, 15.0),
]
COUNTRIES = [
    ("CO", "COX", "Coralia", "LATAM"),
    ("NA", "NAX", 'North "Aria", the\nIsles\\', "LATAM"),
    ("FL", "FLX", "Flatland", "North"),
    ("GA", "GAX", "gappy LAND", "LATAM"),
    ("TW", "TWX", "Twin", None),
    ("TX", "TXX", "Twin", "North"),
    ("ON", "ONX", "Одинокия", "LATAM"),
    ("ZE", "ZEX", "Zéro", "North"),
]


def panel() -> list[tuple]:
    rng = random.Random(7)

    def make_row(code: str | None, name: str | None, year: int | None) -> tuple:
        value_ranges = ((1e9, 2e13), (500, 90000), (-3, 14), (1, 20), (1e5, 3e8))
        values = [
            None if rng.random() < 0.06 else round(rng.uniform(*bounds), 2)
            for bounds in value_ranges
        ]
        return (code, name, year, *values)

    names = {code: name for code, _, name, _ in COUNTRIES}
    rows = [
        make_row(code, names[code], year)
        for code in ("CO", "NA", "TW", "TX")
        for year in range(1999, 2024)
    ]
    rows += [
        ("FL", "Flatland", year, 1e9 + 0.1, 20000.1, 0.1, 7.7, 5e6)
        for year in range(2000, 2024)
    ]
    rows += [
        make_row("GA", name, year)
        for name, year in (("gappy LAND", 2001), ("Gappy Land", 2004), (" Gappy", 2020))
    ]
    rows += [
        ("ON", "Одинокия", 2023, 5e9, 1150.0, 950.25, -99.0, 10.5),
        ("ZE", "Zéro", 2019, 200.0, 80.0, 1.0, 5.0, 1.0),
        ("ZE", "Zéro", 2020, 200.01, 0.0, -1.0, 5.0, 2.0),
        ("ZE", "Zéro", 2021, 0.0, -1200.5, 0.0, 5.0, 3.0),
        ("ZE", "Zéro", 2023, -5.0, -1200.5, None, 5.0, 4.0),
        (None, None, None, None, None, None, None, None),
        make_row("XX", "Unlisted", 2023),
        make_row("co", "Coralia", 2022),
        make_row("CO", "Renamed Coralia", 2023),
        make_row("TW", "Twin", None),
    ]
    # Add skew: one country code, the null name and one duplicated row each make up a large share of the table.
    rows += [make_row("CO", "Coralia", rng.randint(2000, 2023)) for _ in range(110)]
    rows += [
        make_row(rng.choice(["TW", None]), None, rng.randint(2000, 2023))
        for _ in range(70)
    ]
    rows += [("CO", "Coralia", 2023, 3e11, 6500.5, 4.25, 9.5, 5e7)] * 160
    rng.shuffle(rows)
    return rows


def record(code: str | None, name: str | None, date: str | None, value: object) -> dict:
    return {"country": {"id": code, "value": name}, "date": date, "value": value}


def body(*records: object) -> str:
    return json.dumps([{"page": 1}, list(records)])


def _generate_observations(count: int) -> list[tuple]:
    rng = random.Random(11)
    countries = [(code, name) for code, _, name, _ in COUNTRIES[:3]] + [
        ("CO", None),
        ("co", "Coralia"),
        (None, "Twin"),
    ]
    dates = ["2021", "2022", "2023"] * 4 + [
        "1999",
        "2021Q3",
        "FY2019",
        "",
        None,
        "2020\n",
        "٢٠٢٠",
    ]
    edge_cases = [
        None,
        "",
        "..",
        "NaN",
        "Infinity",
        "1,234.5",
        "1e999",
        "0x10",
        "4d",
        " 7.5 ",
        "+.5",
        "1E+01",
        "2.675",
        "-2",
    ]
    indicators = [code for code, _ in INDICATOR_CATALOG] + ["UNKNOWN"]

    def generate_value() -> str | None:
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.4
            else f"{rng.uniform(1, 20):.3f}"
        )

    return [
        (
            rng.choice(indicators),
            *rng.choice(countries),
            rng.choice(dates),
            generate_value(),
        )
        for _ in range(count)
    ]


def observations() -> list[tuple]:
    rows = [
        (index, START_TIME + timedelta(hours=index * 7 % 90), *observation)
        for index, observation in enumerate(_generate_observations(500))
    ]
    redelivered_row = (9000, START_TIME, "PRICES", "CO", "Coralia", "2020", "55.125")
    return rows + rows[::9] + [redelivered_row] * 250


def responses() -> list[tuple]:
    api_responses = [
        (
            indicator,
            200,
            body(
                record(*fields),
                record("CO", "Coralia", "2010", index + 0.125),
                {},
                {"country": None},
            ),
        )
        for index, (indicator, *fields) in enumerate(_generate_observations(80))
        if fields[-1] != "-2"
    ]
    valid_body = api_responses[0][2]
    invalid_bodies = [
        None,
        "",
        "<html></html>",
        valid_body[:-9],
        valid_body + "]",
        '{"a": 1}',
        "[{}]",
        "[{}, null]",
        body(),
        body(1),
    ]
    api_responses += [("GDP", 200, text) for text in invalid_bodies] + [
        ("GDP", 503, valid_body),
        ("GDP", None, None),
        api_responses[1],
    ]
    return [
        (index, START_TIME + timedelta(minutes=index), *response)
        for index, response in enumerate(api_responses)
    ]


def events() -> list[tuple]:
    rng = random.Random(3)
    start = START_TIME.replace(tzinfo=None)
    level, rows = 0.0, []
    for index in range(5000):
        level = 0.9 * level + rng.gauss(0, 1)
        rows.append(
            (index, start + timedelta(seconds=index // 2), "long", round(level, 3))
        )
    rows += [(index, start, "flat", 0.1) for index in range(12)] + rows[:30]
    edge_cases = [
        ("single", 1.0),
        (None, 1.0),
        ("long", None),
        ("long", float("nan")),
        ("long", float("-inf")),
    ]
    return (
        rows + [(1, start, *event) for event in edge_cases] + [(2, None, "long", 1.0)]
    )


def write(output_dir: Path, **overrides: list[tuple]) -> str:
    """Write all tables and return the output directory. Keyword arguments replace the rows of the named tables."""
    tables = {
        "economic_indicators": panel(),
        "api_responses": responses(),
        "observations": observations(),
        "countries": COUNTRIES,
        "indicator_catalog": INDICATOR_CATALOG,
        "spec_limits": LIMITS,
        "events": events(),
    }
    for name, rows in (tables | overrides).items():
        for batch in (rows[::2], rows[1::2]):
            write_input_file(
                output_dir / f"{name}.parquet",
                make_arrow_table(batch, SCHEMAS.get(name, EVENTS_SCHEMA)),
            )
    return str(output_dir)
