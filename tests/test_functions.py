"""Unit tests for column functions, using hand-computed expected values."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from priceloom.functions import audience, dates, genres, numbers, prices, text
from priceloom.plans.quality.queries import parse_free_form_dates
from priceloom.plans.quality.readings import parse_free_form_release_days
from tests.awkward import NBSP, WIDE_SPACE, ZERO_WIDTH
from tests.helpers import at, run_sql_definition, make_df


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases, data_type="string"):
        input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
        results = [row[0] for row in input_df.select(column_fn(col("value"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_normalize_collapses_unicode_whitespace(check):
    cases = {
        f" a\t\r\n b{NBSP}{WIDE_SPACE}c\x1f": "a b c",
        "\x85\x1c\x0b": "",
        f"{ZERO_WIDTH}a": f"{ZERO_WIDTH}a",
        None: "",
    }
    check(text.normalize, cases)


def test_trim_preserves_inner_whitespace(check):
    check(text.trim, {f"{NBSP} a \t b\n": "a \t b", " \n": "", None: None})


def test_parse_flag_accepts_only_three_truthy_values(check):
    false_cases = dict.fromkeys(["1.0", "Y", "t", "", None, "yes!"], False)
    check(
        text.parse_flag, {"TRUE": True, f"{NBSP}Yes\n": True, "1": True, **false_cases}
    )


def test_parse_number_is_stricter_than_cast(check):
    invalid = [
        "1,450",
        "NaN",
        "inf",
        "Infinity",
        "2f",
        "1d",
        "0x1p3",
        "1e999",
        "-1e999",
        "1 2",
        "٣",
    ]
    valid = {"5.": 5.0, ".5": 0.5, "+1.2e+03": 1200.0, f"{NBSP}-7\t": -7.0}
    check(numbers.parse_number, {**valid, **dict.fromkeys([*invalid, ".", "", None])})


def test_parse_count_truncates_toward_zero(check):
    check(
        numbers.parse_count,
        {"12.7": 12, "-2.5": -2, "1,200": 0, "n/a": 0, None: 0, "1e300": 0},
    )


def test_parse_price(check):
    valid = {
        "$1,299.99": 1299.99,
        "Free": 0.0,
        "Free to Play": 0.0,
        "19,99": 1999.0,
        "-1": -1.0,
    }
    invalid = ["free", "Free To Play", "Free Demo", "4.99 USD", "€5", None]
    check(prices.parse_price, {**valid, **dict.fromkeys(invalid)})


def test_price_band_boundaries(check):
    cases = {
        -1.0: "Free",
        0.0: "Free",
        9.997: "Cheap (<$10)",
        10.0: "Mid ($10-$29.99)",
        29.999: "Mid ($10-$29.99)",
        30.0: "Premium ($30+)",
        None: "Unknown",
    }
    check(prices.price_band, cases, "double")


def test_parse_date_accepts_only_supported_formats(check):
    equivalent_dates = [
        *(
            "Oct 21, 2008",
            "OCTOBER 21, 2008",
            "21 oct, 2008",
            "21 October 2008",
            "2008-10-21",
        ),
        *("2008/10/21", "2008-10-21T23:30:00", "10/21/2008", "21/10/2008"),
    ]
    invalid = [
        *(
            "Feb 30, 2019",
            "2021-13-40",
            "1677",
            "2262",
            "Coming soon",
            "Late 2026",
            "Oct 21 2008",
        ),
        *(
            "Sept 3, 2020",
            "2008-1-2T03:04:05",
            "2008-10-21T24:00:00",
            "13/13/2008",
            "",
            None,
        ),
    ]
    edge_cases = {
        "May 2020": date(2020, 5, 1),
        "1678": date(1678, 1, 1),
        "2261-12-31": date(2261, 12, 31),
        "3/4/2020": date(2020, 3, 4),
        "2020-2-29": date(2020, 2, 29),
    }
    cases = {
        **dict.fromkeys(equivalent_dates, date(2008, 10, 21)),
        **dict.fromkeys(invalid),
        **edge_cases,
    }
    check(dates.parse_date, cases)


def test_calendar_labels(check):
    seasons = {
        12: "Winter",
        2: "Winter",
        3: "Spring",
        8: "Summer",
        9: "Fall",
        11: "Fall",
    }
    check(dates.season_of, {**seasons, None: None}, "int")
    check(dates.month_name, {1: "Jan", 12: "Dec", 0: "0", 13: "13", None: None}, "int")
    check(dates.season_rank, {"Winter": 1, "Fall": 4, "Monsoon": 5, None: 5})


def test_utc_day_ignores_session_timezone(check):
    cases = {
        at(0): date(2025, 1, 1),
        at(-1e-9): date(2024, 12, 31),
        at(-30_000.5): date(1942, 11, 12),
    }
    check(dates.utc_day, cases, "timestamp")


def test_genre_tokens_keeps_duplicates_and_known_genres_deduplicates(check):
    raw_genres = f" Co op{NBSP},,UNKNOWN, b,Co op"
    check(
        genres.genre_tokens, {raw_genres: ["Co op", "UNKNOWN", "b", "Co op"], " , ": []}
    )
    check(genres.known_genres, {raw_genres: ["Co op", "b"], "Unknown": []})


def test_owner_ranges(check):
    cases = {
        "2,000-10,000": "2000 - 10000",
        "0 - 0": "0 - 0",
        "9 - 3": None,
        "10000+": None,
    }
    check(
        lambda value: audience.owner_range_label(audience.parse_owner_range(value)),
        cases,
    )


def test_round_scaled_matches_numpy_on_half_cents(check):
    half_cents = [(2 * cents + 1) / 200 for cents in range(-50, 3000)]
    cases = {value: float(np.round(value, 2)) for value in half_cents}
    check(lambda _: numbers.round_scaled("value", 2), cases, "double")


def test_round_exact_matches_python_on_percentages(check):
    cases = {
        value: round(value, 2)
        for value in (numerator / 4000 * 100 for numerator in range(4001))
    }
    check(lambda value: numbers.round_exact(value, 2), cases, "double")


def test_parses_free_form_dates(spark):
    recovered_day = (date(2020, 3, 4), "day", True)
    timezone_formats = [
        *(
            "March 4, 2020 UTC",
            "March 4, 2020 (PST)",
            "March 4, 2020 10:00 MSK",
            "2020-03-04Z",
        ),
        *("2020-03-04 10:00 Europe/Berlin", "20200304T101500Z", "4 Mar 2020 GMT+5:30"),
        *("2020-03-04 23:00 America/Port-au-Prince", "Wed Mar 4 08:30:00 AEST 2020"),
    ]
    other_formats = [
        *(
            "March fourth, 2020",
            "Mittwoch, 4. März 2020",
            "Mar 4 2020 9pm",
            "04Mar2020",
        ),
        *(
            "2020 Mar 4",
            "2020.03.04",
            "03-04-2020",
            "Mar. 4, 2020",
            "mercredi 4 mars 2020",
        ),
    ]
    quarter_formats = ["2021Q3", "3Q 2021", "3Q21", "Q3 21", "third quarter of 2021"]
    cases = {
        "Mar 4, 2020": (date(2020, 3, 4), "day", False),
        "Mar 2020": (date(2020, 3, 1), "month", False),
        "2020": (date(2020, 1, 1), "year", False),
        "Wednesday, March 4th, 2020": recovered_day,
        "the 4th of March 2020": recovered_day,
        "Wed, 04 Mar 2020 23:10:00 -0800": recovered_day,
        "2020-03-04T23:10:00.123Z": recovered_day,
        "2020-03-04 23:10:00+09:00": recovered_day,
        "March 4 2020 at 9:30 PM PST": recovered_day,
        "4-Mar-20": recovered_day,
        "3/4/20": recovered_day,
        "04.03.2020": recovered_day,
        "20200304": recovered_day,
        "4. März 2020": recovered_day,
        "4 de marzo de 2020": recovered_day,
        "4 марта 2020 г.": recovered_day,
        "2020年3月4日": recovered_day,
        "3 févr. 2020": (date(2020, 2, 3), "day", True),
        "Sept. 3, '98": (date(1998, 9, 3), "day", True),
        "2020-03": (date(2020, 3, 1), "month", True),
        "03/2020": (date(2020, 3, 1), "month", True),
        "Mar '20": (date(2020, 3, 1), "month", True),
        "Q3 2021": (date(2021, 7, 1), "period", True),
        "2021-Q2": (date(2021, 4, 1), "period", True),
        "4th quarter of 2021": (date(2021, 10, 1), "period", True),
        "Late 2026": (date(2026, 1, 1), "year", True),
        "March thirty-first, 2020": (date(2020, 3, 31), "day", True),
        "2020-03-14Z": (date(2020, 3, 14), "day", True),
        **dict.fromkeys(timezone_formats + other_formats, recovered_day),
        **dict.fromkeys(quarter_formats, (date(2021, 7, 1), "period", True)),
        **dict.fromkeys(
            ["next Tuesday", "March 14th", "Q5 2021", "2/29/23"], (None, None, False)
        ),
        **dict.fromkeys(
            [
                "Coming soon",
                "Feb 30th, 2019",
                "0000-00-00",
                "9999-12-31",
                "March 4",
                "",
                None,
            ],
            (None, None, False),
        ),
    }
    raw_df = make_df(
        spark, "row_id bigint, release_date string", list(enumerate(cases))
    )
    assert {
        row[1]: row[2:] for row in parse_free_form_release_days(raw_df).collect()
    } == cases


def test_free_form_parsing_preserves_strictly_parsed_dates(spark, awkward_data):
    strict_rows = run_sql_definition("parse_mixed_date", awkward_data)
    free_form_rows = parse_free_form_dates(spark, awkward_data).collect()
    assert {row.release_date for row in free_form_rows if row.recovered} >= {
        "Sept 3, 2020"
    }
    without_recovery = {
        row.row_id: None if row.recovered else row.release_day for row in free_form_rows
    }
    assert without_recovery == {
        row["row_id"]: row["release_day"] for row in strict_rows
    }
