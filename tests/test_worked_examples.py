"""Test the analytical queries on a few games and updates against hand-computed values."""

from datetime import date
from math import sqrt

import pytest

from priceloom.registry import get_all_queries
from tests.helpers import assert_same_rows, at, write_data_folder

QUERIES = get_all_queries()
CHEAP = "Cheap (<$10)"
MID = "Mid ($10-$29.99)"
PREMIUM = "Premium ($30+)"
FIELDS = "game_name price release_date genres publisher positive negative estimated_owners".split()


def export(*listings):
    return [
        {"row_id": row_id, "app_id": row_id, **dict(zip(FIELDS, listing))}
        for row_id, listing in enumerate(listings, start=1)
    ]


def moment(days):
    return at(days).replace(tzinfo=None)


SMALL_ROWS = [
    ("A", "10", "2020-01-01", "X,Y,X", "Fir", "8", "2", "0 - 2,000"),
    ("B", "10", "2020-01-15", "X", "Fir", "16", "4", "0-2000"),
    ("C", "4", "2020-01-16", "X,Y", "Elm", "15", "15", "n/a"),
    ("D", "Free", "2020-03-01", "Y,unknown", "Elm", "0", "0", "0 - 0"),
    ("E", "40", "2021-01-01", "X", "", "10", "0", "2000 - 4000"),
    ("F", "12", "2023-06-01", "", "Fir", "1", "0", "2000 - 4000"),
    ("G", "-1", "soon", "", "Fir", "5", "-1", ""),
    (" A ", "$10", "2020-01-01", "X", "Fir", "8.5", "2", "0 - 2,000"),
    (None, "free", "2020", "", "", "1", "1", None),
]
NEXT_EXPORT_ROWS = [
    SMALL_ROWS[0],
    ("B", "5", *SMALL_ROWS[1][2:]),
    (*SMALL_ROWS[2][:4], "Oak", *SMALL_ROWS[2][5:]),
    ("H", "0"),
]

# Observations of one listing as (day, price, total reviews). A price of None means delisted.
READINGS = [
    (0, "10", 0),
    (2, "5", 4),
    (3, "4", 14),
    (4, "10.0", 24),
    (5, "?", 0),
    (8, "10", 32),
]
READINGS += [(40, None, 0), (70, "0", 50)]

# Maps each query name to (filter condition, expected rows).
SMALL_CASES = {
    "pricing_by_year": (
        "true",
        [
            (2020, 4, 3, 25.0, 8.0, 10.0, None),
            (2021, 1, 1, 0.0, 40.0, 40.0, 5.0),
            (2023, 1, 1, 0.0, 12.0, 12.0, None),
        ],
    ),
    "rolling_price_trend": (
        "month_start IN ('2020-12-01', '2021-01-01', '2022-01-01', '2023-07-01')",
        [
            (date(2020, 12, 1), 0, 3, 8.0, 10.0),
            (date(2021, 1, 1), 1, 1, 40.0, 40.0),
            (date(2022, 1, 1), 0, 0, None, None),
        ],
    ),
    "ownership_by_price_band": (
        "true",
        [
            ("Free", "0 - 0", 0, 0, 1, 100.0, 100.0),
            (CHEAP, "Unknown", None, None, 1, 100.0, None),
            (MID, "0 - 2000", 0, 2000, 2, 200 / 3, 200 / 3),
            (MID, "2000 - 4000", 2000, 4000, 1, 100 / 3, 100.0),
            (PREMIUM, "2000 - 4000", 2000, 4000, 1, 100.0, 100.0),
        ],
    ),
    "review_density_by_price_band": (
        "true",
        [
            ("Free", 1, 0, 0.0, 0.0, None, None),
            (CHEAP, 1, 1, 30.0, 30.0, 0.5, None),
            (MID, 3, 2, 31 / 3, 10.0, 25 / 31, 6.2),
            (PREMIUM, 1, 1, 10.0, 10.0, 1.0, 10 / 3),
        ],
    ),
    "segment_cube": (
        "release_year = 'All' AND PriceBand = 'All'",
        [
            ("All", "All", "All", 6, 2, 76 / 6, 10.0),
            ("All", "Winter", "All", 4, 2, 16.0, 10.0),
            ("All", "Spring", "All", 1, 1, 0.0, 0.0),
            ("All", "Summer", "All", 1, 1, 12.0, 12.0),
        ],
    ),
    "price_percentile_in_genre": (
        "true",
        [
            ("A", "X", 10.0, 4, 1, 50.0, 1.0),
            ("B", "X", 10.0, 4, 1, 50.0, 1.0),
            ("C", "X", 4.0, 4, 0, 12.5, 0.4),
            ("E", "X", 40.0, 4, 3, 87.5, 4.0),
            ("A", "Y", 10.0, 2, 1, 75.0, 10 / 7),
            ("C", "Y", 4.0, 2, 0, 25.0, 4 / 7),
        ],
    ),
    "reviews_by_price_decile": (
        "true",
        [
            (1, 1, 4.0, 4.0, 0.5, 0.5, 30.0),
            (3, 2, 10.0, 10.0, 0.8, 0.8, 15.0),
            (8, 1, 40.0, 40.0, 1.0, 1.0, 10.0),
        ],
    ),
    "top_games_per_genre": (
        f"PriceBand = '{MID}'",
        [
            ("X", MID, 1, "B", 10.0, 0.8, 20),
            ("X", MID, 2, "A", 10.0, 0.8, 10),
            ("Y", MID, 1, "A", 10.0, 0.8, 10),
        ],
    ),
    "genre_pair_stats": ("true", [("X", "Y", 2, 2 * 5 / (4 * 3), 7.0, 0.65)]),
    "publisher_scorecard": (
        "true",
        [
            ("Fir", 4, 3, 10.0, 31, 25 / 31, 2020, 2023, "X", "B"),
            ("Elm", 2, 1, 4.0, 30, 0.5, 2020, 2020, "Y", "C"),
        ],
    ),
    "publisher_concentration": (
        "true",
        [("X", 2, "Elm", 0.5, 1.0, 0.5, 1), ("Y", 2, "Elm", 0.75, 1.0, 0.625, 1)],
    ),
    "publisher_price_steps": (
        "true",
        [
            ("A", "Fir", date(2020, 1, 1), 10.0, 1, None, None, None),
            ("B", "Fir", date(2020, 1, 15), 10.0, 2, 10.0, 14, 10.0),
            ("F", "Fir", date(2023, 6, 1), 12.0, 3, 10.0, 1233, 10.0),
            ("C", "Elm", date(2020, 1, 16), 4.0, 1, None, None, None),
        ],
    ),
    "launch_window_prices": (
        "true",
        [
            ("A", "X", date(2020, 1, 1), 10.0, 1, 10.0, 0),
            ("B", "X", date(2020, 1, 15), 10.0, 2, 7.0, 1),
            ("C", "X", date(2020, 1, 16), 4.0, 1, 10.0, 0),
            ("E", "X", date(2021, 1, 1), 40.0, 0, None, 0),
            ("A", "Y", date(2020, 1, 1), 10.0, 0, None, 0),
            ("C", "Y", date(2020, 1, 16), 4.0, 0, None, 0),
        ],
    ),
    "price_history": (
        "true",
        [
            (1, 1, 10.0, moment(0), moment(2), 1),
            (1, 2, 5.0, moment(2), moment(3), 1),
            (1, 3, 4.0, moment(3), moment(4), 1),
            (1, 4, 10.0, moment(4), moment(40), 2),
            (1, 5, 0.0, moment(70), None, 1),
        ],
    ),
    "month_end_prices": (
        "true",
        [
            (date(2025, 1, 1), 1, 0, 10.0, 10.0),
            (date(2025, 2, 1), 0, 0, None, None),
            (date(2025, 3, 1), 1, 1, None, None),
        ],
    ),
    "discount_episodes": ("true", [(1, 1, moment(2), moment(4), 10.0, 4.0, 2)]),
    "discount_review_lift": ("true", [(1, 2.0, 6.0, 20, 12, 5.0)]),
    "catalog_diff": (
        "Name NOT IN ('E', 'F')",
        [
            ("B", "changed", "Price", 10.0, 5.0),
            ("C", "changed", "Publisher", 4.0, 4.0),
            ("D", "removed", None, 0.0, None),
            ("G", "removed", None, -1.0, None),
            ("H", "added", None, None, 0.0),
        ],
    ),
    "price_band_migration": (
        f"from_band IN ('{MID}', 'Absent', 'Unknown')",
        [
            (MID, MID, 1, 100 / 3, 1.0),
            (MID, CHEAP, 1, 100 / 3, 0.5),
            (MID, "Absent", 1, 100 / 3, None),
            ("Unknown", "Absent", 1, 100.0, None),
            ("Absent", "Free", 1, 100.0, None),
        ],
    ),
    "duplicate_name_report": ("true", [(8, "A", 1, False, "Genres")]),
    "quarantine_invalid_rows": (
        "true",
        [
            (3, "bad_owners", "n/a"),
            (7, "negative_price", "-1"),
            (7, "no_date", "soon"),
            (7, "bad_negative", "-1"),
            (8, "bad_positive", "8.5"),
            (9, "blank_name", None),
            (9, "no_price", "free"),
        ],
    ),
    "raw_column_profile": (
        "table_name = 'games_raw' AND column_name IN ('game_name', 'estimated_owners')",
        [
            ("games_raw", "game_name", 9, 1, 0, 1, 7, 3, 0),
            ("games_raw", "estimated_owners", 9, 1, 1, 0, 5, 11, 1),
        ],
    ),
    "answer_saved_rankings": (
        "true",
        [
            (1, 1, "X", 5, 14.8, 10.0),
            (1, 2, "Y", 3, 4.67, 4.0),
            (1, 3, "Unknown", 2, 5.5, 5.5),
            (1, 4, "unknown", 1, 0.0, 0.0),
        ],
    ),
}

# These queries require at least 50 games per genre. X has 25 at $10, 24 at $20 and one at $2,000.
# Y has the first 49 of those plus one more at $20; Z has only the first 49.
LARGE_ROWS = [("10", "X,Y,Z", "5", "5")] * 25 + [("20", "Y,X,Z", "10", "0")] * 24
LARGE_ROWS += [("20,00", "X", "10", "0"), ("20", "Y", "10", "0")]
SEASON_INDEX = 100 / 54.6
LARGE_CASES = {
    "genre_season_price_index": [
        ("X", 50, 54.6, 10 * SEASON_INDEX, None, 99.2 * SEASON_INDEX, None),
        ("Y", 50, 15.0, 200 / 3, None, 400 / 3, None),
    ],
    "genre_price_band_mix": [
        *[("X", band, 0, 0.0) for band in ("Free", CHEAP)],
        ("X", MID, 49, 98.0),
        ("X", PREMIUM, 1, 2.0),
        *[("Y", band, 0, 0.0) for band in ("Free", CHEAP, PREMIUM)],
        ("Y", MID, 50, 100.0),
    ],
    "price_outliers": [("49", "X", 2000.0, 10.0, 20.0, 50.0)],
    "genre_market_positioning": [
        (genre, 50, 15.0, 10.0, 0.75, 1.0, 0.75 * 51 / 38.5, 1) for genre in "XY"
    ],
    "price_review_correlation": [
        ("X", 50, 44.6 / sqrt(80242 - 54.6**2), 12.5 / sqrt(159.25)),
        ("Y", 50, 1.0, 1.0),
    ],
    "clipped_genre_prices": [
        ("X", 50, 49, 1, 730 / 49, 10.0, 20.0),
        ("Y", 50, 50, 0, 15.0, 10.0, 20.0),
        ("Z", 49, 49, 0, 730 / 49, 10.0, 20.0),
    ],
    "frequent_genre_sets": [("X", 1, 50, 54.6), ("Y", 1, 50, 15.0)],
}


@pytest.fixture(scope="module")
def small_catalogue(tmp_path_factory):
    updates = [
        {
            "update_id": -day,
            "app_id": 1,
            "observed_at": at(day),
            "delisted": price is None,
        }
        | {"price": price, "positive": str(total_reviews), "negative": "0"}
        for day, price, total_reviews in reversed(READINGS + READINGS[:2])
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("small"),
        games_raw=export(*SMALL_ROWS),
        games_next=export(*NEXT_EXPORT_ROWS),
        listing_updates=updates,
        saved_requests=[
            {"request_id": 1, "route": "avg-price-by-genre", "top_n": 1},
            {"request_id": 2, "route": "games"},
        ],
    )


@pytest.fixture(scope="module")
def sizeable_genres(tmp_path_factory):
    listings = (
        (
            str(index),
            price,
            "Jan 2020" if price == "10" else "Jul 2020",
            genres,
            "Fir",
            *reviews,
        )
        for index, (price, genres, *reviews) in enumerate(LARGE_ROWS)
    )
    return write_data_folder(
        tmp_path_factory.mktemp("sizeable"), games_raw=export(*listings)
    )


@pytest.mark.parametrize("name", SMALL_CASES)
def test_query_on_small_catalogue(spark, small_catalogue, name):
    condition, expected = SMALL_CASES[name]
    assert_same_rows(QUERIES[name](spark, small_catalogue).filter(condition), expected)


@pytest.mark.parametrize("name", LARGE_CASES)
def test_query_at_minimum_genre_size_boundary(spark, sizeable_genres, name):
    assert_same_rows(QUERIES[name](spark, sizeable_genres), LARGE_CASES[name])
