"""Tests for marts and dashboard requests on a small catalogue with hand-computed results."""

import pytest
from pyspark.sql.functions import expr

from priceloom.errors import (
    ConflictingColumnsError,
    ReconciliationError,
    InvalidPatternError,
    MissingColumnsError,
)
from priceloom.plans.catalogue.cleaning import clean_export, conform_to_catalogue
from priceloom.plans.dashboard import requests, saved
from priceloom.plans.marts import pricing
from priceloom.plans.marts.builders import MartSettings, publish_marts
from priceloom.plans.marts.reconciliation import reconcile
from priceloom.sources.workspace import materialize
from tests.helpers import read_csv_lines, make_df, collect_rows

RAW_SCHEMA = (
    "row_id bigint, Name string, release_date string, Price string, Genres string, "
    "Publisher string, Positive string, Negative string"
)
RAW_ROWS = [
    (
        1,
        "  Alpha   One ",
        "Oct 21, 2008",
        "$19.99",
        "Action, Indie",
        "Acme",
        "90",
        "10",
    ),
    (2, "Alpha One", "Jan 1, 2020", "5", "RPG", "Acme", "1", "1"),
    (3, "   ", "Jan 1, 2020", "5", "RPG", "Acme", "1", "1"),
    (4, "alpha one", "2020-12-31", "9.98", "Indie", "Acme", "5", "5"),
    (5, "Beta", "May 2020", "Free to Play", "Free To Play", "", "0", "0"),
    (6, "Gamma", "Coming soon", "30", "Action,,Action", "Bolt", "12.7", "n/a"),
    (7, "Delta", "Jul 4, 2019", "free", None, "Bolt", "1,200", "20"),
    (8, "NA", "21 Feb, 2021", "10", "unknown, RPG", "Bolt", "8", "1"),
    (9, "Epsilon", "March 3, 2015", "1,299.99", "RPG", "Core", "15", "-3"),
    (10, "Zeta", "Oct 1, 2010", "-1", "Indie", "Core", "13", "3"),
]

EXPECTED_CSV_LINES = {
    "q1_pricing_by_season.csv": [
        "ReleaseSeason,releases_count,avg_price,median_price,min_price,max_price",
        "Winter,2,9.99,9.99,9.98,10.0",
        "Spring,1,1299.99,1299.99,1299.99,1299.99",
        "Fall,1,19.99,19.99,19.99,19.99",
    ],
    "q1_pricing_by_month.csv": [
        "ReleaseMonth,releases_count,avg_price,median_price,min_price,max_price,MonthName",
        "2,1,10.0,10.0,10.0,10.0,Feb",
        "3,1,1299.99,1299.99,1299.99,1299.99,Mar",
        "10,1,19.99,19.99,19.99,19.99,Oct",
        "12,1,9.98,9.98,9.98,9.98,Dec",
    ],
    "q2_reviews_features": [
        "Name,Price,ReviewRatio,TotalReviews,Genres",
        'Alpha One,19.99,0.9,100,"Action, Indie"',
        "alpha one,9.98,0.5,10,Indie",
        'Gamma,30.0,1.0,12,"Action,,Action"',
        "Zeta,-1.0,0.8125,16,Indie",
    ],
    "q2_genre_review_ratio": [
        "Genre,games_count,avg_review_ratio,median_review_ratio,avg_price,median_price,"
        "avg_total_reviews",
        "Action,3,0.967,1.0,26.66,30.0,41.3",
        "Indie,3,0.737,0.812,9.66,9.98,42.0",
    ],
    "q3_market_segments": [
        "Name,Price,IsFree,Genres,PriceBand",
        'Alpha One,19.99,False,"Action, Indie",Mid ($10-$29.99)',
        "alpha one,9.98,False,Indie,Cheap (<$10)",
        "Beta,0.0,True,Free To Play,Free",
        'Gamma,30.0,False,"Action,,Action",Premium ($30+)',
        'NA,10.0,False,"unknown, RPG",Mid ($10-$29.99)',
        "Epsilon,1299.99,False,RPG,Premium ($30+)",
    ],
    "q3_free_vs_paid.csv": [
        "total_games,free_games,paid_games,free_pct,paid_pct",
        "6,1,5,16.67,83.33",
    ],
    "q3_genre_price_segments": [
        "Genre,games_count,free_games,free_pct,paid_pct,avg_price_paid,median_price_paid,"
        "paid_games,pct_premium_paid",
        "Action,3,0,0.0,100.0,26.66,30.0,3,66.67",
        "Indie,2,0,0.0,100.0,14.98,14.98,2,0.0",
        "RPG,2,0,0.0,100.0,655.0,655.0,2,50.0",
        "Free To Play,1,1,100.0,0.0,,,,",
    ],
}


@pytest.fixture(scope="module")
def raw(spark):
    return make_df(spark, RAW_SCHEMA, RAW_ROWS[::-1])


@pytest.fixture(scope="module")
def games(raw):
    return materialize(clean_export(raw))


@pytest.fixture(scope="module")
def marts_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("marts")


@pytest.fixture(scope="module")
def published(games, marts_dir):
    return publish_marts(
        games, str(marts_dir), settings=MartSettings(min_games_per_genre=1)
    )


def test_cleaning_deduplicates_by_name_keeping_first_row(games):
    actual_df = games.select(
        "row_id", "Name", "Price", "IsFree", "ReleaseSeason", "ReviewRatio"
    )
    assert sorted(collect_rows(actual_df)) == [
        (1, "Alpha One", 19.99, False, "Fall", 0.9),
        (4, "alpha one", 9.98, False, "Winter", 0.5),
        (5, "Beta", 0.0, True, "Spring", None),
        (6, "Gamma", 30.0, False, None, 1.0),
        (7, "Delta", None, True, "Summer", 0.0),
        (8, "NA", 10.0, False, "Winter", 8 / 9),
        (9, "Epsilon", 1299.99, False, "Spring", 1.25),
        (10, "Zeta", -1.0, False, "Fall", 0.8125),
    ]
    assert set(collect_rows(games.select("EstimatedOwners"))) == {("Unknown",)}


def test_headers_match_exactly_after_trimming(spark):
    raw = make_df(spark, "a string, b double, c string", [("x", 1.5, "y")])
    [row] = conform_to_catalogue(raw.toDF("name", " price\t", "Publishers")).collect()
    assert (row.Name, row.Price, row.Publisher) == ("", "1.5", "")
    with pytest.raises(ConflictingColumnsError, match="EstimatedOwners"):
        conform_to_catalogue(raw.toDF("Name", "owners", "Estimated owners"))


@pytest.mark.parametrize("name", EXPECTED_CSV_LINES)
def test_published_csv_matches_expected_lines(published, marts_dir, name):
    assert read_csv_lines(marts_dir / name) == EXPECTED_CSV_LINES[name]


def test_pricing_marts_can_include_free_games_but_never_negative_prices(games):
    seasons_df = pricing.by_season(games, paid_only=False).select(
        "ReleaseSeason", "releases_count"
    )
    assert collect_rows(seasons_df) == [("Winter", 2), ("Spring", 2), ("Fall", 1)]


def test_missing_column_raises_before_any_mart_is_written(games, tmp_path):
    with pytest.raises(MissingColumnsError, match="IsFree"):
        publish_marts(games.drop("IsFree"), str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_reconciliation_fails_for_marts_from_different_export(raw, games, published):
    with pytest.raises(ReconciliationError, match="the rows of pricing"):
        reconcile(raw.filter("row_id != 9"), games.filter("row_id != 9"), published)


def test_requests_include_rows_excluded_from_marts(games):
    padded_df = games.withColumn(
        "ReleaseSeason", expr("coalesce(ReleaseSeason || ' ', 'Monsoon')")
    )
    seasons_df = requests.pricing_by_season(padded_df).select(
        "ReleaseSeason", "games_count", "min_price"
    )
    assert collect_rows(seasons_df) == [
        ("Winter", 2, 9.98),
        ("Spring", 2, 0.0),
        ("Fall", 2, -1.0),
    ]
    assert [row[0] for row in collect_rows(requests.pricing_by_month(games))] == [
        2,
        3,
        5,
        10,
        12,
    ]
    assert collect_rows(requests.free_vs_paid(games)) == [(8, 2, 6, 25.0, 75.0)]
    genre_counts = [row[:2] for row in collect_rows(requests.reviews_by_genre(games))]
    assert genre_counts == [
        ("Action", 3),
        ("Indie", 3),
        ("RPG", 2),
        ("Unknown", 1),
        ("unknown", 1),
    ]


@pytest.mark.parametrize(
    ("parameters", "names"),
    [
        ({"max_price": 0}, ["Beta", "Zeta"]),
        ({"name_contains": "^ALPHA"}, ["Alpha One", "alpha one"]),
        ({"name_contains": "ta$", "max_price": 100}, ["Beta", "Zeta"]),
        ({"name_contains": "", "limit": 0}, ["Alpha One"]),
        ({"max_price": float("nan")}, []),
    ],
)
def test_search_returns_matches_in_file_order(games, parameters, names):
    assert [row.Name for row in requests.search(games, **parameters).collect()] == names


def test_search_skips_filter_on_missing_column(games):
    assert requests.search(games.drop("Price"), max_price=0).count() == 8


def test_search_raises_on_invalid_regex(games):
    with pytest.raises(InvalidPatternError, match="Unclosed group"):
        requests.search(games, name_contains="(dark")


def test_saved_searches_log_invalid_regex_and_run_in_batches(
    spark, games, caplog, monkeypatch
):
    monkeypatch.setattr(saved, "SEARCHES_PER_PASS", 1)
    searches = [
        {"request_id": request_id, "route": "games", "name_contains": pattern}
        for request_id, pattern in enumerate(["beta", "(dark", "zeta", "zeta"])
    ]
    result_df = saved.run_saved_searches(
        games, make_df(spark, "saved_requests", searches)
    )
    actual = sorted(collect_rows(result_df.select("request_id", "Name")))
    assert actual == [(0, "Beta"), (2, "Zeta"), (3, "Zeta")]
    assert "'(dark'" in caplog.text
