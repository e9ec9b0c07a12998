"""End-to-end tests for the CLI."""

import json
import re
from pathlib import Path

import pytest

from priceloom.cli import main
from priceloom.registry import get_all_queries
from priceloom.sources.locations import Location
from priceloom.sources.publishing import hold
from tests.helpers import at, read_csv_lines, get_file_mtimes, write_data_folder


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command, assert that it succeeds, and return its parsed JSON output, if any."""

    def run_command(*args):
        assert main([str(arg) for arg in args], spark) == 0
        return json.loads(capsys.readouterr().out or "null")

    return run_command


@pytest.fixture
def data_dir(tmp_path):
    def make_listing(app_id, name, release_date):
        return {
            "row_id": app_id,
            "app_id": app_id,
            "game_name": name,
            "release_date": release_date,
        }

    update = {
        "update_id": 1,
        "observed_at": at(0),
        "received_at": at(0),
        **make_listing(3, "C", "2025"),
    }
    write_data_folder(
        tmp_path / "data",
        games_raw=[
            {**make_listing(1, "A", "2020"), "price": "0"},
            make_listing(2, "A", "2021"),
        ],
        games_next=[make_listing(1, "A", "2020"), make_listing(2, "B", "2021")],
        listing_updates=[update],
    )
    return tmp_path / "data"


def test_refresh_builds_marts_and_queryable_table_from_csv(run, tmp_path):
    (tmp_path / "games.csv").write_text(
        "Name,Release date,Price\nB,Jul 2020,$4\nA,Jan 2020,Free\n"
    )
    outputs = run("refresh", tmp_path / "games.csv", tmp_path / "out", "--include-free")
    assert {row["output_name"]: row["games"] for row in outputs}[
        "q1_pricing_by_season"
    ] == 2
    table = tmp_path / "out" / "games_clean"
    assert [game["Name"] for game in run("ask", table, "games")] == ["B", "A"]
    assert [game["Name"] for game in run("ask", table, "games", "--max-price", 0)] == [
        "A"
    ]
    run("query", "pricing_by_year", tmp_path / "out", "--csv", tmp_path / "years")
    assert read_csv_lines(tmp_path / "years")[1:] == ["2020,2,1,50.0,4.0,4.0,"]


def test_ingest_accepts_custom_header_aliases(run, tmp_path):
    (tmp_path / "games.csv").write_text("Game's title,Publishers\nA,Fir\n")
    aliases = ["--alias", "Game's title=Name", "--alias", "Publishers=Publisher"]
    assert run("ingest", tmp_path / "games.csv", tmp_path / "out", *aliases) == {
        "rows": 1
    }
    [game] = run("ask", tmp_path / "out" / "games_clean", "games")
    assert (game["Name"], game["Publisher"]) == ("A", "Fir")


def test_optional_repairs_propagate_to_marts(run, tmp_path):
    # The header is missing a comma, so each price is read into the preceding column.
    (tmp_path / "games.csv").write_text(
        "AppID,Name,Release date,Estimated owners,Price,DiscountAdd-ons\n"
        "1,A,Mar 2020,0 - 5,2.99,70,3\n2,B,Mar 2020,0 - 5,2.99,70,3\n"
        "3,C,Oct 21 2008,0 - 5,4.99,50,1\n"
    )

    def ingest_and_get_max_prices(*options):
        run("ingest", tmp_path / "games.csv", tmp_path / "out", *options)
        months = run("ask", tmp_path / "out" / "games_clean", "by-month")
        return {month["ReleaseMonth"]: month["max_price"] for month in months}

    assert ingest_and_get_max_prices() == {3: 70}
    assert ingest_and_get_max_prices("--free-form-dates") == {3: 70, 10: 50}
    run(
        "refresh",
        tmp_path / "games.csv",
        tmp_path / "out",
        "--free-form-dates",
        "--realign",
    )
    assert read_csv_lines(tmp_path / "out" / "q1_pricing_by_month.csv")[1:] == [
        "3,2,2.99,2.99,2.99,2.99,Mar",
        "10,1,4.99,4.99,4.99,4.99,Oct",
    ]


def test_delivery_without_valid_games_does_not_overwrite_output(
    spark, run, capsys, data_dir, tmp_path
):
    run("clean", data_dir / "games_raw.parquet", tmp_path / "out" / "games_clean")
    mtimes_before = get_file_mtimes(tmp_path / "out" / "games_clean")
    for command, text, message in (
        ("ingest", "Name,Price,price\nA,1,2\n", "was rejected"),
        ("ingest", "Name,Price\n,1\n", "no clean game"),
        ("refresh", "Name,Price\n,1\n", "no clean game"),
    ):
        (tmp_path / "games.csv").write_text(text)
        assert (
            main([command, str(tmp_path / "games.csv"), str(tmp_path / "out")], spark)
            == 1
        )
        assert message in capsys.readouterr().err
    assert get_file_mtimes(tmp_path / "out" / "games_clean") == mtimes_before
    assert not list((tmp_path / "out").glob("q*"))


def test_reports_fallback_name_when_target_is_locked(spark, run, data_dir, tmp_path):
    run("clean", data_dir / "games_raw.parquet", tmp_path / "clean")
    with hold(Location(spark, str(tmp_path / "q1_pricing_by_month.csv"))):
        by_season, by_month = run(
            "marts", tmp_path / "clean", tmp_path, "--builder", "pricing"
        )
    assert by_season["published_as"] == "q1_pricing_by_season.csv"
    assert re.fullmatch(
        r"q1_pricing_by_month_\d{8}_\d{6}\.csv", by_month["published_as"]
    )


def test_builds_marts_from_cleaned_csv_export(run, data_dir, tmp_path):
    csv_path = tmp_path / "clean.csv"
    assert run(
        "clean", data_dir / "games_raw.parquet", tmp_path / "clean", "--csv", csv_path
    ) == {"rows": 1}
    mart_summaries = run("marts", csv_path, tmp_path, "--builder", "segments")
    assert [mart["first_label"] for mart in mart_summaries] == ["A", None, None]
    assert read_csv_lines(tmp_path / "q3_free_vs_paid.csv")[1] == "1,1,0,100.0,0.0"
    assert read_csv_lines(tmp_path / "q3_genre_price_segments") == [
        mart_summaries[2]["header"]
    ]


def test_append_and_backfill_load_later_exports(run, data_dir, tmp_path):
    first_export = data_dir / "games_raw.parquet"
    next_export = data_dir / "games_next.parquet"
    assert run("append", first_export, tmp_path / "merged", "--export-no", 1) == {
        "rows": 1
    }
    assert run("append", next_export, tmp_path / "merged", "--export-no", 2) == {
        "rows": 2
    }
    assert run("backfill", first_export, tmp_path / "years", "--all-years") == {
        "rows": 1
    }
    assert run("backfill", next_export, tmp_path / "years", "--years", 2020, 2021) == {
        "rows": 2
    }
    assert [game["Name"] for game in run("ask", tmp_path / "years", "games")] == [
        "A",
        "B",
    ]


def test_updates_are_upserted_and_streamed(spark, run, data_dir, tmp_path):
    updates = data_dir / "listing_updates.parquet"
    listings = tmp_path / "by_id"
    assert run("clean", data_dir / "games_raw.parquet", listings, "--by-app-id") == {
        "rows": 2
    }
    upsert_result = run(
        "upsert", updates, tmp_path / "live", "--batch-no", 1, "--listings", listings
    )
    assert upsert_result == {"rows": 3}
    run("stream", "clean-updates", data_dir / "listing_*.parquet", tmp_path / "feed")
    accepted_df = spark.read.parquet(str(tmp_path / "feed" / "accepted_updates"))
    assert [row.Name for row in accepted_df.collect()] == ["C"]


def test_publishes_query_result_as_csv(run, data_dir, tmp_path):
    run("query", "explode_genres", data_dir, "--csv", tmp_path / "genres")
    assert read_csv_lines(tmp_path / "genres") == [
        "Name,genre_no,Genre,known",
        "A,1,Unknown,False",
    ]


def test_lists_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(": ")[0] for line in lines] == list(get_all_queries())


def test_readme_mentions_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in get_all_queries() if f"`{name}`" not in readme] == []


def test_missing_table_reports_error(spark, capsys, tmp_path):
    assert main(["ask", str(tmp_path / "nowhere"), "by-month"], spark) == 1
    assert "There is no table at" in capsys.readouterr().err
