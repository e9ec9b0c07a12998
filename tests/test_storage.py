"""Test publishing, loading and updating stored tables, including failure handling."""

import re
import uuid
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from priceloom.errors import (
    MissingColumnsError,
    MissingTableError,
    MoveDeniedError,
    NoGamesError,
    BatchConflictError,
    UnreadableTableError,
)
from priceloom.operators.tables import aggregate
from priceloom.plans.catalogue.cleaning import clean_export, clean_listings
from priceloom.plans.catalogue.storage import (
    export_csv,
    first_per_name,
    load_clean_table,
    read_games,
)
from priceloom.plans.changes import reloads
from priceloom.plans.changes.listings import ListingCatalogue
from priceloom.plans.changes.totals import GenreTotals
from priceloom.plans.dashboard.requests import search
from priceloom.plans.marts.builders import ALL_MARTS, MartSettings, publish_dashboard
from priceloom.plans.marts.queries import sink_mart_fallback
from priceloom.plans.marts.refresh import Refresh
from priceloom.sources.batches import BatchedTable
from priceloom.sources.csv_tables import stage_csv, publish_csv, read_csv
from priceloom.sources.locations import Location
from priceloom.sources.publishing import StagedOutput, hold
from priceloom.streaming.winners import upsert_batch
from tests.helpers import (
    assert_same_rows,
    at,
    read_csv_lines,
    run_sql_definition,
    get_file_mtimes,
    make_df,
    collect_rows,
)


def version(spark, number):
    return spark.sql(f"SELECT {number} AS version")


def export(spark, *listings):
    """Build a raw export DataFrame from (name, release date) pairs."""
    rows = [
        {
            "row_id": n,
            "app_id": n,
            "game_name": name,
            "release_date": release_date,
            "price": "5",
        }
        for n, (name, release_date) in enumerate(listings, start=1)
    ]
    return make_df(spark, "games_raw", rows)


def list_entry_names(directory):
    return sorted(entry.name for entry in directory.iterdir())


def test_replaced_version_is_retained_for_rollback(spark, tmp_path):
    for number in (1, 2):
        publish_csv(version(spark, number), str(tmp_path / "mart"))
    assert read_csv_lines(tmp_path / "mart") == ["version", "2"]
    [backup_path] = (tmp_path / "_replaced" / "mart").iterdir()
    assert read_csv_lines(backup_path) == ["version", "1"]
    assert list_entry_names(tmp_path) == ["_replaced", "mart"]


def test_failed_write_preserves_previous_version_and_cleans_up(spark, tmp_path):
    publish_csv(version(spark, 1), str(tmp_path / "mart"))
    failing_df = spark.range(4).selectExpr(
        "IF(id = 3, raise_error('disk full'), id) AS version"
    )
    with pytest.raises(PySparkException, match="disk full"):
        publish_csv(failing_df, str(tmp_path / "mart"))
    assert read_csv_lines(tmp_path / "mart") == ["version", "1"]
    assert list_entry_names(tmp_path) == ["mart"]


def test_publishing_to_locked_mart_uses_unique_fallback_names(spark, tmp_path):
    target = publish_csv(version(spark, 1), str(tmp_path / "mart"))
    with hold(target):
        fallback_names = [
            publish_csv(version(spark, number), target.path).name for number in (2, 3)
        ]
    assert list_entry_names(tmp_path) == ["mart", *fallback_names]
    assert [
        read_csv_lines(tmp_path / name)[1] for name in ("mart", *fallback_names)
    ] == ["1", "2", "3"]
    assert publish_csv(version(spark, 4), target.path) == target


def test_publish_rolls_back_when_move_is_denied(spark, tmp_path, monkeypatch):
    publish_csv(version(spark, 1), str(tmp_path / "mart"))
    original_move = Location.move_to

    def deny_staged_move(source, target):
        if source.name.startswith("_draft") and target.name == "mart":
            raise MoveDeniedError("refused")
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", deny_staged_move)
    fallback = publish_csv(version(spark, 2), str(tmp_path / "mart"))
    assert read_csv_lines(tmp_path / "mart") == ["version", "1"]
    assert read_csv_lines(tmp_path / fallback.name) == ["version", "2"]


@pytest.mark.parametrize("one_file", [True, False], ids=["file", "folder"])
@pytest.mark.parametrize("mishap", [None, MoveDeniedError, KeyboardInterrupt])
def test_mart_stays_readable_during_publish(
    spark, tmp_path, monkeypatch, one_file, mishap
):
    path = str(tmp_path / "mart.csv")
    versions_read = []
    publish_csv(version(spark, 1), path, one_file)

    def record_version():
        versions_read.extend(
            row.version for row in read_csv(spark, path, "version int").collect()
        )
        assert (
            not one_file or Path(path).read_text() == f"version\n{versions_read[-1]}\n"
        )

    def instrument_move(original_move):
        def record_and_move(source, target):
            record_version()
            if mishap and target.path == path and "_replaced" not in source.path:
                raise mishap("made up for the test")
            original_move(source, target)

        return record_and_move

    with monkeypatch.context() as patched, suppress(KeyboardInterrupt):
        patched.setattr(Location, "move_to", instrument_move(Location.move_to))
        patched.setattr(Location, "move_over", instrument_move(Location.move_over))
        publish_csv(version(spark, 2), path, one_file)
    record_version()
    assert len(versions_read) > 2 and versions_read == [1] * (
        len(versions_read) - 1
    ) + [1 if mishap else 2]
    publish_csv(version(spark, 3), path, one_file)
    assert read_csv_lines(Path(path)) == ["version", "3"]


def test_successful_publish_cleans_up_orphaned_staging_files(spark, tmp_path):
    path = str(tmp_path / "mart.csv")
    stage_csv(version(spark, 1), path, one_file=True)
    with pytest.raises(NoGamesError):
        publish_dashboard(clean_export(export(spark)), str(tmp_path))
    publish_csv(version(spark, 2), path, one_file=True)
    assert list_entry_names(tmp_path) == ["_replaced", "mart.csv"]


def test_fallback_query_lists_both_versions(spark, small_data):
    result_df = sink_mart_fallback(spark, small_data)
    names = dict(collect_rows(result_df.select("place", "published_name")))
    assert names["target"] == "q1_pricing_by_season.csv"
    assert re.fullmatch(r"q1_pricing_by_season_\d{8}_\d{6}\.csv", names["fallback"])
    expected = [
        (destination, *row.values())
        for destination, table in (("target", "games_raw"), ("fallback", "games_next"))
        for row in run_sql_definition("season_prices_of", small_data, table)
    ]
    assert_same_rows(result_df.drop("published_name"), expected)


def test_loading_raises_descriptive_errors(spark, tmp_path):
    with pytest.raises(MissingTableError, match="nowhere"):
        load_clean_table(spark, str(tmp_path / "nowhere"))
    # Simulate a corrupt Parquet file.
    (tmp_path / "broken.parquet").write_text("this is no Parquet file")
    with pytest.raises(UnreadableTableError, match="broken"):
        load_clean_table(spark, str(tmp_path / "broken.parquet"))
    (tmp_path / "games_raw.parquet").write_text("nor is this")
    with pytest.raises(UnreadableTableError, match="games_raw"):
        read_games(spark, str(tmp_path))
    (tmp_path / "partial.csv").write_text(" Name ,IsFree\nNA, YES\n")
    with pytest.raises(MissingColumnsError, match="Genres, Price"):
        load_clean_table(
            spark, str(tmp_path / "partial.csv"), ["Name", "Price", "Genres"]
        )
    assert collect_rows(
        search(load_clean_table(spark, str(tmp_path / "partial.csv")))
    ) == [("NA", True)]


def test_csv_export_preserves_formatting_and_row_order(spark, as_if_large, tmp_path):
    names = ['Z "1"', *(f"Game {number}" for number in range(30, 0, -1))]
    export_dir = tmp_path / "new" / "hand_off"
    export_csv(
        clean_export(export(spark, *((name, "Oct 2008") for name in names))),
        str(export_dir),
    )
    assert len(list(export_dir.glob("part-*"))) > 1
    expected_line = (
        '"Z ""1""",Oct 2008,5.0,Unknown,Unknown,Unknown,0,0,False,2008.0,10.0,Fall,0,'
    )
    assert read_csv_lines(export_dir)[1] == expected_line
    assert [
        row.Name for row in search(load_clean_table(spark, str(export_dir))).collect()
    ] == names


def test_crashed_refresh_resumes_without_rewriting_completed_outputs(
    spark, tmp_path, monkeypatch
):
    games_df = clean_export(export(spark, ("A", "2020")))
    original_publish = StagedOutput.publish

    def crash_on_third_mart(staged):
        if staged.target.name == "q2_reviews_features":
            raise ConnectionError("the cluster went away")
        original_publish(staged)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(StagedOutput, "publish", crash_on_third_mart)
        patched.setattr(StagedOutput, "discard", lambda staged: None)
        Refresh(spark, str(tmp_path), "night").run(lambda: games_df)
    completed = ["games_clean", "q1_pricing_by_month.csv", "q1_pricing_by_season.csv"]
    assert [
        name for name in list_entry_names(tmp_path) if name[0] not in "_."
    ] == completed
    mtimes_before = [get_file_mtimes(tmp_path / name) for name in completed]

    outputs_df = Refresh(spark, str(tmp_path), "night").run(
        lambda: pytest.fail("cleaned again")
    )
    run_by_output = dict(
        collect_rows(outputs_df.select("output_name", "published_by_run"))
    )
    assert run_by_output == {mart.name: 2 for mart in ALL_MARTS} | {
        Path(name).stem: 1 for name in completed
    }
    assert [get_file_mtimes(tmp_path / name) for name in completed] == mtimes_before

    assert Refresh(spark, str(tmp_path), "night").run_no == 3
    assert Refresh(spark, str(tmp_path), "next night").run_no == 1
    assert (
        Refresh(spark, str(tmp_path), "night", MartSettings(paid_only=False)).run_no
        == 1
    )


def test_reload_years_overwrites_or_clears_only_requested_partitions(spark, tmp_path):
    table_path = tmp_path / "games"
    initial_df = export(
        spark, ("Old", "2020"), ("Gone", "2021"), ("Stale", "2022"), ("Undated", "")
    )
    reloads.store_by_year(clean_export(initial_df), str(table_path))
    mtimes_before = get_file_mtimes(table_path / "ReleaseYear=2020")
    reload_df = clean_export(
        export(spark, ("Ignored", "2020"), ("Fresh", "2022"), ("Old", "2023"))
    )
    for _ in range(2):
        games_df = reloads.reload_years(reload_df, str(table_path), [2021, 2022, 2023])
        expected = [("Old", 2020), ("Fresh", 2022), ("Old", 2023), ("Undated", None)]
        assert_same_rows(games_df.select("Name", "ReleaseYear"), expected)
    assert get_file_mtimes(table_path / "ReleaseYear=2020") == mtimes_before


def test_export_missing_required_column_is_rejected(spark, tmp_path):
    export(spark, ("A", "2020")).drop("price").write.parquet(str(tmp_path / "export"))
    with pytest.raises(MissingColumnsError, match="price"):
        reloads.read_numbered_export(spark, str(tmp_path / "export"), 2)


def test_batch_writes_are_idempotent_before_and_after_compaction(spark, tmp_path):
    def open_table():
        return BatchedTable(
            spark, str(tmp_path), lambda df: aggregate(df, [], "sum(n) AS n"), 2
        )

    for batch_no in (0, 0, 2, 1, 1, 3, 0):
        open_table().add(batch_no, spark.sql(f"SELECT {10**batch_no}L AS n"))
    assert collect_rows(open_table().read()) == [(1111,)]
    input_dirs = {Path(file).parent.name for file in open_table().read().inputFiles()}
    assert input_dirs == {"_through=2", "batch=3"}


def count_scanned_and_shuffled_rows(spark, action):
    """Run ``action`` and return its input and shuffle write record counts across all stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in {n for job in jobs for n in job.stageIds}
    ]
    return sum(s.inputRecords() for s in stages), sum(
        s.shuffleWriteRecords() for s in stages
    )


def test_small_upsert_avoids_full_table_scan_and_shuffle(spark, tmp_path):
    def make_games(ids_df, row_id):
        return ids_df.selectExpr("'It\\'s ' || id AS Name", f"{row_id}L AS row_id")

    table = BatchedTable(spark, str(tmp_path), first_per_name, key="Name")
    changes = []
    table.add(0, make_games(spark.range(600_000), 5))
    batch_df = make_games(spark.range(0, 600_000, 50_000), 1)
    scanned, shuffled = count_scanned_and_shuffled_rows(
        spark,
        lambda: upsert_batch(
            table, 1, batch_df, lambda _, df: changes.extend(collect_rows(df))
        ),
    )
    assert sorted(change[1:] for change in changes) == [(1, 1)] * 12 + [(5, -1)] * 12
    assert scanned < 30_000 and shuffled < 200

    totals_df = table.read().selectExpr("count(*)", "sum(row_id)")
    assert count_scanned_and_shuffled_rows(spark, totals_df.collect)[1] < 200
    assert collect_rows(totals_df) == [(600_000, 5 * 600_000 - 4 * 12)]


def test_late_updates_do_not_overwrite_newer_rows_or_undo_deletes(spark, tmp_path):
    def make_updates(*rows):
        fields = ("update_id", "app_id", "observed_at", "game_name", "delisted")
        return make_df(
            spark, "listing_updates", [dict(zip(fields, row)) for row in rows]
        )

    catalogue = ListingCatalogue(spark, str(tmp_path), compact_after=2)
    catalogue.load(clean_listings(export(spark, ("A", ""), ("B", ""), ("C", ""))))
    catalogue.merge(
        1, make_updates((10, 1, at(5), "A new", False), (11, 2, at(5), None, True))
    )
    late_df = make_updates(
        (12, 1, at(1), "A old"), (13, 2, at(1), "B old"), (14, 4, at(1), "D")
    )
    catalogue.merge(2, late_df)
    catalogue.merge(3, late_df)
    catalogue.merge(2, late_df.repartition(3))
    with pytest.raises(BatchConflictError, match="Batch 1"):
        catalogue.merge(1, late_df)
    active_df = catalogue.read().select("app_id", "update_id", "Name", "Price")
    assert_same_rows(
        active_df, [(1, 10, "A new", None), (3, None, "C", 5.0), (4, 14, "D", None)]
    )


def test_retracted_games_are_fully_removed_from_totals(spark, tmp_path):
    games_df = make_df(
        spark, "Genres string, Price double", [("A", 0.1), ("A,B", 1e11)]
    )
    totals = GenreTotals(spark, str(tmp_path))
    totals.apply(0, games_df.withColumn("sign", lit(1)))
    totals.apply(1, games_df.filter("Price > 1").withColumn("sign", lit(-1)))
    assert collect_rows(totals.read()) == [("A", 1, 0, 0, 0.0, 0.1)]
