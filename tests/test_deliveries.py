"""Reading delivered CSV files. The broken files in here are made up for the tests."""

import csv
import io
import os
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from priceloom.errors import MissingTableError
from priceloom.plans.deliveries.ingestion import (
    DeliveryIngestor,
    ReadOptions,
    ingest,
    open_delivery,
)
from priceloom.plans.deliveries.queries import realign_all_columns
from priceloom.session import session_settings
from priceloom.sources.csv_files import CsvFolder, CsvTexts
from tests.awkward import BOM, EDGE_CASE_FILES
from tests.helpers import (
    assert_same_rows,
    at,
    run_sql_definition,
    make_df,
    get_physical_plan,
    collect_rows,
)


def delivered(spark, *texts):
    rows = [(n, f"{n}.csv", at(n), text) for n, text in enumerate(texts, start=1)]
    return CsvTexts(make_df(spark, "export_files", rows))


def make_random_csv(rng, num_records):
    """Return random three-field records containing special characters, and their CSV text."""
    fragments = ["a", " ", ",", '"', '""', "\n", "\r\n", "\\", "é", "NA"]
    rows = [
        ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(num_records)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(
        ["abc", *rows]
    )
    return rows, rng.choice(["", BOM]) + buffer.getvalue()


def test_csv_records_round_trip(spark):
    rng = Random(2)
    files = [make_random_csv(rng, 40) for _ in range(20)]
    expected = [
        (file_id, record_no, values)
        for file_id, (rows, _) in enumerate(files, start=1)
        for record_no, values in enumerate(rows, start=1)
    ]
    assert_same_rows(
        delivered(spark, *(text for _, text in files)).field_values(), expected
    )


def test_ragged_records(spark):
    ragged = 'a,b\n1,2\n\n3\n4,5,6\n7,8\n"cut,9\n10,11\n'
    labelled = "a,b\nlabel,1,2\nlabel,3\nlabel,4,5,6\n"
    expected = [
        (1, 1, ["1", "2"]),
        (1, 2, ["3", ""]),
        (1, 4, ["7", "8"]),
        (2, 1, ["1", "2"]),
        (2, 2, ["3", ""]),
    ]
    assert_same_rows(delivered(spark, ragged, labelled).field_values(), expected)


def test_large_fields_and_records_do_not_overflow_stack(spark):
    long_field = 'say "hi",\r\n' * 50_000
    quoted_field = '"' + long_field.replace('"', '""') + '"'
    wide_row = ",".join("x" * 20_000)
    records = delivered(
        spark, f"a\n{quoted_field}", f"{wide_row}\n{wide_row}"
    ).field_values()
    assert sorted(collect_rows(records)) == [
        (1, 1, [long_field]),
        (2, 1, ["x"] * 20_000),
    ]


@pytest.mark.parametrize("whole_file_bytes", [10**6, 20], ids=["whole", "in splits"])
def test_folder_source_matches_table_source(spark, tmp_path, whole_file_bytes):
    texts = [text for text in EDGE_CASE_FILES if text] + [
        make_random_csv(Random(4), 300)[1]
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i:02} export.csv").write_bytes(text.encode())
    (tmp_path / "notes.txt").write_text("a\nb\n")
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_split_settings):
        folder = CsvFolder(spark, str(tmp_path), whole_file_bytes)
        assert_same_rows(
            folder.field_values(), collect_rows(delivered(spark, *texts).field_values())
        )
        assert folder.files().count() == len(texts)


def test_content_keys_match_only_for_identical_files_regardless_of_splitting(
    spark, tmp_path
):
    text = "Name,Price\nAlpha,1\nBeta,22\n"
    near_duplicates = [
        text[:-1],
        text + "\n",
        BOM + text,
        text.replace("\n", "\r\n"),
        text + '"cut',
    ]
    for i, content in enumerate(
        [text, text, "Name,Price\nBeta,22\nAlpha,1\n", *near_duplicates]
    ):
        (tmp_path / f"{i} export.csv").write_bytes(content.encode())
    unsplit_keys, split_keys = (
        [
            row[2]
            for row in sorted(
                collect_rows(CsvFolder(spark, str(tmp_path), size).content_keys())
            )
        ]
        for size in (10**6, 10)
    )
    assert (
        unsplit_keys == split_keys
        and unsplit_keys[0] == unsplit_keys[1]
        and len(set(unsplit_keys)) == len(unsplit_keys) - 1
    )


def test_only_oversized_files_are_shuffled_before_parsing(spark):
    files = [(1, "a.csv", at(1), "a\n1\n"), (2, "b.csv", at(2), "a\n" + "2\n" * 50)]
    files_df = make_df(spark, "export_files", files)
    unshuffled_df = CsvTexts(files_df).field_values()
    shuffled_df = CsvTexts(files_df, in_place_bytes=20).field_values()
    assert "Exchange" not in get_physical_plan(
        unshuffled_df
    ) and "Exchange" in get_physical_plan(shuffled_df)
    assert_same_rows(shuffled_df, collect_rows(unshuffled_df))


def test_large_valid_file_is_distributed_across_partitions(spark, as_if_large):
    valid_csv = "Name,Price\n" + "".join(f"Game {i},5\n" for i in range(400))
    records = DeliveryIngestor(
        delivered(spark, valid_csv, "Name,Price,price\nA,1,1\n")
    ).records()
    partition_sizes = [
        count for _, count in records.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 250


def test_folder_ingestion_uses_arrival_order_and_reports_header_issues(
    spark, tmp_path, caplog
):
    files = {
        "in/a.csv": (300, "Name,Price\nAlpha,3\nBeta,3\n"),
        "in/b.csv": (100, "Name,Price,price\nAlpha,1,1\n"),
        "in/more/c.CSV": (200, "price, Name ,Genres\n2,Alpha,Puzzle\n"),
    }
    for name, (mtime, text) in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (mtime, mtime))

    games = ingest(open_delivery(spark, str(tmp_path / "in")), str(tmp_path))
    actual_df = games.select("file_id", "Name", "Price")
    assert_same_rows(actual_df, [(3, "Alpha", 2.0), (1, "Beta", 3.0)])
    assert "Rejected 1 files" in caplog.text
    report = spark.read.parquet(str(tmp_path / "file_report"))
    first, second, third = report.sort("file_id").collect()
    assert (second.rejected, second.conflicting_columns) == (True, ["Price"])
    assert "Genres" in first.missing_columns and "Genres" not in third.missing_columns


def test_missing_or_empty_folder_raises(spark, tmp_path):
    with pytest.raises(MissingTableError, match="no CSV files"):
        open_delivery(spark, str(tmp_path))
    with pytest.raises(MissingTableError, match="nowhere"):
        open_delivery(spark, str(tmp_path / "nowhere"))


def test_realignment_detects_column_shift_boundaries(spark):
    prefix = "AppID,Name,Release date,Estimated owners"
    suffix = "Genres,Publisher,Positive,Negative"
    files = [
        f"{prefix},Price,{suffix}\n1,A,2020,0 - 5,2.99,Puzzle,Fir,9,4\n",
        f"{prefix},Price,{suffix}\nA,2020,0 - 5,31,2.99,Puzzle,Fir,9,4\n",
        f"{prefix},PeakAge,Price,{suffix}\n1,A,2020,0 - 5,31,16,2.99,Puzzle,Fir,9,4\n",
        f"{prefix},Price,DiscountAdd-ons,{suffix}\n1,A,2020,0 - 5,2.99,70,3,Puzzle,Fir,9,4\n",
        f"{prefix},Price,{suffix},TagsNotes\n1,A,2020,0 - 5,2.99,Puzzle,Fir,9,4,cosy,none\n",
    ]
    ingestor = DeliveryIngestor(
        delivered(spark, *files), reading=ReadOptions(realign=True)
    )
    records = sorted(collect_rows(ingestor.records().drop("received_at")))
    expected = ("A", "2020", "2.99", "0 - 5", "Puzzle", "Fir", "9", "4")
    assert {row[2:-1] for row in records} == {expected}
    assert [row[-1] for row in records] == [
        "",
        "Name,ReleaseDate,EstimatedOwners",
        "Name,ReleaseDate,EstimatedOwners",
        "Name,ReleaseDate,Price,EstimatedOwners",
        "Name,ReleaseDate,Price,EstimatedOwners,Genres,Publisher,PositiveReviews,NegativeReviews",
    ]


def test_realignment_changes_only_reported_columns(spark, awkward_data, as_if_large):
    repaired = run_sql_definition("repair_and_conform_records", awkward_data)
    repaired_by_key = {
        (record["file_id"], record["record_no"]): record for record in repaired
    }
    realigned = realign_all_columns(spark, awkward_data).collect()
    assert sorted(row[:2] for row in realigned) == sorted(repaired_by_key)
    for row in realigned:
        changed = {
            column
            for column, value in repaired_by_key[row[:2]].items()
            if row[column] != value
        }
        assert not changed & {"Name", "ReleaseDate"}
        assert changed <= set(row.moved_columns.split(","))
