"""Test the streaming jobs with out-of-order data, duplicate deliveries and crashes."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from priceloom.errors import MissingCheckpointError
from priceloom.operators.joins import BROADCAST_BYTES_SETTING
from priceloom.plans.catalogue.cleaning import clean_listings
from priceloom.plans.catalogue.storage import load_clean_table
from priceloom.session import session_settings
from priceloom.sources.batches import BatchedTable
from priceloom.sources.tables import read_export
from priceloom.streaming.catalogue import ExportIngestion, PricingMart
from priceloom.streaming.job import STATE_SETTINGS
from priceloom.streaming.listings import CleanUpdates, GenreFreeShare, LatestListings
from priceloom.streaming.prices import DailyPriceStats, PriceDropAlerts
from priceloom.streaming.repeats import deduplicate_stream
from tests.helpers import assert_matches_definition, run_sql_definition, collect_rows


@pytest.fixture
def run_with_crash(spark, awkward_data, tmp_path, monkeypatch):
    """Run a job over two overlapping files, crashing once after the second batch's first write."""

    def run(job_factory, table_name):
        source_dir = tmp_path / "source"
        source_dir.mkdir()
        rows = pq.read_table(f"{awkward_data}/{table_name}.parquet")
        pq.write_table(rows.slice(len(rows) * 2 // 5), source_dir / "first.parquet")
        pq.write_table(rows.slice(0, len(rows) // 2), source_dir / "second.parquet")

        def create_and_run_job():
            job = job_factory(spark, str(tmp_path / "output"))
            job.start(str(source_dir), bytes_per_batch=1).awaitTermination()
            return job

        def add_and_crash(table, batch_no, batch_df, original_add=BatchedTable.add):
            original_add(table, batch_no, batch_df)
            if batch_no == 1:
                raise ConnectionError("the cluster went away")

        with monkeypatch.context() as patched:
            patched.setattr(BatchedTable, "add", add_and_crash)
            with pytest.raises(StreamingQueryException, match="the cluster went away"):
                create_and_run_job()
        return create_and_run_job()

    return run


def test_export_ingestion(spark, run_with_crash, awkward_data):
    job = run_with_crash(ExportIngestion, "export_files")
    assert_matches_definition(job.result(), "stream_ingest_exports", awkward_data)
    assert (
        load_clean_table(spark, job.table.folder.path).count() == job.result().count()
    )
    files = run_sql_definition("export_intake_report", awkward_data)
    rejected_ids = {
        row.file_id for row in job.file_report.read().filter("rejected").collect()
    }
    assert rejected_ids == {
        row.file_id for row in job.rejected_files.read().collect() if row.csv_text
    }
    assert (
        rejected_ids
        == {file["file_id"] for file in files if file["status"] == "conflict"}
        != set()
    )


def test_pricing_mart(run_with_crash, awkward_data, tmp_path):
    job = run_with_crash(PricingMart, "games_raw")
    assert_matches_definition(job.result(), "stream_pricing_mart", awkward_data)
    assert (
        len(list(tmp_path.glob("output/_replaced/q1_pricing_by_month.csv/[0-9]*"))) == 1
    )


def test_clean_updates(spark, run_with_crash, awkward_data):
    job = run_with_crash(CleanUpdates, "listing_updates")
    assert_matches_definition(job.result(), "stream_clean_updates", awkward_data)
    rejected = collect_rows(job.quarantine.read().select("update_id", "reason"))
    assert {reason for _, reason in rejected} == {
        "no_app_id",
        "no_observed_at",
        "blank_name",
    }
    stored_ids = [row[0] for row in rejected + collect_rows(job.result())]
    source_ids = pq.read_table(f"{awkward_data}/listing_updates.parquet")[
        "update_id"
    ].to_pylist()
    assert sorted(stored_ids) == sorted(set(source_ids))
    assert [spark.conf.get(name, None) for name in STATE_SETTINGS] == [None] * len(
        STATE_SETTINGS
    )


def test_latest_listings(run_with_crash, awkward_data):
    job = run_with_crash(LatestListings, "listing_updates")
    assert_matches_definition(job.result(), "stream_latest_listings", awkward_data)


def test_daily_price_stats(run_with_crash, awkward_data):
    job = run_with_crash(DailyPriceStats, "listing_updates")
    assert_matches_definition(job.result(), "stream_daily_price_stats", awkward_data)
    late_ids = [
        update["update_id"]
        for update in run_sql_definition("updates", awkward_data)
        if not update["delisted"]
        and update["Price"] is not None
        and update["Price"] >= 0
        if (update["received_at"] - update["observed_at"]).total_seconds() > 72 * 3600
    ]
    assert (
        sorted(row.update_id for row in job.set_aside.read().collect())
        == sorted(late_ids)
        != []
    )


def test_price_drop_alerts_with_catalogue_too_large_to_broadcast(
    spark, run_with_crash, awkward_data
):
    job_factory = partial(
        PriceDropAlerts, catalogue=clean_listings(read_export(spark, awkward_data))
    )
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        job = run_with_crash(job_factory, "listing_updates")
    assert_matches_definition(job.result(), "stream_price_drop_alerts", awkward_data)


def test_genre_free_share(run_with_crash, awkward_data):
    job = run_with_crash(GenreFreeShare, "listing_updates")
    assert_matches_definition(job.result(), "stream_genre_free_share", awkward_data)


def test_hot_key_duplicates_are_dropped_before_state_store(spark, tmp_path):
    spark.range(30_000).selectExpr("least(id, 9) AS id").write.parquet(
        str(tmp_path / "source")
    )
    stream_df = spark.readStream.schema("id bigint").parquet(str(tmp_path / "source"))
    writer = (
        deduplicate_stream(stream_df, ["id"])
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    [state_operator] = query.lastProgress.stateOperators
    assert state_operator.numRowsTotal == 10
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_start_fails_when_output_exists_without_checkpoint(spark, tmp_path):
    job = CleanUpdates(spark, str(tmp_path))
    job.table.add(0, spark.range(1))
    with pytest.raises(MissingCheckpointError):
        job.start(str(tmp_path / "source"))
