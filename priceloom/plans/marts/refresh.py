"""Resumable full refresh of the clean table and all marts.

Each output has a manifest that identifies the refresh and the run that published it. A directory's
manifest is written to its staging directory, so a single rename commits it with the data. A file's
manifest is a sidecar holding a copy of its content, so it is only valid once the file is published.
In both cases, publishing an output and marking it complete happen atomically.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from priceloom.operators.tables import union_all
from priceloom.plans.catalogue.storage import CLEAN_TABLE, store_games
from priceloom.plans.marts.builders import (
    ALL_MARTS,
    Mart,
    MartSettings,
    PublishedMart,
    publish_marts,
)
from priceloom.sources.locations import Location
from priceloom.sources.publishing import StagedOutput, publish_text
from priceloom.sources.tables import read_table

MANIFEST_FILE = "_receipt.json"

logger = logging.getLogger(__name__)


class Refresh:
    """A single run of a refresh that writes to ``output_dir``.

    Rerunning with the same ``refresh_id`` and settings resumes the refresh and skips completed
    outputs. Without an id, everything is rebuilt.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        refresh_id: str | None = None,
        settings: MartSettings = MartSettings(),
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, output_dir)
        self.settings = settings
        self.refresh_id = refresh_id or uuid.uuid4().hex
        self._identity = {"id": self.refresh_id, **asdict(settings)}
        self._finished = self._finished_outputs()
        self.run_no = 1 + max(self._finished.values(), default=0)
        logger.info("Run %d of refresh %s", self.run_no, self.refresh_id)

    def run(self, load_clean_games: Callable[[], DataFrame]) -> DataFrame:
        """Publish all pending outputs, then read back one summary row per output.

        ``load_clean_games`` is only called if this refresh has not yet written the clean table.
        ``published_as`` is a timestamped fallback name if a mart could not be overwritten.
        """
        games = self.store_clean_table(load_clean_games)
        clean_counts = games.selectExpr("count(*) AS row_count", "count(*) AS games")
        outputs = [(CLEAN_TABLE, CLEAN_TABLE, clean_counts)]
        outputs += [
            (m.mart.name, m.location.name, m.contents()) for m in self.publish(games)
        ]
        return union_all(
            counts.select(
                lit(name).alias("output_name"),
                lit(self._finished.get(name, self.run_no)).alias("published_by_run"),
                "row_count",
                "games",
                lit(published_as).alias("published_as"),
            )
            for name, published_as, counts in outputs
        )

    def store_clean_table(self, load_clean_games: Callable[[], DataFrame]) -> DataFrame:
        """Return the clean table snapshot shared by this refresh's marts, writing it if needed."""
        target = self.folder / CLEAN_TABLE
        if CLEAN_TABLE not in self._finished:
            return store_games(load_clean_games(), target.path, self._sign)
        return read_table(self.spark, target.path)

    def publish(
        self, games: DataFrame, marts: Sequence[Mart] = ALL_MARTS
    ) -> list[PublishedMart]:
        """Publish the pending ``marts`` and return them along with those already completed."""
        completed = [
            PublishedMart(
                mart,
                mart.location(self.folder),
                mart.build(games, self.settings).schema,
            )
            for mart in marts
            if mart.name in self._finished
        ]
        pending = [mart for mart in marts if mart.name not in self._finished]
        return completed + publish_marts(
            games, self.folder.path, pending, self.settings, self._sign
        )

    def draft(self, games: DataFrame, mart: Mart) -> StagedOutput:
        """Stage a mart and write its manifest. The caller is responsible for publishing it."""
        staged = mart.draft(mart.build(games, self.settings), self.folder)
        self._sign(staged)
        return staged

    def _sign(self, staged: StagedOutput) -> None:
        manifest = {"refresh": self._identity, "run": self.run_no}
        if _is_file(staged.target):
            manifest["content"] = staged.version.read_text()
            publish_text(_get_manifest_path(staged.target), json.dumps(manifest))
        else:
            (staged.folder / MANIFEST_FILE).write_text(json.dumps(manifest))

    def _finished_outputs(self) -> dict[str, int]:
        """Map each output published by an earlier run of this refresh to that run's number."""
        completed = {}
        mart_locations = {mart.name: mart.location(self.folder) for mart in ALL_MARTS}
        for name, output in {
            CLEAN_TABLE: self.folder / CLEAN_TABLE,
            **mart_locations,
        }.items():
            manifest = _read_valid_manifest(output)
            if manifest.get("refresh") == self._identity:
                completed[name] = manifest["run"]
        # Marts only count as complete while the clean table they were built from still exists.
        return completed if CLEAN_TABLE in completed else {}


def _is_file(output: Location) -> bool:
    return output.path.endswith(".csv")


def _get_manifest_path(output: Location) -> Location:
    return (
        output.parent / f"_{output.name}{MANIFEST_FILE}"
        if _is_file(output)
        else output / MANIFEST_FILE
    )


def _read_valid_manifest(output: Location) -> dict:
    """Return the manifest for ``output``, or an empty dict if it is missing or stale."""
    try:
        manifest = json.loads(_get_manifest_path(output).read_text())
        return (
            {}
            if _is_file(output) and manifest["content"] != output.read_text()
            else manifest
        )
    except FileNotFoundError:
        return {}
