"""Staged publishing, so that readers never see a partial or missing output.

A new version is written to a hidden staging path next to its target. Files are then replaced with
an atomic rename. Directories cannot be replaced atomically, so during a swap a marker file points
readers to the previous version (:func:`resolve_read_location`). In both cases the previous version
is archived in ``_replaced/``, so a bad run can be rolled back.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import PurePosixPath

from priceloom.errors import MoveDeniedError
from priceloom.sources.locations import Location, escape_glob

ARCHIVE_FOLDER = "_replaced"
TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"

logger = logging.getLogger(__name__)


class StagedOutput:
    """A fully written ``version`` of the ``target`` directory, not yet visible to readers."""

    def __init__(self, target: Location, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a new staging path, cleaning up if it fails."""
        self.target = target
        self.version = self.folder = target.parent / f"_draft-{uuid.uuid4().hex}"
        try:
            write_fn(self.folder.path)
        except Exception:
            self.discard()
            raise

    def __enter__(self) -> StagedOutput:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete any remaining data staged by this instance."""
        self.version.file_system.delete(self.version.hadoop_path, True)

    def publish(self) -> None:
        """Replace the target, or raise :class:`MoveDeniedError` and leave it unchanged."""
        replace(self.target, self.version)

    def publish_or_keep(self) -> Location:
        """Replace the target, falling back to a timestamped sibling path if the move is denied."""
        try:
            self.publish()
            return self.target
        except MoveDeniedError as error:
            name = PurePosixPath(self.target.name)
            parent_dir = self.target.parent
            while (
                fallback := parent_dir / f"{name.stem}_{_utc_timestamp()}{name.suffix}"
            ).exists():
                time.sleep(0.2)
            self.version.move_to(fallback)
            logger.warning("%s. The new version was kept as %s", error, fallback.name)
            return fallback


class StagedFile(StagedOutput):
    """A staged single-file output, taken from the one part file that ``write_fn`` produces.

    The staging name depends only on the target, so the next run can find and archive a file left
    by an interrupted run. Assumes one writer per target at a time.
    """

    def __init__(self, target: Location, write_fn: Callable[[str], None]) -> None:
        super().__init__(target, write_fn)
        staged_file = target.parent / f".next.{target.name}"
        with self:
            if staged_file.exists():
                staged_file.move_to(
                    _archive_location(target, f"unpublished-{uuid.uuid4().hex}")
                )
            [part_name] = (
                name for name in self.folder.names() if name.startswith("part-")
            )
            (self.folder / part_name).move_over(staged_file)
        self.version = staged_file

    def publish(self) -> None:
        _raise_if_locked(self.target)
        if self.target.exists():
            self.target.copy_to(_archive_location(self.target))
        self.version.move_over(self.target)


def publish_text(target: Location, text: str) -> None:
    """Atomically create or replace a small text file."""
    with StagedOutput(
        target, lambda path: Location(target.spark, f"{path}/0").write_text(text)
    ) as staged:
        (staged.folder / "0").move_over(target)


def replace(target: Location, new_version: Location | None) -> None:
    """Archive ``target`` if it exists, then move ``new_version`` into place if one is given."""
    _raise_if_locked(target)
    if not target.exists():
        if new_version:
            new_version.move_to(target)
        return
    archived = _archive_location(target)
    marker = _swap_marker(target)
    publish_text(marker, archived.name)
    try:
        target.move_to(archived)
        if new_version:
            new_version.move_to(target)
    except MoveDeniedError:
        if not target.exists():
            archived.move_to(target)
        raise
    finally:
        if target.exists() or not new_version:
            marker.file_system.delete(marker.hadoop_path, False)


def resolve_read_location(target: Location) -> Location:
    """Return ``target``, or its archived version if a swap is in progress or was interrupted."""
    if target.exists():
        return target
    try:
        archived = _archive_location(target, _swap_marker(target).read_text())
    except FileNotFoundError:
        return target
    return archived if archived.exists() else target


@contextmanager
def hold(target: Location) -> Iterator[None]:
    """Hold a read lock on ``target`` so that it cannot be replaced during a long read."""
    lock_file = target.parent / f"{_lock_prefix(target)}{uuid.uuid4().hex}"
    lock_file.write_text(f"Held since {_utc_timestamp()} UTC\n")
    try:
        yield
    finally:
        lock_file.file_system.delete(lock_file.hadoop_path, False)


def _raise_if_locked(target: Location) -> None:
    if target.parent.contains(f"{escape_glob(_lock_prefix(target))}*"):
        raise MoveDeniedError(f"{target.path} is held by a reader")


def _swap_marker(target: Location) -> Location:
    return target.parent / f".replacing.{target.name}"


def _archive_location(target: Location, version: str | None = None) -> Location:
    """Return the archive location for ``version``, generating a new version name by default."""
    version = version or f"{_utc_timestamp()}-{uuid.uuid4().hex[:8]}"
    return target.parent / ARCHIVE_FOLDER / target.name / version


def _lock_prefix(target: Location) -> str:
    return f".hold.{target.name}."


def _utc_timestamp() -> str:
    return datetime.now(timezone.utc).strftime(TIMESTAMP_FORMAT)
