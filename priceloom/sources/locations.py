"""File system operations on any Hadoop-compatible storage configured for the Spark session."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from priceloom.errors import MoveDeniedError


def escape_glob(text: str) -> str:
    """Escape Hadoop glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", text)


@dataclass(frozen=True)
class Location:
    """A file or directory path, accessed through Hadoop so all executors resolve it identically."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self) -> JavaObject:
        """The Hadoop ``Path`` object for this location."""
        return self._hadoop("Path")(self.path)

    @cached_property
    def file_system(self) -> JavaObject:
        """The Hadoop ``FileSystem`` object for this location."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The final path component."""
        return self.hadoop_path.getName()

    @cached_property
    def parent(self) -> Location:
        """The parent directory."""
        return Location(self.spark, self._absolute().getParent().toString())

    def exists(self) -> bool:
        """Return whether the file or directory exists."""
        return self.file_system.exists(self.hadoop_path)

    def contains(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches the glob pattern."""
        glob_location = Location(self.spark, escape_glob(self.path)) / pattern
        return bool(self.file_system.globStatus(glob_location.hadoop_path))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist, or Hadoop would nest the directories."""
        if target.exists():
            raise MoveDeniedError(f"{target.path} already exists")
        move_error = MoveDeniedError(
            f"The file system refused to move {self.path} to {target.path}"
        )
        try:
            self.file_system.mkdirs(target.parent.hadoop_path)
            moved = self.file_system.rename(self.hadoop_path, target.hadoop_path)
        except Py4JJavaError as error:
            raise move_error from error
        if not moved:
            raise move_error

    def move_over(self, target: Location) -> None:
        """Atomically rename this file to ``target``, overwriting any existing file."""
        source = self._absolute()
        destination = target._absolute()
        try:
            if source.toUri().getScheme() == "file":
                # Hadoop's local file system deletes the target first, which is not atomic.
                os.replace(source.toUri().getPath(), destination.toUri().getPath())
                return
            rename_enum = self._hadoop("Options$Rename")
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            hadoop_conf = self.file_system.getConf()
            file_context = self._hadoop("FileContext").getFileContext(
                source.toUri(), hadoop_conf
            )
            file_context.rename(source, destination, options)
        except (OSError, Py4JJavaError) as error:
            raise MoveDeniedError(
                f"The file system refused to replace {target.path}"
            ) from error

    def copy_to(self, target: Location) -> None:
        """Copy this small text file to ``target``, which must not exist."""
        try:
            target.write_text(self.read_text())
        except (OSError, Py4JJavaError) as error:
            raise MoveDeniedError(
                f"The file system refused to copy {self.path}"
            ) from error

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self.file_system.create(self.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small text file into a string."""
        try:
            stream = self.file_system.open(self.hadoop_path)
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                == "FileNotFoundException"
            ):
                raise FileNotFoundError(self.path) from error
            raise
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def last_bytes(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` bytes from the end of the file."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            stream.seek(max(self.size() - num_bytes, 0))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def _absolute(self) -> JavaObject:
        return self.file_system.makeQualified(self.hadoop_path)

    def _hadoop(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")
