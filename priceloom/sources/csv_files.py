"""Readers for delivered CSV files in a table or a folder, each parsed with its own header.

The first record of a file is its header. If the first data record has more fields than the header,
that many leading fields of every record are ``surplus``: row labels that belong to no column.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    expr,
    get,
    octet_length,
    transform,
)

from priceloom.errors import MissingTableError
from priceloom.functions.csv_text import (
    first_record,
    split_fields,
    split_records,
    unquote,
)
from priceloom.functions.text import trim
from priceloom.operators.joins import join_lookup
from priceloom.operators.running import OrderedGroups
from priceloom.operators.tables import aggregate
from priceloom.sources.csv_lines import assemble_records
from priceloom.sources.csv_tables import file_position
from priceloom.sources.tables import opening
from priceloom.sources.workspace import materialize_as_table

# A file up to this size is read by one task; a larger one is read in splits.
WHOLE_FILE_BYTES = 64 * 1024**2
# A file up to this size is also parsed by that task; larger files are repartitioned by record first.
PARSE_IN_PLACE_BYTES = 4 * 1024**2

# Adds columns to a DataFrame with one row per file, typically derived from its ``header``.
PerFileTransform = Callable[[DataFrame], DataFrame]


class CsvFiles(ABC):
    """A set of CSV files."""

    @abstractmethod
    def files(self) -> DataFrame:
        """Return each ``file_id``, ``file_name``, ``received_at`` and trimmed ``header``, if any."""

    @abstractmethod
    def content_keys(self) -> DataFrame:
        """Return each file's ``file_id``, ``received_at`` and content hash (``content_key``)."""

    @abstractmethod
    def record_texts(self, file_transform: PerFileTransform) -> DataFrame:
        """Return each data record's ``record_no`` and ``text``, with its file-level columns."""

    def records(
        self, file_transform: PerFileTransform = lambda files: files
    ) -> DataFrame:
        """Return one row per data record, with a 1-based ``record_no`` and its file-level columns.

        ``fields`` holds all of the record's fields, still quoted. ``missing_fields`` counts the
        fields missing relative to the header, and is negative if the record has too many.
        """
        # The explode blocks predicate pushdown, so filters on the fields don't re-split the record.
        fields = explode(array(split_fields(col("text"))))
        return (
            self.record_texts(file_transform)
            .withColumn("fields", fields)
            .selectExpr("*", "width + surplus - size(fields) AS missing_fields")
        )

    def field_values(self) -> DataFrame:
        """Return records as header-aligned string arrays; pad short records and drop long ones."""
        padded = expr(
            "slice(fields || array_repeat('', missing_fields), surplus + 1, width)"
        )
        return (
            self.records()
            .filter("missing_fields >= 0")
            .select(
                "file_id", "record_no", transform(padded, unquote).alias("field_values")
            )
        )


class CsvTexts(CsvFiles):
    """CSV files stored one per row: ``file_id``, ``file_name``, ``received_at``, ``csv_text``."""

    def __init__(
        self, table: DataFrame, in_place_bytes: int = PARSE_IN_PLACE_BYTES
    ) -> None:
        self._table = table
        self._is_oversized = octet_length("csv_text") > in_place_bytes

    def files(self) -> DataFrame:
        header = _parse_header(first_record(col("csv_text")))
        return self._table.withColumn("header", header).drop("csv_text")

    def content_keys(self) -> DataFrame:
        return self._table.selectExpr(
            "file_id", "received_at", "sha2(csv_text, 256) content_key"
        )

    def record_texts(self, file_transform: PerFileTransform) -> DataFrame:
        oversized_df = self._table.filter(self._is_oversized)
        if oversized_df.isEmpty():
            return _explode_records(self._table, file_transform)
        repartitioned_df = _explode_records(oversized_df, file_transform).repartition(
            "file_id", "record_no"
        )
        return _explode_records(
            self._table.filter(~self._is_oversized), file_transform
        ).unionByName(repartitioned_df)


class CsvFolder(CsvFiles):
    """UTF-8 ``*.csv`` files of any size, discovered recursively from a path.

    Files are numbered from 1 in path order, and ``received_at`` is their modification time.
    Zero-byte files are not listed.
    """

    def __init__(
        self, spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
    ) -> None:
        self._spark, self._path = spark, path
        self._is_large = f"_metadata.file_size > {whole_file_bytes}"
        with opening(spark, path):
            binary_files = self._reader().format("binaryFile").load(path)
        self._listing = self._numbered(binary_files)
        file_count, self._has_large_files = self._listing.selectExpr(
            "count(*)", "any(is_large)"
        ).first()
        if not file_count:
            raise MissingTableError(f"There are no CSV files at {path}")
        file_contents = binary_files.filter(f"NOT {self._is_large}").selectExpr(
            "_metadata.file_path AS file_name", "string(content) AS csv_text"
        )
        self._small = CsvTexts(
            file_contents.join(self._listing.drop("is_large"), "file_name")
        )

    def files(self) -> DataFrame:
        small_files = self._small.files()
        if not self._has_large_files:
            return small_files
        return small_files.unionByName(self._large_files().select(*small_files.columns))

    def content_keys(self) -> DataFrame:
        # Hash the numbered lines so that one digest works for files of any size. Include the file
        # size to detect a byte-order mark or trailing newline, which the lines alone don't show.
        lines = (
            self._reader()
            .text(self._path, lineSep="\n")
            .withColumn("at", file_position())
        )
        hashed_df = lines.selectExpr(
            "at.*", "_metadata.file_size size", "unhex(md5(value)) line"
        )
        numbered_df = OrderedGroups.of(hashed_df, ["file"], ["split", "row"]).running(
            {"line_no": "1"}
        )
        hash_exprs = (
            f"hex(bit_xor(xxhash64({salt}, line_no, line)))" for salt in (0, 1)
        )
        digest_sql = (
            f"concat_ws('-', max(size), {', '.join(hash_exprs)}) AS content_key"
        )
        digests = aggregate(numbered_df, ["file"], digest_sql).withColumnRenamed(
            "file", "file_name"
        )
        return self._listing.join(digests, "file_name", "left").select(
            "file_id", "received_at", "content_key"
        )

    def record_texts(self, file_transform: PerFileTransform) -> DataFrame:
        small_file_records = self._small.record_texts(file_transform)
        if not self._has_large_files:
            return small_file_records
        data_records = self._large_records.filter("record_no > 0")
        large_file_records = join_lookup(
            data_records, file_transform(self._large_files()), ["file_name"]
        )
        return small_file_records.unionByName(large_file_records)

    def _reader(self) -> DataFrameReader:
        return self._spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]"
        )

    def _numbered(self, binary_files: DataFrame) -> DataFrame:
        """Assign file ids and materialize the listing so Spark has size statistics for joins."""
        listing = binary_files.selectExpr(
            "_metadata.file_path AS file_name",
            "modificationTime AS received_at",
            f"{self._is_large} AS is_large",
        )
        indexed_df = OrderedGroups.of(listing, [], ["file_name"]).running(
            sum_before={"earlier": "1"}
        )
        numbered_df = indexed_df.selectExpr("earlier + 1 AS file_id", *listing.columns)
        return materialize_as_table(numbered_df)

    @cached_property
    def _large_records(self) -> DataFrame:
        lines = self._reader().text(self._path, lineSep="\n")
        return assemble_records(lines.filter(self._is_large))

    def _large_files(self) -> DataFrame:
        leading_records = aggregate(
            self._large_records.filter("record_no <= 1"),
            ["file_name"],
            "max(text) FILTER (WHERE record_no = 0) AS _head",
            "max(text) FILTER (WHERE record_no = 1) AS _first",
        )
        large_files = self._listing.filter("is_large").join(
            leading_records, "file_name", "left"
        )
        with_header_df = _with_header(large_files, col("_head"), col("_first"))
        return with_header_df.drop("_head", "_first", "is_large")


def _explode_records(files: DataFrame, file_transform: PerFileTransform) -> DataFrame:
    split_df = files.withColumn("_records", split_records(col("csv_text"))).drop(
        "csv_text"
    )
    return (
        file_transform(_with_header(split_df, get("_records", 0), get("_records", 1)))
        .selectExpr("*", "posexplode_outer(_records) AS (_at, text)")
        .filter("_at > 0")
        .selectExpr("* EXCEPT (_records, _at)", "bigint(_at) AS record_no")
    )


def _parse_header(header: Column) -> Column:
    return transform(split_fields(header), lambda field: trim(unquote(field)))


def _with_header(
    files: DataFrame, header: Column, first_data_record: Column
) -> DataFrame:
    parsed_df = files.withColumns(
        {
            "header": _parse_header(header),
            "_first_width": array_size(split_fields(first_data_record)),
        }
    )
    # Both counts must be non-nullable, or Spark infers a null check that splits each file again.
    return parsed_df.selectExpr(
        "* EXCEPT (_first_width)",
        "coalesce(array_size(header), 0) AS width",
        "greatest(_first_width - array_size(header), 0) AS surplus",
    )
