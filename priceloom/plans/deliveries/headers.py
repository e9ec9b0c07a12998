"""Map CSV headers to catalogue columns and their field positions."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, from_json, lit, transform, try_element_at

from priceloom.schema import CATALOGUE_COLUMNS, HEADER_ALIASES, Aliases

# Shift detection only runs on files that have all three of these headers, matched exactly. The
# repair also populates the owners column, creating it if the file lacks one.
ID_HEADER = "AppID"
SHIFT_HEADERS = (ID_HEADER, "Name", "Release date")
OWNERS_HEADER = "Estimated owners"

_CATALOGUE_ARRAY_SQL = f"array{CATALOGUE_COLUMNS}"


def with_canonical_names(
    files: DataFrame, aliases: Aliases = HEADER_ALIASES
) -> DataFrame:
    """Add ``names``: the header with each known alias replaced by its catalogue column name."""
    alias_map = from_json(lit(json.dumps(dict(aliases))), "map<string, string>")
    names = transform(
        "header", lambda name: coalesce(try_element_at(alias_map, name), name)
    )
    return files.withColumn("names", names)


def with_header_layout(
    files: DataFrame, aliases: Aliases = HEADER_ALIASES
) -> DataFrame:
    """Add the header metadata needed to parse records, computed once per file.

    ``<column>_at`` is the zero-based field index of a catalogue or ID column, or null if absent.
    """
    added_columns_sql = f"IF(array_contains(header, '{OWNERS_HEADER}'), array(), array('EstimatedOwners'))"
    return with_canonical_names(files, aliases).selectExpr(
        "*",
        *(
            f"int(nullif(array_position(names, '{column}'), 0)) - 1 + surplus AS {column}_at"
            for column in (ID_HEADER, *CATALOGUE_COLUMNS)
        ),
        f"size(array_except(array{SHIFT_HEADERS}, header)) = 0 AS testable",
        f"array_except({_CATALOGUE_ARRAY_SQL}, names) AS missing_columns",
        f"{_duplicate_columns_sql('names')} AS conflicts",
        f"{_duplicate_columns_sql(f'names || {added_columns_sql}')} AS conflicts_if_shifted",
    )


def build_header_map(files: DataFrame) -> DataFrame:
    """Return one row per header field with its canonical name and ``kept``/``conflict`` flags."""
    columns = with_canonical_names(files).selectExpr(
        "file_id",
        f"{_duplicate_columns_sql('names')} AS conflicts",
        "posexplode(arrays_zip(header, names)) AS (position, field)",
    )
    return columns.selectExpr(
        "file_id",
        "position + 1 AS column_no",
        "field.header AS header",
        "field.names AS canonical",
        f"array_contains({_CATALOGUE_ARRAY_SQL}, field.names) AS kept",
        "array_contains(conflicts, field.names) AS conflict",
    )


def _duplicate_columns_sql(names: str) -> str:
    """Build SQL that lists the catalogue columns occurring more than once in an array of names."""
    return f"filter({_CATALOGUE_ARRAY_SQL}, c -> size({names}) - size(array_remove({names}, c)) > 1)"
