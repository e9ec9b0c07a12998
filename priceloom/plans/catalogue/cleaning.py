"""Cleaning rules: conform the schema, parse the values and deduplicate games."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, when, year

from priceloom.errors import ConflictingColumnsError
from priceloom.functions.audience import review_ratio, total_reviews
from priceloom.functions.dates import parse_date, season_of
from priceloom.functions.free_dates import parse_free_form_dates
from priceloom.functions.numbers import parse_count
from priceloom.functions.prices import is_free, parse_price
from priceloom.functions.text import is_blank, normalize, fill_unknown
from priceloom.operators.ranking import deduplicate_by_key
from priceloom.schema import (
    CATALOGUE_COLUMNS,
    HEADER_ALIASES,
    LISTING_FIELDS,
    Aliases,
    require_columns,
)

COLUMN_ALIASES = {**HEADER_ALIASES, **LISTING_FIELDS}

# Columns that can differ between two rows of one game; the other clean columns derive from these.
COMPARED_COLUMNS = tuple(column for column in CATALOGUE_COLUMNS if column != "Name")


def conform_to_catalogue(
    raw_df: DataFrame, keep: Sequence[str] = (), aliases: Aliases = COLUMN_ALIASES
) -> DataFrame:
    """Select the ``keep`` columns, plus the eight catalogue columns as non-null strings.

    Columns are matched by their trimmed name or one of its ``aliases``. Missing catalogue columns
    are filled with empty strings, and all other columns are dropped.
    """
    require_columns(raw_df, keep, "The export")
    headers = [aliases.get(header.strip(), header.strip()) for header in raw_df.columns]
    duplicates = [column for column in CATALOGUE_COLUMNS if headers.count(column) > 1]
    if duplicates:
        raise ConflictingColumnsError(
            f"The export has several columns for {', '.join(duplicates)}"
        )
    # Rename unused columns too: Spark is case-insensitive, so "name" would collide with "Name".
    selected = {*keep, *CATALOGUE_COLUMNS}
    renamed = raw_df.toDF(
        *(name if name in selected else f"_{i}" for i, name in enumerate(headers))
    )
    string_exprs = (
        (
            f"coalesce(string({column}), '') AS {column}"
            if column in headers
            else f"'' AS {column}"
        )
        for column in CATALOGUE_COLUMNS
    )
    return renamed.selectExpr(*keep, *string_exprs)


def clean_values(df: DataFrame) -> DataFrame:
    """Parse the eight catalogue columns and add the six derived ones. Others pass through."""
    for projection in _build_cleaning_rules():
        df = df.withColumns(projection)
    return df.drop("_day")


@cache
def _build_cleaning_rules() -> tuple[dict[str, Column], ...]:
    """Build three projections to apply in order. Cached, as building them takes many JVM calls."""
    positive = col("PositiveReviews")
    negative = col("NegativeReviews")
    price = col("Price")
    typed_columns = {
        "Name": normalize(col("Name")),
        "ReleaseDate": normalize(col("ReleaseDate")),
        "Price": parse_price(price),
        "EstimatedOwners": fill_unknown(normalize(col("EstimatedOwners"))),
        "Genres": fill_unknown(normalize(col("Genres"))),
        "Publisher": fill_unknown(normalize(col("Publisher"))),
        "PositiveReviews": parse_count(positive),
        "NegativeReviews": parse_count(negative),
    }
    date_columns = {"_day": parse_date(col("ReleaseDate"))}
    total = total_reviews(positive, negative)
    derived_columns = {
        "IsFree": is_free(price),
        "ReleaseYear": year("_day"),
        "ReleaseMonth": F.month("_day"),
        "ReleaseSeason": season_of(F.month("_day")),
        "TotalReviews": total,
        "ReviewRatio": review_ratio(positive, total),
    }
    return typed_columns, date_columns, derived_columns


def with_recovered_dates(games: DataFrame) -> DataFrame:
    """Derive the calendar columns from free-form dates too, flagging those as ``date_recovered``.

    A recovered date with only year precision, like ``Late 2026``, has a null month and season.
    """
    month = expr("IF(recovered AND date_precision = 'year', NULL, month(release_day))")
    calendar_columns = {
        "ReleaseYear": year("release_day"),
        "ReleaseMonth": month,
        "ReleaseSeason": season_of(month),
    }
    parsed = parse_free_form_dates(games, "ReleaseDate").withColumns(calendar_columns)
    return parsed.select(*games.columns, col("recovered").alias("date_recovered"))


def drop_blank_names(df: DataFrame) -> DataFrame:
    """Drop the records whose name is blank."""
    return df.filter(~is_blank(col("Name")))


def clean_records(
    df: DataFrame, order_by: Sequence[str], key: str = "Name"
) -> DataFrame:
    """Clean conformed records and keep the first record with a non-blank name per ``key``.

    Values are parsed before deduplication, so the shuffle carries numbers instead of strings and
    a caller's filters are not pushed below it, where they would parse every value a second time.
    """
    return deduplicate_by_key(clean_values(drop_blank_names(df)), [key], order_by)


def clean_export(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean a raw export and deduplicate by name, keeping the row with the lowest ``row_id``."""
    return clean_records(conform_to_catalogue(raw_df, ["row_id", *keep]), ["row_id"])


def clean_listings(raw_df: DataFrame) -> DataFrame:
    """Clean a raw export and deduplicate by ``app_id``, preserving games that share a name."""
    conformed = conform_to_catalogue(raw_df, ["app_id", "row_id"]).dropna(
        subset="app_id"
    )
    return clean_records(conformed, ["row_id"], key="app_id")


def differing_columns(left: Column, right: Column) -> Column:
    """Return the comma-separated names of the compared columns that differ between two structs."""
    return concat_ws(
        ",",
        *(when(~left[name].eqNullSafe(right[name]), name) for name in COMPARED_COLUMNS),
    )
