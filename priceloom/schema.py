"""Schemas and column mappings for the input tables and the clean table."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from priceloom.errors import MissingColumnsError

CLEAN_TYPES = {
    "Name": "string",
    "ReleaseDate": "string",
    "Price": "double",
    "EstimatedOwners": "string",
    "Genres": "string",
    "Publisher": "string",
    "PositiveReviews": "bigint",
    "NegativeReviews": "bigint",
    "IsFree": "boolean",
    "ReleaseYear": "int",
    "ReleaseMonth": "int",
    "ReleaseSeason": "string",
    "TotalReviews": "bigint",
    "ReviewRatio": "double",
}
CLEAN_COLUMNS = tuple(CLEAN_TYPES)

# Maps each string field of a listing in the input tables to its catalogue column.
LISTING_FIELDS = {
    "game_name": "Name",
    "release_date": "ReleaseDate",
    "price": "Price",
    "estimated_owners": "EstimatedOwners",
    "genres": "Genres",
    "publisher": "Publisher",
    "positive": "PositiveReviews",
    "negative": "NegativeReviews",
}
CATALOGUE_COLUMNS = tuple(LISTING_FIELDS.values())

# Alternative header names that CSV exports use for each catalogue column (case-sensitive).
HEADER_SPELLINGS = {
    "ReleaseDate": ("Release date", "release_date"),
    "EstimatedOwners": ("Estimated owners", "Estimated Owners", "owners", "Owners"),
    "Price": ("price",),
    "Genres": ("genres",),
    "Publisher": ("publisher",),
    "PositiveReviews": ("Positive", "positive", "Positive reviews"),
    "NegativeReviews": ("Negative", "negative", "Negative reviews"),
}

# Maps a source header to its catalogue column.
Aliases = Mapping[str, str]
HEADER_ALIASES: Aliases = {
    alias: column for column, aliases in HEADER_SPELLINGS.items() for alias in aliases
}

_LISTING_SCHEMA = ", ".join(f"{field} string" for field in LISTING_FIELDS)

EXPORT_SCHEMA = f"row_id bigint, app_id bigint, {_LISTING_SCHEMA}, about string"
FILES_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp, csv_text string"
)
UPDATES_SCHEMA = (
    "update_id bigint, app_id bigint, observed_at timestamp, received_at timestamp, "
    f"delisted boolean, {_LISTING_SCHEMA}, free_flag string"
)
REQUESTS_SCHEMA = (
    "request_id bigint, route string, max_price double, name_contains string, "
    "row_limit int, top_n int"
)
SALES_SCHEMA = (
    "report_id bigint, app_id bigint, sale_day date, price_cents bigint, units bigint"
)
TABLE_SCHEMAS = {
    "games_raw": EXPORT_SCHEMA,
    "games_next": EXPORT_SCHEMA,
    "games_typed": EXPORT_SCHEMA,
    "daily_sales": SALES_SCHEMA,
    "export_files": FILES_SCHEMA,
    "listing_updates": UPDATES_SCHEMA,
    "saved_requests": REQUESTS_SCHEMA,
}


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str = "The clean table"
) -> DataFrame:
    """Return ``df``, or raise :class:`MissingColumnsError` listing all missing ``columns``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnsError(
            f"{description} lacks required columns: {', '.join(missing)}"
        )
    return df
