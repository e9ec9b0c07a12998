"""Column profiles of raw exports, for detecting drift before a refresh."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from priceloom.functions.audience import parse_owner_range
from priceloom.functions.dates import parse_date
from priceloom.functions.numbers import parse_number
from priceloom.functions.prices import parse_price
from priceloom.functions.text import normalize
from priceloom.operators.tables import aggregate, union_all
from priceloom.schema import LISTING_FIELDS

# Parser for each raw column that holds a typed value.
COLUMN_PARSERS = {
    "release_date": parse_date,
    "estimated_owners": parse_owner_range,
    "price": parse_price,
    "positive": parse_number,
    "negative": parse_number,
}

_PROFILE_KEYS = ["table_name", "column_name"]


def profile_columns(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, blank, unnormalised, distinct and unparseable values per export and text column.

    Values are pre-aggregated by their normalised text. This gives exact distinct counts without a
    second shuffle of the rows, and each distinct value is parsed only once.
    """
    values = union_all(_unpivot_fields(name, raw) for name, raw in exports.items())
    value_counts = aggregate(
        values.withColumn("text", normalize(col("value"))),
        [*_PROFILE_KEYS, "text"],
        "sum(weight) AS n",
        "count(value) AS filled",
        "count_if(value != text) AS untidy",
        "max(length(value)) AS longest",
    )
    text = col("text")
    is_unparseable = when(expr("text = ''"), False)
    for column, parser in COLUMN_PARSERS.items():
        is_unparseable = is_unparseable.when(
            expr(f"column_name = '{column}'"), isnull(parser(text))
        )
    return aggregate(
        value_counts.withColumn("unreadable", is_unparseable),
        _PROFILE_KEYS,
        "sum(n) AS row_count",
        "sum(n - filled) AS null_values",
        "sum(IF(text = '', filled, 0)) AS blank_values",
        "sum(IF(text = '', 0, untidy)) AS untidy_values",
        "count_if(text != '') AS distinct_values",
        "max(IF(text = '', 0, longest)) AS max_length",
        "sum(IF(unreadable, n, 0)) AS unreadable_values",
    )


def _unpivot_fields(table_name: str, raw: DataFrame) -> DataFrame:
    """Unpivot the listing fields, adding a zero-weight row so an empty export is still profiled."""
    placeholder_row = raw.sparkSession.sql("SELECT 0 AS weight")
    rows = raw.selectExpr(*LISTING_FIELDS, "1 AS weight").unionByName(
        placeholder_row, True
    )
    values = rows.unpivot("weight", list(LISTING_FIELDS), "column_name", "value")
    return values.withColumn("table_name", lit(table_name))
