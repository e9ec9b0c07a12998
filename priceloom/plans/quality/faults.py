"""Report the rows and values that cleaning silently drops, zeroes or passes through."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from priceloom.functions.audience import parse_owner_range
from priceloom.functions.dates import parse_date
from priceloom.functions.numbers import parse_number
from priceloom.functions.prices import parse_price
from priceloom.functions.text import is_blank, normalize
from priceloom.operators.joins import join_lookup
from priceloom.operators.tables import aggregate
from priceloom.plans.catalogue.cleaning import (
    COMPARED_COLUMNS,
    clean_values,
    conform_to_catalogue,
    differing_columns,
    drop_blank_names,
)
from priceloom.sources.tables import overwrite_table
from priceloom.sources.workspace import materialize

# Each rule is (name, raw column, SQL failure condition on the columns `find_invalid_rows` parses).
QUALITY_RULES = (
    ("blank_name", "game_name", "_blank_name"),
    ("no_price", "price", "_price IS NULL"),
    ("negative_price", "price", "_price < 0"),
    ("no_date", "release_date", "_day IS NULL"),
    ("bad_positive", "positive", "(_positive >= 0 AND _positive % 1 = 0) IS NOT TRUE"),
    ("bad_negative", "negative", "(_negative >= 0 AND _negative % 1 = 0) IS NOT TRUE"),
    ("bad_owners", "estimated_owners", "NOT _blank_owners AND _owners IS NULL"),
)


def find_invalid_rows(raw: DataFrame) -> DataFrame:
    """Return an export's invalid rows with all raw columns and a ``faults`` array of violations."""
    owners = col("estimated_owners")
    parsed = raw.withColumn("_date_text", normalize(col("release_date"))).withColumns(
        {
            "_blank_name": is_blank(col("game_name")),
            "_price": parse_price(col("price")),
            "_day": parse_date(col("_date_text")),
            "_positive": parse_number(col("positive")),
            "_negative": parse_number(col("negative")),
            "_blank_owners": is_blank(owners),
            "_owners": parse_owner_range(owners),
        }
    )
    violations_sql = ", ".join(
        f"IF({condition}, array(struct('{rule_name}' AS fault, {column} AS raw_value)), array())"
        for rule_name, column, condition in QUALITY_RULES
    )
    # explode() blocks predicate pushdown, so the filter does not re-evaluate every rule.
    validated = parsed.selectExpr(
        *raw.columns, f"explode(array(concat({violations_sql}))) AS faults"
    )
    return validated.filter("size(faults) > 0")


def quarantine(raw: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the quarantine table with the invalid rows and return one row per violation."""
    return overwrite_table(find_invalid_rows(raw), table_path).selectExpr(
        "row_id", "inline(faults)"
    )


def find_discarded_duplicates(raw: DataFrame) -> DataFrame:
    """Return rows dropped by deduplication on name, and how each differs from the retained row."""
    cleaned = clean_values(
        drop_blank_names(conform_to_catalogue(raw, ["row_id", "app_id"]))
    )
    records = materialize(
        cleaned.select(
            "Name", struct("row_id", "app_id", *COMPARED_COLUMNS).alias("own")
        )
    )
    duplicate_groups = aggregate(
        records, ["Name"], "min_by(own, own.row_id) AS kept", "count(*) AS copies"
    ).filter("copies > 1")
    return (
        join_lookup(records, duplicate_groups, ["Name"], matches="copies")
        .filter("own.row_id != kept.row_id")
        .select(
            "own.row_id",
            "Name",
            expr("kept.row_id AS kept_row_id"),
            expr("own.app_id = kept.app_id AS same_app"),
            differing_columns(col("own"), col("kept")).alias("differing_columns"),
        )
    )
