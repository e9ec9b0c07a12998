"""Compare two snapshots of the clean table, using the exact game name as the join key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, struct, when

from priceloom.functions.prices import price_band
from priceloom.operators.tables import aggregate
from priceloom.plans.catalogue.cleaning import COMPARED_COLUMNS, differing_columns

ABSENT = "Absent"


def join_snapshots(old: DataFrame, new: DataFrame, *columns: str) -> DataFrame:
    """Full outer join on name, with ``columns`` as structs ``old`` and ``new`` (null if absent)."""
    before = old.select("Name", struct(*columns).alias("old"))
    return before.join(
        new.select("Name", struct(*columns).alias("new")), "Name", "full"
    )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the added, removed and changed games. A rename is a removal plus an addition."""
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    in_both = expr("old IS NOT NULL AND new IS NOT NULL")
    return (
        join_snapshots(old, new, *COMPARED_COLUMNS)
        .filter("NOT old <=> new")
        .select(
            "Name",
            expr(change_type).alias("change_type"),
            when(in_both, differing_columns(col("old"), col("new"))).alias(
                "changed_columns"
            ),
            expr("old.Price AS old_price"),
            expr("new.Price AS new_price"),
        )
    )


def compute_signed_changes(old: DataFrame, new: DataFrame, *columns: str) -> DataFrame:
    """Return the old (``sign`` -1) and new (+1) rows of games that differ in ``columns``."""
    changed = join_snapshots(old, new, *columns).filter("NOT old <=> new")
    versions = changed.selectExpr("stack(2, -1, old, 1, new) AS (sign, game)")
    return versions.filter("game IS NOT NULL").select("sign", "game.*")


def compute_band_migration(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count games per price band transition, with the geometric mean like-for-like price ratio."""
    transitions = join_snapshots(old, new, "Price").select(
        _price_band_or_absent("old").alias("from_band"),
        _price_band_or_absent("new").alias("to_band"),
        expr("ln(new.Price) - ln(old.Price) AS log_ratio"),
    )
    counts = aggregate(
        transitions,
        ["from_band", "to_band"],
        "count(*) AS games_count",
        "exp(avg(log_ratio)) AS price_ratio",
    )
    return counts.selectExpr(
        "from_band",
        "to_band",
        "games_count",
        "games_count / sum(games_count) OVER (PARTITION BY from_band) * 100 AS share_pct",
        "price_ratio",
    )


def _price_band_or_absent(side: str) -> Column:
    valid_price = expr(f"IF({side}.Price >= 0, {side}.Price, NULL)")
    return when(isnull(side), ABSENT).otherwise(price_band(valid_price))
