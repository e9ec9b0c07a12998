"""Incremental per-genre price totals that support additions and retractions."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.functions.predicates import has_valid_price
from priceloom.functions.prices import PREMIUM_MIN_PRICE
from priceloom.operators.genres import explode_known_genres
from priceloom.operators.tables import aggregate
from priceloom.sources.batches import BatchedTable

_SUM_COLUMNS = ("games_count", "free_games", "premium_games", "price_sum")


class GenreTotals:
    """A stored table of totals, updated by numbered change sets that each apply exactly once."""

    def __init__(self, spark: SparkSession, path: str, **table_options: object) -> None:
        self.table = BatchedTable(spark, path, _sum_deltas, **table_options)

    def apply(self, change_set_no: int, changes: DataFrame) -> None:
        """Add the games with ``sign`` +1 to the totals, and retract those with -1.

        Prices are summed as decimals, so a retraction leaves no floating-point error.
        """
        exploded = explode_known_genres(changes.filter(has_valid_price()))
        delta = aggregate(
            aggregate(exploded, ["Genre", "Price"], "sum(sign) AS n"),
            ["Genre"],
            "sum(n) AS games_count",
            "sum(IF(Price = 0, n, 0)) AS free_games",
            f"sum(IF(Price >= {PREMIUM_MIN_PRICE}, n, 0)) AS premium_games",
            "sum(try_cast(Price AS decimal(25, 12)) * cast(n AS decimal(12))) AS price_sum",
        )
        self.table.add(change_set_no, delta)

    def read(self) -> DataFrame:
        """Return the counts, percentage of free games and mean paid price per non-empty genre."""
        return self.table.read().selectExpr(
            "Genre",
            "games_count",
            "free_games",
            "premium_games",
            "free_games / games_count * 100 AS free_pct",
            "try_divide(double(price_sum), games_count - free_games) AS avg_price_paid",
        )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    totals = aggregate(
        deltas, ["Genre"], *(f"sum({name}) AS {name}" for name in _SUM_COLUMNS)
    )
    return totals.filter("games_count != 0")
