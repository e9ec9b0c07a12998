"""Compare each paid game's price with same-genre games released in its launch window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from priceloom.functions.dates import parse_date
from priceloom.functions.predicates import is_paid
from priceloom.operators.genres import explode_distinct_genres
from priceloom.operators.joins import join_lookup
from priceloom.operators.running import OrderedGroups
from priceloom.operators.tables import aggregate
from priceloom.sources.workspace import materialize_as_table


def filter_dated_paid_games(games: DataFrame) -> DataFrame:
    """Keep paid games with a valid release date and add the parsed date as ``release_day``."""
    dated_games = games.filter(is_paid()).dropna(subset="ReleaseYear")
    return dated_games.withColumn("release_day", parse_date(col("ReleaseDate")))


def compute_launch_window_stats(games: DataFrame, days: int = 14) -> DataFrame:
    """Compare each paid game with other paid games in its genre released within ``days`` days.

    Avoids a pairwise self-join: competitors are counted from daily totals, and cheaper competitors
    from running totals ordered by price.
    """
    if days < 1:
        raise ValueError("A launch window reaches at least one day to either side")
    releases = filter_dated_paid_games(games).select(
        "Name", "Genres", "release_day", "Price"
    )
    game_genres = explode_distinct_genres(materialize_as_table(releases)).selectExpr(
        "* EXCEPT (Genres)", "unix_date(release_day) AS day"
    )
    keys = ["Genre", "day", "Price"]
    cheaper_counts = _count_cheaper_in_window(
        aggregate(game_genres, keys, "count(*) AS n"), days
    )
    window_stats = cheaper_counts.join(
        _compute_window_totals(game_genres, days), ["Genre", "day"]
    )
    return join_lookup(game_genres, window_stats, keys, matches="own").selectExpr(
        "Name",
        "Genre",
        "release_day",
        "Price",
        "games - 1 AS rivals",
        "try_divide(dollars - Price, games - 1) AS rival_avg_price",
        "cheaper AS cheaper_rivals",
    )


def _compute_window_totals(game_genres: DataFrame, days: int) -> DataFrame:
    """Compute the window's game count (``games``) and price sum (``dollars``) per genre and day."""
    daily_totals = aggregate(
        game_genres, ["Genre", "day"], "count(*) AS n", "sum(Price) AS prices"
    )
    window_spec = f"PARTITION BY Genre ORDER BY day RANGE BETWEEN {days} PRECEDING AND {days} FOLLOWING"
    return daily_totals.selectExpr(
        "Genre",
        "day",
        f"sum(n) OVER ({window_spec}) games",
        f"sum(prices) OVER ({window_spec}) dollars",
    )


def _count_cheaper_in_window(price_counts: DataFrame, days: int) -> DataFrame:
    """Count games per genre, day and price (``own``) and the ``cheaper`` games in their window.

    Days are binned into tiles. A window spans at most its own tile and the two adjacent ones, so
    each count is replicated three times rather than once per day in the window.
    """
    tile_sql = f"floor(day / {days})"
    replicated = price_counts.selectExpr(
        "*", f"explode(sequence({tile_sql} - 1, {tile_sql} + 1)) AS tile"
    )
    distances = {
        offset: f"abs(tile * {days} + {offset} - day)" for offset in range(days)
    }
    tile_counts = aggregate(
        replicated,
        ["Genre", "tile", "Price"],
        *(
            f"sum(IF({distance} = 0, n, 0)) AS own_{offset}"
            for offset, distance in distances.items()
        ),
        *(
            f"sum(IF({distance} <= {days}, n, 0)) AS near_{offset}"
            for offset, distance in distances.items()
        ),
    )
    running_sum_cols = {f"cheaper_{offset}": f"near_{offset}" for offset in distances}
    running_totals = OrderedGroups.of(
        tile_counts, ["Genre", "tile"], ["Price"]
    ).running(sum_before=running_sum_cols)
    stack_args = ", ".join(
        f"int(tile * {days} + {n}), own_{n}, cheaper_{n}" for n in distances
    )
    stack_sql = f"stack({days}, {stack_args}) AS (day, own, cheaper)"
    return running_totals.selectExpr("Genre", "Price", stack_sql).filter("own > 0")
