"""A star schema for dashboards, loaded incrementally with one export per load.

Tables are append-only, with one batch per load. A dimension member's surrogate key encodes the
load that introduced it and its rank among that load's new members, so later loads cannot change
or reuse it.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, shiftright, when

from priceloom.errors import ReferentialIntegrityError
from priceloom.functions.genres import genres_or_unknown
from priceloom.functions.predicates import has_valid_price
from priceloom.functions.prices import price_band
from priceloom.functions.text import fill_unknown
from priceloom.operators.joins import join_lookup
from priceloom.operators.ranking import with_rank
from priceloom.operators.running import OrderedGroups
from priceloom.operators.tables import aggregate, union_all
from priceloom.sources.batches import BatchedTable
from priceloom.sources.workspace import materialize_as_table

# Each fact references one member of each of these dimensions; genres use the bridge table.
FACT_DIMENSIONS = ("game", "publisher", "release_month", "price_band")
DIMENSIONS = (*FACT_DIMENSIONS, "genre")
# Members of these dimensions are shared by many games; the game dimension has one row per game.
SHARED_DIMENSIONS = DIMENSIONS[1:]
MEASURES = (
    "Price",
    "PositiveReviews",
    "NegativeReviews",
    "TotalReviews",
    "ReviewRatio",
)
KEYS_PER_LOAD = 10**13

_KEY_COLUMNS = ["dimension", "member_key"]


class StarSchema:
    """The fact table, dimension tables and game-to-genre bridge table, stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.facts = BatchedTable(spark, f"{folder}/fact_games")
        self.bridge = BatchedTable(spark, f"{folder}/bridge_game_genre")
        self.dimensions = {
            name: BatchedTable(spark, f"{folder}/dim_{name}") for name in DIMENSIONS
        }

    def load(self, load_no: int, games: DataFrame) -> None:
        """Append a clean table as load ``load_no`` (1-based) and check referential integrity.

        Facts are written last, so an interrupted load is not visible and can be retried.
        Rerunning a completed load is idempotent.
        """
        keyed_games = self._add_games(
            load_no,
            _select_dimensions_and_measures(games).withColumn("load_no", lit(load_no)),
        )
        new_members = materialize_as_table(self._new_members(load_no, keyed_games))
        for name in SHARED_DIMENSIONS:
            members = new_members.filter(col("dimension") == name).drop("dimension")
            self.dimensions[name].add(load_no, members)

        game_genres = keyed_games.selectExpr(
            "load_no", "game_key", "explode(genres) AS genre"
        )
        self.bridge.add(load_no, self._with_key(game_genres, "genre"))
        facts = reduce(self._with_key, FACT_DIMENSIONS[1:], keyed_games.drop("genres"))
        # Floating-point averages depend on summation order, so sort each file by game name.
        self.facts.add(load_no, facts.sortWithinPartitions("game").drop("game"))
        self.check_keys()

    def check_keys(self) -> None:
        """Raise unless every fact and bridge foreign key matches exactly one dimension member."""
        foreign_keys = _unpivot_dimension_keys(
            self.facts.read(), FACT_DIMENSIONS
        ).unionByName(_unpivot_dimension_keys(self.bridge.read(), ("game", "genre")))
        all_keys = foreign_keys.withColumn("members", lit(0)).unionByName(
            self._members().select(*_KEY_COLUMNS, lit(1).alias("members"))
        )
        if _is_one_to_one(all_keys):
            return
        counts = aggregate(all_keys, _KEY_COLUMNS, "sum(members) AS members")
        if violation := counts.filter("members != 1").first():
            raise ReferentialIntegrityError(
                "The {} key {} has {} members".format(*violation)
            )

    def figures(self) -> DataFrame:
        """Compute game count, total reviews and mean paid price per load and dimension member."""
        facts = self.facts.read()
        sources = {
            # A game has one fact per load, so one shuffle serves both the aggregation and the join.
            "game": facts.repartition("game_key"),
            "genre": facts.join(self.bridge.read(), ["load_no", "game_key"]),
        }
        return union_all(
            self._figures_of(name, sources.get(name, facts)) for name in DIMENSIONS
        )

    def _figures_of(self, name: str, facts: DataFrame) -> DataFrame:
        metrics = aggregate(
            facts.withColumnRenamed(f"{name}_key", "member_key"),
            ["load_no", "member_key"],
            "count(*) AS games_count",
            "try_sum(TotalReviews) AS total_reviews",
            "avg(Price) FILTER (WHERE Price > 0) AS avg_price_paid",
        )
        joined = metrics.join(self._members((name,)), "member_key")
        return joined.select("load_no", "dimension", "member", *metrics.columns[1:])

    def _members(self, names: tuple[str, ...] = DIMENSIONS) -> DataFrame:
        return union_all(
            self.dimensions[name].read().withColumn("dimension", lit(name))
            for name in names
            if self.dimensions[name].is_started()
        )

    def _add_games(self, load_no: int, games: DataFrame) -> DataFrame:
        """Insert new games into the game dimension and add ``game_key`` to every row.

        New keys are generated directly on the fact rows, which avoids joining them back.
        """
        dimension = self.dimensions["game"]
        if dimension.is_started():
            existing_members = dimension.read().filter(col("first_load") != load_no)
            keys = existing_members.selectExpr(
                "member AS game", "member_key AS game_key"
            )
            # Each game has its own dimension member, so this join has no key skew.
            games = games.join(keys, "game", "left")
        else:
            games = games.withColumn("game_key", lit(None).cast("long"))
        staged = materialize_as_table(games)
        ranked = with_rank(staged.filter("game_key IS NULL"), "game", "place")
        new_games = ranked.withColumn(
            "game_key", col("place") + (load_no - 1) * KEYS_PER_LOAD
        )
        members = new_games.filter("game IS NOT NULL AND is_first").select(
            "game_key", "game", "load_no"
        )
        dimension.add(load_no, members.toDF("member_key", "member", "first_load"))
        existing_games = staged.filter("game_key IS NOT NULL")
        keyed_games = existing_games.union(new_games.select(*existing_games.columns))
        # Keep a single-partition load in one output file.
        return (
            keyed_games.coalesce(1)
            if staged.rdd.getNumPartitions() == 1
            else keyed_games
        )

    def _new_members(self, load_no: int, games: DataFrame) -> DataFrame:
        single_valued = games.unpivot(
            [], list(FACT_DIMENSIONS[1:]), "dimension", "member"
        )
        members = single_valued.union(
            games.selectExpr("'genre'", "explode(genres)")
        ).distinct()
        if self.dimensions[SHARED_DIMENSIONS[0]].is_started():
            existing_members = self._members(SHARED_DIMENSIONS).filter(
                col("first_load") != load_no
            )
            members = members.join(existing_members, members.columns, "anti")
        numbered = OrderedGroups.of(members, ["dimension"], ["member"]).running(
            {"earlier": "1"}
        )
        key_expr = f"{(load_no - 1) * KEYS_PER_LOAD}L + earlier + 1 AS member_key"
        return numbered.selectExpr(
            "dimension", key_expr, "member", f"{load_no} AS first_load"
        )

    def _with_key(self, df: DataFrame, name: str) -> DataFrame:
        keys = (
            self.dimensions[name]
            .read()
            .selectExpr(f"member {name}", f"member_key {name}_key")
        )
        return join_lookup(df, keys, [name], "left").drop(name)


def _select_dimensions_and_measures(games: DataFrame) -> DataFrame:
    month = expr("ReleaseYear || '-' || lpad(ReleaseMonth, 2, '0')")
    return games.select(
        col("Name").alias("game"),
        col("Publisher").alias("publisher"),
        fill_unknown(month).alias("release_month"),
        price_band(when(has_valid_price(), col("Price"))).alias("price_band"),
        genres_or_unknown(col("Genres")).alias("genres"),
        *MEASURES,
    )


def _is_one_to_one(all_keys: DataFrame) -> bool:
    """Return whether each key has ``members`` = 1 in exactly one row and 0 in all its other rows.

    Keys are shuffled as bitmaps, in blocks of 64. A block is valid if its distinct key count and
    its count of distinct keys with a member both equal its member count.
    """
    bitmask = "shiftleft(1L, int(member_key & 63))"
    blocks = aggregate(
        all_keys.withColumn("block", shiftright("member_key", 6)),
        ["dimension", "block"],
        f"bit_count(bit_or({bitmask})) AS keys",
        f"bit_count(bit_or({bitmask} * members)) AS named",
        "sum(members) AS members",
    )
    return blocks.filter("NOT (keys <=> members AND named <=> members)").isEmpty()


def _unpivot_dimension_keys(df: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """Unpivot the foreign key columns into (``dimension``, ``member_key``) rows."""
    pairs = ", ".join(f"'{name}', {name}_key" for name in dimensions)
    return df.selectExpr(
        f"stack({len(dimensions)}, {pairs}) AS ({', '.join(_KEY_COLUMNS)})"
    )
