"""Explode games into one row per game and genre."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, posexplode

from priceloom.functions.genres import genre_tokens, is_known_genre


def explode_genre_tokens(games: DataFrame) -> DataFrame:
    """Explode ``Genres`` into one ``Genre`` row per token, including duplicates and ``Unknown``."""
    return games.withColumn("Genre", explode(genre_tokens(col("Genres"))))


def explode_known_genres(games: DataFrame) -> DataFrame:
    """Explode ``Genres`` into one row per known genre token, keeping duplicates."""
    return explode_genre_tokens(games).filter(is_known_genre(col("Genre")))


def explode_distinct_genres(games: DataFrame) -> DataFrame:
    """Explode ``Genres`` into one row per distinct known genre of each game."""
    genres = array_distinct(genre_tokens(col("Genres")))
    return games.withColumn("Genre", explode(genres)).filter(
        is_known_genre(col("Genre"))
    )


def build_genre_bridge(games: DataFrame) -> DataFrame:
    """Build the genre bridge table: ``Name``, 1-based ``genre_no``, ``Genre`` and ``known``."""
    tokens = games.select(
        "Name", posexplode(genre_tokens(col("Genres"))).alias("at", "Genre")
    )
    return tokens.select(
        "Name",
        (col("at") + 1).alias("genre_no"),
        "Genre",
        is_known_genre(col("Genre")).alias("known"),
    )
