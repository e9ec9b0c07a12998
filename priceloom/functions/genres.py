"""Column expressions for parsing comma-separated genre lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    lit,
    nullif,
    regexp_extract_all,
)

from priceloom.functions.text import UNKNOWN, WHITE_SPACE

_TOKEN = rf"[^,{WHITE_SPACE}](?:[^,]*[^,{WHITE_SPACE}])?"


def genre_tokens(genres: Column) -> Column:
    """Split on commas into trimmed, non-empty tokens, preserving order and duplicates."""
    return regexp_extract_all(genres, lit(_TOKEN), 0)


def is_known_genre(token: Column) -> Column:
    """Return whether the token is not ``unknown``, ignoring case."""
    return ~token.rlike(rf"(?iu)\A{UNKNOWN}\z")


def known_genres(genres: Column) -> Column:
    """Return the distinct known genres in order of first occurrence."""
    return F.filter(array_distinct(genre_tokens(genres)), is_known_genre)


def genres_or_unknown(genres: Column) -> Column:
    """Return :func:`known_genres`, or ``["Unknown"]`` if there are none."""
    fallback = array(lit(UNKNOWN))
    return coalesce(nullif(known_genres(genres), F.slice(fallback, 1, 0)), fallback)
