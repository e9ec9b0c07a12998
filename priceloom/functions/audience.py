"""Column expressions for owner estimates and review metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    try_add,
    try_divide,
    when,
)

from priceloom.functions.text import WHITE_SPACE

_OWNER_RANGE = r"\A(\d{1,12})-(\d{1,12})\z"


def total_reviews(positive: Column, negative: Column) -> Column:
    """Sum the review counts, returning null on overflow instead of failing the job."""
    return try_add(positive, negative)


def review_ratio(positive: Column, total: Column) -> Column:
    """Return the unclamped ratio of positive to total reviews, or null if the total is 0."""
    return try_divide(positive, total)


def parse_owner_range(text: Column) -> Column:
    """Parse text like ``20,000 - 50,000`` into a ``(low, high)`` struct, or null if invalid."""
    stripped = regexp_replace(text, f"[,{WHITE_SPACE}]+", "")
    low, high = (
        regexp_extract(stripped, _OWNER_RANGE, group).try_cast("bigint")
        for group in (1, 2)
    )
    return when(low <= high, struct(low.alias("low"), high.alias("high")))


def owner_range_label(owner_range: Column) -> Column:
    """Return the canonical label of a parsed owner range, or null if the range is null."""
    return concat(
        owner_range["low"].cast("string"),
        lit(" - "),
        owner_range["high"].cast("string"),
    )


def owner_midpoint(owner_range: Column) -> Column:
    """Return the midpoint of a parsed owner range, or null for ``0 - 0`` (no estimate)."""
    return when(owner_range["high"] > 0, (owner_range["low"] + owner_range["high"]) / 2)
