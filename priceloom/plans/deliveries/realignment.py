"""Realign all columns of a shifted file, not only name, date and owners.

A shift extends from the start of a record to the position where the header is missing a comma or
the records have an extra field. Columns up to that position hold their right neighbour's value,
so a price may actually be a discount; later columns are unaffected. The position is inferred per
file by maximizing the number of values that match their column's expected format.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, struct, when

from priceloom.functions.audience import parse_owner_range
from priceloom.functions.prices import parse_price
from priceloom.operators.joins import join_lookup
from priceloom.operators.ranking import deduplicate_by_key
from priceloom.plans.deliveries.shifts import RECORD_ORDER, SHIFT_REPAIR_MAPPING
from priceloom.schema import CATALOGUE_COLUMNS


def _is_whole_number(text: Column) -> Column:
    return text.rlike(r"\A\s*\d+\s*\z")


def _score_price(text: Column) -> Column:
    """Score text as a price. A bare integer gets 0.5, as it could be a discount or player count."""
    parse_score = parse_price(text).isNotNull().cast("double")
    return when(_is_whole_number(text), 0.5).otherwise(parse_score)


def _score_owners(text: Column) -> Column:
    return parse_owner_range(text).isNotNull().cast("double")


def _score_label(text: Column) -> Column:
    return (text.rlike(r"\p{L}") & parse_price(text).isNull()).cast("double")


def _score_count(text: Column) -> Column:
    return _is_whole_number(text).cast("double")


# Score from 0 to 1 how well a value matches each column's expected format. Names and dates need
# no scorer: their misalignment is what flags a file as shifted.
COLUMN_SCORERS: dict[str, Callable[[Column], Column]] = {
    "Price": _score_price,
    "EstimatedOwners": _score_owners,
    "Genres": _score_label,
    "Publisher": _score_label,
    "PositiveReviews": _score_count,
    "NegativeReviews": _score_count,
}


def realign(records: DataFrame) -> DataFrame:
    """Realign the catalogue columns of accepted records using their ``left_of_<column>`` values.

    ``moved_columns`` lists the realigned columns; it is empty for an unshifted file.
    """
    with_shift_end = join_lookup(
        records, _find_shift_ends(records.filter("shifted")), ["file_id"], "left"
    )
    shift_conditions = {
        column: f"{column}_at <= shift_end" for column in CATALOGUE_COLUMNS
    }
    shift_conditions |= dict.fromkeys(SHIFT_REPAIR_MAPPING, "shifted")
    sources = {
        column: f"left_of_{column}" for column in CATALOGUE_COLUMNS
    } | SHIFT_REPAIR_MAPPING
    moved_names_sql = ", ".join(
        f"IF({condition}, '{column}', NULL)"
        for column, condition in shift_conditions.items()
    )
    return with_shift_end.selectExpr(
        *RECORD_ORDER,
        *(
            f"IF({shift_conditions[name]}, {sources[name]}, {name}) AS {name}"
            for name in CATALOGUE_COLUMNS
        ),
        f"concat_ws(',', {moved_names_sql}) AS moved_columns",
    )


def _find_shift_ends(shifted_records: DataFrame) -> DataFrame:
    """Find the best-scoring index for each file's last shifted field, taking the lowest on ties."""
    gains = [
        struct(
            expr(f"max({column}_at) AS field"),
            F.sum(scorer(col(f"left_of_{column}")) - scorer(col(column))).alias("gain"),
        )
        for column, scorer in COLUMN_SCORERS.items()
    ]
    known_end = "max(greatest(Name_at, ReleaseDate_at))"
    file_gains = shifted_records.groupBy("file_id").agg(
        expr(f"{known_end} AS known_end"),
        array(expr(f"struct({known_end} AS field, 0D AS gain)"), *gains).alias("gains"),
    )
    field_gains = file_gains.selectExpr("file_id", "known_end", "inline(gains)").dropna(
        subset="field"
    )
    candidates = field_gains.selectExpr(
        "*", "sum(gain) OVER (PARTITION BY file_id ORDER BY field) AS total_gain"
    ).filter("field >= known_end")
    best = deduplicate_by_key(candidates, ["file_id"], [desc("total_gain"), "field"])
    return best.selectExpr("file_id", "field AS shift_end")
