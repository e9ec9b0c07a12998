"""Assemble multiline CSV records from physical lines, without any task reading a whole file.

Spark's built-in reader assigns a file with quoted line breaks to a single task, since a split cannot
determine whether it starts inside quotes. However, each line either preserves, toggles or sets the
quote state. The state before a line therefore follows from the last line that set it and the number
of toggles since, both of which can be computed as running aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from priceloom.functions.csv_text import ends_in_quotes, is_blank_record, is_lone_quote
from priceloom.functions.text import is_blank
from priceloom.operators.running import OrderedGroups
from priceloom.operators.tables import aggregate
from priceloom.sources.csv_tables import file_position
from priceloom.sources.workspace import materialize

_RECORD_KEYS = ["file", "record", "record_no"]


def assemble_records(lines: DataFrame) -> DataFrame:
    """Return ``file_name``, 0-based ``record_no`` and ``text`` of each complete, non-blank record.

    ``lines`` is a text scan that is split at line feeds only.
    """
    # Concatenate lines within each slice. Only records that span slices are shuffled again.
    fragments = materialize(
        aggregate(
            _assign_record_numbers(lines),
            ["_slice", *_RECORD_KEYS],
            _concat_lines_sql("split, row"),
            "NOT bool_and(starts_inside) AND bool_or(is_last) AS is_whole",
        )
    )
    merged_df = aggregate(
        fragments.filter("NOT is_whole"), _RECORD_KEYS, _concat_lines_sql("_slice")
    )
    records = (
        fragments.filter("is_whole").select(*merged_df.columns).unionByName(merged_df)
    )
    return records.filter(~is_blank_record(col("text"))).selectExpr(
        "file AS file_name",
        "record_no",
        r"IF(endswith(text, '\r'), left(text, length(text) - 1), text) AS text",
    )


def _concat_lines_sql(order_by: str) -> str:
    return rf"array_join(sort_array(collect_list(struct({order_by}, text))).text, '\n') AS text"


def _assign_record_numbers(lines: DataFrame) -> DataFrame:
    """Number complete records' lines. ``record`` counts blank records; ``record_no`` skips them."""
    line = col("value")
    classified_df = lines.withColumn("position", file_position()).select(
        "position.*",
        line.alias("text"),
        ends_in_quotes(line, starts_in_quotes=False).alias("opens"),
        ends_in_quotes(line, starts_in_quotes=True).alias("stays_open"),
        is_blank_record(line).alias("blank"),
        when(~is_blank(line), is_lone_quote(line)).alias("lone_quote"),
    )
    file_groups = OrderedGroups.of(classified_df, ["file"], ["split", "row"])
    toggle_counts_df = file_groups.running(
        sum_before={"flips": "int(opens AND NOT stays_open)"},
        last_before={"after_lone_quote": "lone_quote"},
    )
    last_reset_df = file_groups.then(toggle_counts_df).running(
        last_before={"anchor": "IF(opens = stays_open, int(opens) + flips, NULL)"}
    )
    quote_state_df = last_reset_df.selectExpr(
        "*", "(coalesce(anchor, 0) + flips) % 2 = 1 AS starts_inside"
    )
    boundaries_df = quote_state_df.selectExpr(
        "*",
        "NOT IF(starts_inside, stays_open, opens) AS is_last",
        "IF(starts_inside, lone_quote AND after_lone_quote, blank) AS ends_blank",
    )
    numbered_df = file_groups.then(boundaries_df).running(
        sum_before={
            "record": "int(is_last)",
            "record_no": "int(is_last AND NOT ends_blank)",
        },
        total={"complete_records": "int(is_last)"},
    )
    return numbered_df.filter("record < complete_records")
