"""Parquet tables sorted by key, so that point lookups can avoid a full scan."""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import expr, lit

from priceloom.operators.joins import join_lookup
from priceloom.session import session_settings
from priceloom.sources.workspace import materialize_as_table

# Maximum number of keys for predicate pushdown. Larger key sets use a join, which scans all rows.
MAX_PUSHED_KEYS = 1000
ROWS_PER_PAGE = 2000

# Above this threshold, Spark pushes down only the overall min/max range of the keys.
_IN_FILTER_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHED_KEYS)
}


def sorted_writer(df: DataFrame, key: str) -> DataFrameWriter:
    """Return a writer whose files, row groups and small pages each cover a narrow ``key`` range."""
    return df.orderBy(key).write.option("parquet.page.row.count.limit", ROWS_PER_PAGE)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` (a string or integer column) is in ``keys_df``."""
    distinct_keys = keys_df.select(key).dropna().distinct()
    key_values = [value for (value,) in distinct_keys.take(MAX_PUSHED_KEYS + 1)]
    if len(key_values) > MAX_PUSHED_KEYS:
        return join_lookup(df, distinct_keys, [key]).select(*df.columns)
    # A single SQL expression needs only one JVM call, and hex literals need no escaping.
    literals = (
        f"string(X'{k.encode().hex()}')" if isinstance(k, str) else f"{k}L"
        for k in key_values
    )
    predicate = expr(f"{key} IN ({', '.join(literals)})") if key_values else lit(False)
    with session_settings(df.sparkSession, _IN_FILTER_PUSHDOWN_SETTINGS):
        return materialize_as_table(df.filter(predicate))
