"""A Bloom filter stored as a table of bitmap pages, to avoid shuffling unmatched rows."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from priceloom.operators.tables import aggregate
from priceloom.sources.workspace import MeasuredTable, materialize_as_table

# Each page is one Spark bitmap. The filter is broadcast and capped at 64 MB.
PAGE_BITS = 32_768
MAX_PAGES = 16_384
NUM_HASHES = 3
BITS_PER_KEY = 12
# With more keys, the false positive rate reaches about 50%, so a second scan is not worthwhile.
MAX_KEYS = MAX_PAGES * PAGE_BITS // 2


def split_by_membership(
    rows: DataFrame, lookup: MeasuredTable, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for ``key`` in ``lookup``.

    Each row goes to exactly one output, without being shuffled. The false positive rate is about
    1% up to 44 million keys. Above ``MAX_KEYS``, all rows are returned as possible matches.
    """
    if lookup.rows > MAX_KEYS:
        return rows, rows.limit(0)
    num_pages = min(max(ceil(lookup.rows * BITS_PER_KEY / PAGE_BITS), 1), MAX_PAGES)
    page_expr = f"pmod(xxhash64('page', {key}), {num_pages}) AS _page"
    bit_exprs = [
        f"int(pmod(xxhash64({seed}, {key}), {PAGE_BITS}))" for seed in range(NUM_HASHES)
    ]

    positions_df = lookup.table.selectExpr(
        page_expr, f"explode(array({', '.join(bit_exprs)})) AS _bit"
    )
    # Repartition first: bit positions are far smaller to shuffle than sparse partial bitmaps.
    bitmaps_df = aggregate(
        positions_df.repartition("_page"),
        ["_page"],
        "bitmap_construct_agg(_bit) AS _bitmap",
    )
    joined_df = rows.selectExpr("*", page_expr).join(
        broadcast(materialize_as_table(bitmaps_df)), "_page", "left"
    )
    may_match = expr(
        f"coalesce({' AND '.join(map(_bit_is_set_sql, bit_exprs))}, false)"
    )
    return tuple(
        joined_df.filter(condition).select(*rows.columns)
        for condition in (may_match, ~may_match)
    )


def _bit_is_set_sql(bit: str) -> str:
    byte_expr = (
        f"int(conv(hex(substring(_bitmap, shiftright({bit}, 3) + 1, 1)), 16, 10))"
    )
    return f"getbit({byte_expr}, {bit} % 8) = 1"
