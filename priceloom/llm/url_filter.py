"""Point-in-time URL filtering: check each capture against the blocklist as of its fetch time.

The blocklist is a timestamped change log. Each entry has a ``target``, which is a domain (including
subdomains) with an optional path prefix, and one ``action``: ``block``, ``allow`` (an exception to
a broader block) or ``remove``. An entry is valid from ``effective_at`` until the target's next
entry or its own ``expires_at``, whichever comes first.

Both the validity intervals and the as-of join are computed over range slices of each target's
timeline, so a skewed host with a third of all captures or entries is spread over many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    rtrim,
    size,
    split,
    struct,
    trim,
    unix_micros,
)

from priceloom.operators.joins import join_lookup
from priceloom.operators.running import OrderedGroups
from priceloom.operators.tables import aggregate
from priceloom.sources.workspace import materialize_as_table

# In ascending precedence, to break ties between entries with the same target and timestamp.
ACTIONS = ("remove", "allow", "block")
# Hosts are so skewed that even a small crawl benefits from slicing.
EVENTS_PER_SLICE = 1000

_SCHEME = r"(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?"
_URL = rf"^\s*{_SCHEME}(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_IP_ADDRESS = r"^(?:[0-9.]+|\[.*\])$"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert blocklist entries to validity intervals.

    Returns ``target``, ``action``, ``category``, ``valid_from`` and ``valid_to`` (exclusive, or
    null if open-ended). A null ``effective_at`` means there is no lower bound. Entries without a
    host or a known action are ignored. Entries with the same target and timestamp are
    deduplicated, preferring ``block``, then ``allow``, then ``remove``.
    """
    host, segments = _parse_host_and_segments("target")
    normalized = entries.filter(host != "").select(
        concat_ws("/", host, segments).alias("target"),
        col("effective_at").cast("timestamp").alias("valid_from"),
        array_position(lit(list(ACTIONS)), lower(trim("action"))).alias("strength"),
        lower(trim("action")).alias("action"),
        col("expires_at").cast("timestamp"),
        "category",
    )
    deduplicated = aggregate(
        normalized.filter("strength > 0"),
        ["target", "valid_from"],
        "max(struct(strength, expires_at IS NULL, expires_at, action, category)) AS entry",
    ).selectExpr("*", f"coalesce(-unix_micros(valid_from), {2**63 - 1}) AS age")
    timelines = OrderedGroups.of(deduplicated, ["target"], ["age"])
    return (
        timelines.running(last_before={"next_from": "valid_from"})
        .selectExpr(
            "target",
            "entry.action",
            "entry.category",
            "valid_from",
            "least(next_from, entry.expires_at) AS valid_to",
        )
        .filter("action != 'remove' AND coalesce(valid_from < valid_to, true)")
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching validity interval, if any, to each capture.

    ``captures`` must have ``url`` and ``fetched_at``. Among the entries valid at fetch time, the
    longest domain match takes precedence, then the longest path. Scheme, user, port, query,
    fragment and host case are ignored; paths match on whole segments.

    A null or hostless URL matches nothing. A capture without a timestamp is checked against
    open-ended intervals. An empty blocklist blocks nothing. All input rows are preserved, including
    duplicates, and input columns that share a name with an output column are replaced.
    """
    intervals = materialize_as_table(build_validity_intervals(entries))
    result_cols = ["blocked", *intervals.columns]
    input_cols = [
        f"`{name.replace('`', '``')}`" for name in captures.drop(*result_cols).columns
    ]
    fetch_time = coalesce(
        unix_micros(col("fetched_at").cast("timestamp")), lit(2**63 - 1)
    )
    visit_key = struct(col("url"), fetch_time.alias("moment"))
    keyed = captures.select(
        struct(*input_cols).alias("capture"), visit_key.alias("visit")
    )

    candidates = _find_candidate_targets(keyed.select("visit").distinct(), intervals)
    best_matches = aggregate(
        _join_as_of(candidates, intervals),
        ["visit"],
        "max_by(in_force, specificity) AS entry",
    )
    return keyed.join(best_matches, "visit", "left").selectExpr(
        "capture.*", "entry.action <=> 'block' AS blocked", "entry.*"
    )


def _find_candidate_targets(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pair each ``visit`` with every blocklist ``target`` that matches its URL."""
    # Cap candidates at the longest blocklist target to bound the fan-out of long URLs.
    max_labels, max_segments = intervals.selectExpr(
        "coalesce(max(size(split(substring_index(target, '/', 1), '[.]'))), 1)",
        "coalesce(max(size(split(target, '/')) - 1), 0)",
    ).first()
    host, segments = _parse_host_and_segments("visit.url")
    parsed = visits.select("visit", host.alias("host"), segments.alias("segments"))
    with_host_info = parsed.filter("host != ''").withColumns(
        {
            "length": size(split("host", "[.]")),
            "is_address": col("host").rlike(_IP_ADDRESS),
        }
    )
    suffix_lengths = (
        f"IF(is_address, array(length), sequence(1, least(length, {max_labels})))"
    )
    candidates = (
        with_host_info.selectExpr("*", f"explode({suffix_lengths}) AS labels")
        .selectExpr(
            "*", f"explode(sequence(0, least(size(segments), {max_segments}))) AS depth"
        )
        .selectExpr(
            "visit",
            "struct(labels, depth) AS specificity",
            "concat_ws('/', substring_index(host, '.', -labels), slice(segments, 1, depth)) target",
        )
    )
    return join_lookup(candidates, intervals.select("target").distinct(), ["target"])


def _join_as_of(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Inner join each candidate to its target's interval valid at fetch time, as ``in_force``."""
    start_events = intervals.selectExpr(
        "target", "unix_micros(valid_from) AS moment", "struct(*) AS started"
    )
    visit_events = candidates.withColumn("moment", col("visit.moment"))
    events = visit_events.unionByName(start_events, allowMissingColumns=True)
    # Nulls sort first, so an unbounded start precedes every timestamp, and an interval start
    # precedes visits with the same timestamp.
    timelines = OrderedGroups.of(
        events, ["target"], ["moment", "visit"], EVENTS_PER_SLICE
    )
    return timelines.running(last_before={"in_force": "started"}).filter(
        "visit IS NOT NULL AND in_force IS NOT NULL "
        "AND coalesce(moment < unix_micros(in_force.valid_to), true)"
    )


def _parse_host_and_segments(url_col: str) -> tuple[Column, Column]:
    host = btrim(lower(regexp_extract(url_col, _URL, 1)), lit("."))
    return host, array_remove(split(rtrim(regexp_extract(url_col, _URL, 2)), "/"), "")
