"""Finding license statements with ordered signature rules, in built-in functions only.

Every text is split into words once. A rule's regular expression only runs on the texts that have
its keyword, so most documents meet none. Only the positions of detections are shuffled.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    explode_outer,
    expr,
    flatten,
    from_json,
    get,
    lit,
    lower,
    map_keys,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from priceloom.llm.license_rules import Rule, load_rules
from priceloom.operators.running import PRECEDING_ROWS_FRAME
from priceloom.operators.tables import aggregate

# In lower-case text, this leaves words of a to z, digits and anything outside ASCII.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ORDER_BY_POSITION_DESC = "ORDER BY start DESC, end DESC"


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row per row of ``docs``, with the licenses that its text names.

    A detection is suppressed if it lies within a longer one, or within an equal one of an earlier
    rule. Of those left, one that overlaps a detection of higher priority is suppressed too.
    ``detections`` lists the others with their ``start`` and ``end`` in words from 0,
    ``resolved_labels`` has their labels, and ``score`` is their highest priority over 100.

    The base rules are plain phrases that are reported even where they are suppressed: ``n_base``
    counts them, ``first_word`` and ``last_word`` are their first and last start, and ``labels``
    joins ``base_labels`` with the resolved ones. Labels are distinct, sorted and joined by commas.

    A null text counts as empty. Without a detection, labels are empty, counts and the score 0 and
    positions null. Repeated rows and null ids each get their own row. Other columns are ignored.
    """
    rules = load_rules() if rules is None else rules
    resolved = _resolve_overlaps(
        _find_detections(docs, rules), sorted({rule.priority for rule in rules})
    )

    def labels(condition: str) -> str:
        return f"array_join(sort_array(collect_set(label) FILTER (WHERE {condition})), ',')"

    return aggregate(
        resolved,
        ["document", "copy", "n_words"],
        "count_if(is_base) AS n_base",
        "min(start) FILTER (WHERE is_base) AS first_word",
        "max(start) FILTER (WHERE is_base) AS last_word",
        f"{labels('is_base')} AS base_labels",
        f"{labels('is_base OR stands')} AS labels",
        "coalesce(max(priority) FILTER (WHERE stands), 0) / 100 AS score",
        f"{labels('stands')} AS resolved_labels",
        "sort_array(collect_list(struct(start, end, label)) FILTER (WHERE stands)) AS detections",
    ).selectExpr("document.doc_id", "* EXCEPT (document, copy)")


def _find_detections(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per match of a rule, and at least one per document, if need be with null matches."""
    by_keyword = defaultdict(list)
    for number, rule in enumerate(rules):
        for keyword in rule.keywords:
            by_keyword[keyword].append(number)
    gate = _nested_literal(by_keyword, "map<string, array<int>>")
    whole_words = [f"(?<![^ ])(?:{rule.pattern})(?![^ ])" for rule in rules]
    facts = _nested_literal(
        [
            {"label": r.label, "priority": r.priority, "is_base": r.is_base}
            for r in rules
        ],
        "array<struct<label: string, priority: int, is_base: boolean>>",
    )

    words = array_remove(F.split(lower(coalesce("text", lit(""))), _SEPARATORS), "")
    split = docs.select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("document"),
        monotonically_increasing_id().alias("copy"),
        words.alias("words"),
    ).withColumn("keywords", array_intersect("words", map_keys(gate)))
    gated = split.select(
        "document",
        "copy",
        size("words").cast("long").alias("n_words"),
        when(size("keywords") > 0, array_join("words", " ")).alias("spaced"),
        array_distinct(flatten(transform("keywords", lambda key: gate[key]))).alias(
            "rules"
        ),
    )
    tried = gated.withColumn("rule", explode_outer("rules")).withColumn(
        "pattern", get(_nested_literal(whole_words, "array<string>"), "rule")
    )
    matched = tried.withColumn("hits", expr("regexp_extract_all(spaced, pattern, 0)"))
    pieces = matched.selectExpr(
        "document",
        "copy",
        "n_words",
        "rule",
        "posexplode_outer(IF(size(hits) > 0, arrays_zip(split(spaced, pattern), hits), NULL))",
    ).selectExpr(
        "* EXCEPT (col)",
        f"{_count_spaces_sql('col.`0`')} AS skipped",
        f"{_count_spaces_sql('col.hits')} AS spanned",
    )
    # Rows are dealt by content, not by the copy number, which may differ when a task is retried.
    last_word = (
        "sum(skipped + spanned) OVER (PARTITION BY document, copy, rule ORDER BY pos)"
    )
    return (
        pieces.repartition("document")
        .selectExpr("*", f"{last_word} - spanned AS start")
        .withColumn("facts", when(col("start").isNotNull(), get(facts, "rule")))
        .selectExpr(
            "document",
            "copy",
            "n_words",
            "rule",
            "start",
            "start + spanned + 1 AS end",
            "facts.*",
        )
    )


def _resolve_overlaps(detections: DataFrame, priorities: Sequence[int]) -> DataFrame:
    """Add whether each detection ``stands``, by sweeps instead of comparing all pairs."""

    def earlier(value: str, order: str) -> str:
        return (
            f"{value} OVER (PARTITION BY document, copy {order} {PRECEDING_ROWS_FRAME})"
        )

    outermost_first = "ORDER BY start, end DESC, priority DESC, rule"
    reach = earlier("max(end)", outermost_first)
    outer = detections.selectExpr("*", f"end > coalesce({reach}, 0) AS is_outermost")
    overlaps = ["false"]
    for priority in priorities[:-1]:
        is_stronger = f"is_outermost AND priority > {priority}"
        before = earlier(f"max(IF({is_stronger}, end, NULL))", outermost_first)
        after = earlier(f"min(IF({is_stronger}, start, NULL))", _ORDER_BY_POSITION_DESC)
        overlaps.append(
            f"priority = {priority} AND ({before} > start OR {after} < end)"
        )
    return outer.selectExpr(
        "*", f"is_outermost AND ({' OR '.join(overlaps)}) IS NOT TRUE stands"
    )


def _count_spaces_sql(text: str) -> str:
    return f"octet_length({text}) - octet_length(replace({text}, ' '))"


def _nested_literal(value: object, data_type: str) -> Column:
    """A nested literal from one call to the JVM, instead of one per entry."""
    return from_json(lit(json.dumps(value)), data_type)
