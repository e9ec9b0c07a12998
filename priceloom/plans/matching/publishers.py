"""Resolve raw publisher labels to canonical publishers.

Labels are merged when they differ only in case, accents, whitespace, punctuation or legal form.
There is no fuzzy matching, because the names of distinct studios can differ by a single letter.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    split,
    trim,
)

from priceloom.functions.text import UNKNOWN, fold_case_and_accents, normalize
from priceloom.operators.joins import join_lookup
from priceloom.operators.ranking import deduplicate_by_key
from priceloom.operators.tables import aggregate, union_all
from priceloom.plans.catalogue.cleaning import conform_to_catalogue
from priceloom.sources.workspace import materialize_as_table

# Company legal forms, lowercased and without dots.
LEGAL_FORMS = (
    "ab ag bv corp corporation gmbh inc incorporated kg kk llc llp ltd ltda oy plc pte pty sa sarl "
    "sas sl srl sro"
).split()
# These are also ordinary words, so only match after a comma, with a dot, or next to another form.
AMBIGUOUS_LEGAL_FORMS = ["co", "company", "limited", "spa"]


def _build_legal_form_pattern(forms: Iterable[str]) -> str:
    return r"(?:{})\b".format("|".join(r"\.?".join(form) for form in forms))


_ANY_FORM_PATTERN = _build_legal_form_pattern(LEGAL_FORMS + AMBIGUOUS_LEGAL_FORMS)
_NON_ALPHANUMERIC = r"[^\p{L}\p{M}\p{N}]"
_MARKED_FORM_PATTERN = rf"(?:(?<=,)|(?<=, )|(?=\w\.|co\.)|(?=co\w* {_ANY_FORM_PATTERN})){_ANY_FORM_PATTERN}"
_TRAILING_FORMS_PATTERN = (
    rf"(?<={_NON_ALPHANUMERIC})(?:and +)?(?:{_build_legal_form_pattern(LEGAL_FORMS)}|{_MARKED_FORM_PATTERN})"
    rf"(?:{_NON_ALPHANUMERIC}++(?:and +)?{_ANY_FORM_PATTERN})*+{_NON_ALPHANUMERIC}*\z"
)

# These delimiters always separate co-publishers. A bare slash or comma can also be part of a name,
# so those splits are tried from finest to coarsest, and never split off a legal form on its own.
_UNAMBIGUOUS_SEPARATOR = r"[;|]| / "
_NO_LEGAL_FORM_LOOKAHEAD = (
    rf"(?i)(?!(?:[ (]*+{_ANY_FORM_PATTERN}[.)®]*+)++ ?(?:[,/]|\z))"
)
_AMBIGUOUS_SEPARATORS = (
    f"[,/]{_NO_LEGAL_FORM_LOOKAHEAD}",
    f"/{_NO_LEGAL_FORM_LOOKAHEAD}",
)


def publisher_key(name: Column) -> Column:
    """Return a publisher's normalized match key, falling back to ``name`` if the key is empty."""
    base_name = regexp_replace(
        replace(fold_case_and_accents(name), lit("&"), lit(" and ")),
        _TRAILING_FORMS_PATTERN,
        "",
    )
    return coalesce(
        nullif(regexp_replace(base_name, f"{_NON_ALPHANUMERIC}+", ""), lit("")), name
    )


def resolve_labels(exports: Iterable[DataFrame]) -> DataFrame:
    """Return one row per ``label`` and canonical ``Publisher``, numbered by ``credit_no``.

    A label is only split on a comma or bare slash if every part also occurs as a standalone name.
    The canonical name is the most frequent spelling. ``label_rows`` counts the raw rows with the
    label, and ``publisher_rows`` counts the raw rows across all labels that name the publisher.
    """
    records = union_all(conform_to_catalogue(raw) for raw in exports)
    label_counts = records.groupBy(normalize(col("Publisher")).alias("label")).count()
    credits = materialize_as_table(
        deduplicate_by_key(
            _split_publisher_labels(label_counts), ["label", "key"], ["place"]
        ).selectExpr(
            "label",
            "spelling",
            "key",
            "count AS label_rows",
            "row_number() OVER (PARTITION BY label ORDER BY place) AS credit_no",
        )
    )
    publishers = aggregate(
        aggregate(
            credits,
            ["key", "spelling"],
            "sum(label_rows) AS uses",
            "count(*) AS labels",
        ),
        ["key"],
        "min(struct(-uses, spelling)).spelling AS Publisher",
        "sum(uses) AS publisher_rows",
        "sum(labels) AS labels",
    )
    return join_lookup(credits, publishers, ["key"], matches="labels").select(
        "label", "credit_no", "Publisher", "label_rows", "publisher_rows"
    )


def _split_publisher_labels(labels: DataFrame) -> DataFrame:
    """Split labels into one row per publisher with its spelling, key and position (``place``)."""
    exploded = labels.select(
        "*", posexplode(split("label", _UNAMBIGUOUS_SEPARATOR)).alias("piece", "text")
    )
    segments = materialize_as_table(_normalize_publisher_names(exploded))
    split_exprs = [split("spelling", separator) for separator in _AMBIGUOUS_SEPARATORS]
    candidate_splits = segments.select(
        "*", posexplode(array_distinct(array(*split_exprs, array("spelling"))))
    )
    parts = _normalize_publisher_names(
        candidate_splits.selectExpr("*", "posexplode(col) AS (part, text)").drop("col")
    )
    standalone_counts = segments.groupBy("key").agg(count("*").alias("times_alone"))
    partition_by = "PARTITION BY label, piece"
    return (
        join_lookup(parts, standalone_counts, ["key"], "left")
        .selectExpr(
            "*",
            f"every(times_alone IS NOT NULL) OVER ({partition_by}, pos) AS is_known",
        )
        .selectExpr(
            "*", f"min(IF(is_known, pos, NULL)) OVER ({partition_by}) AS finest"
        )
        .filter("pos = finest")
        .selectExpr("label", "count", "spelling", "key", "struct(piece, part) AS place")
    )


def _normalize_publisher_names(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its trimmed ``spelling`` and ``key``; drop blank or unknown names."""
    trimmed = df.withColumn("spelling", trim("text")).drop("text")
    valid_names = trimmed.filter(
        ~col("spelling").rlike(rf"(?i)\A(?:[ ,/]|{UNKNOWN})*+\z")
    )
    return valid_names.withColumn("key", publisher_key(col("spelling")))


def explode_resolved_publishers(
    games: DataFrame, label_mapping: DataFrame
) -> DataFrame:
    """Replace raw labels with canonical publishers, returning one row per game and publisher."""
    labelled = games.withColumnRenamed("Publisher", "label")
    return join_lookup(
        labelled, label_mapping.select("label", "Publisher"), ["label"]
    ).drop("label")
