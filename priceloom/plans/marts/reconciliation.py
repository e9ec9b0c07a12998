"""Reconcile row counts between the raw export and the published marts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, explode, expr, lit, struct

from priceloom.errors import ReconciliationError
from priceloom.functions.dates import season_of
from priceloom.functions.predicates import has_valid_price, is_paid, has_valid_reviews
from priceloom.functions.text import normalize
from priceloom.operators.joins import join_metrics
from priceloom.operators.tables import aggregate, union_all
from priceloom.plans.catalogue.cleaning import conform_to_catalogue
from priceloom.plans.marts import builders
from priceloom.plans.marts.builders import Mart, MartSettings, PublishedMart
from priceloom.sources.workspace import materialize

# Maximum number of mismatches listed in the error message.
MAX_REPORTED_IMBALANCES = 20


def reconcile(
    raw: DataFrame,
    games: DataFrame,
    published: Sequence[PublishedMart],
    settings: MartSettings = MartSettings(),
) -> DataFrame:
    """Return the dropped, excluded and published row counts of ``raw`` for each mart family.

    Dropped rows are counted on the raw export, excluded rows on its clean table ``games``, and
    published counts are read from the output files. Raises :class:`ReconciliationError` if they
    do not sum to the raw row count, or if the marts are inconsistent with each other.
    """
    marts = {output.mart: output for output in published}
    report = materialize(_build_reconciliation_report(raw, games, marts, settings))
    mismatches = union_all(
        [
            report.filter("NOT balanced").selectExpr(
                "'the rows of ' || family AS subject"
            ),
            _find_season_mismatches(marts),
            _find_genre_mismatches(marts),
        ]
    )
    if subjects := [row.subject for row in mismatches.take(MAX_REPORTED_IMBALANCES)]:
        raise ReconciliationError(
            f"The published marts do not add up for {', '.join(subjects)}"
        )
    return report


def _build_reconciliation_report(
    raw: DataFrame,
    games: DataFrame,
    marts: Mapping[Mart, PublishedMart],
    settings: MartSettings,
) -> DataFrame:
    # Family -> (mart that provides the game count, price filter, other filter).
    families = {
        "pricing": (
            builders.PRICING_BY_MONTH,
            is_paid() if settings.paid_only else has_valid_price(),
            expr("ReleaseMonth IS NOT NULL"),
        ),
        "reviews": (
            builders.REVIEW_FEATURES,
            expr("Price IS NOT NULL"),
            has_valid_reviews(settings.min_total_reviews),
        ),
        "segments": (builders.FREE_VS_PAID, has_valid_price(), lit(True)),
    }
    excluded_counts = games.agg(
        *(
            _count_exclusions(price, other).alias(family)
            for family, (_, price, other) in families.items()
        )
    ).unpivot([], list(families), "family", "excluded")
    published_counts = union_all(
        marts[mart]
        .contents()
        .selectExpr(f"'{family}' AS family", "games AS published_games")
        for family, (mart, _, _) in families.items()
    )
    dropped_counts = _count_cleaning_drops(raw).withColumn(
        "family", explode(lit(list(families)))
    )
    report = join_metrics(
        dropped_counts,
        ["family"],
        excluded_counts.select("family", "excluded.*"),
        published_counts,
    )
    total_expr = (
        "blank_names + duplicates + price_excluded + other_excluded + published_games"
    )
    return report.selectExpr("*", f"raw_rows = {total_expr} AS balanced")


def _count_exclusions(price_filter: Column, other_filter: Column) -> Column:
    passes_price, passes_other = (
        coalesce(cond, lit(False)) for cond in (price_filter, other_filter)
    )
    return struct(
        count_if(~passes_price).alias("price_excluded"),
        count_if(passes_price & ~passes_other).alias("other_excluded"),
    )


def _count_cleaning_drops(raw: DataFrame) -> DataFrame:
    """Count total, blank and duplicate raw names as an independent check on the clean table."""
    name_counts = (
        conform_to_catalogue(raw).groupBy(normalize(col("Name")).alias("Name")).count()
    )
    return name_counts.selectExpr(
        "coalesce(sum(count), 0) AS raw_rows",
        "coalesce(sum(count) FILTER (WHERE Name = ''), 0) AS blank_names",
        "coalesce(sum(count - 1) FILTER (WHERE Name != ''), 0) AS duplicates",
    )


def _find_season_mismatches(marts: Mapping[Mart, PublishedMart]) -> DataFrame:
    seasons = (
        marts[builders.PRICING_BY_SEASON]
        .read()
        .select("ReleaseSeason", "releases_count")
    )
    months = marts[builders.PRICING_BY_MONTH].read()
    negated_counts = months.select(
        season_of(col("ReleaseMonth")), expr("-releases_count")
    )
    return (
        aggregate(
            seasons.union(negated_counts),
            ["ReleaseSeason"],
            "sum(releases_count) AS surplus",
        )
        .filter("surplus != 0")
        .selectExpr("'the months of ' || ReleaseSeason AS subject")
    )


def _find_genre_mismatches(marts: Mapping[Mart, PublishedMart]) -> DataFrame:
    genres = marts[builders.GENRE_SEGMENTS].read()
    mismatches = genres.filter("free_games + coalesce(paid_games, 0) != games_count")
    return mismatches.selectExpr("'the free and paid games of ' || Genre AS subject")
