"""Build the marts from the clean table and publish them as CSV."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from priceloom.errors import NoGamesError
from priceloom.functions.predicates import MIN_GAMES_PER_GENRE, MIN_TOTAL_REVIEWS
from priceloom.operators.tables import union_all
from priceloom.plans.catalogue.storage import load_clean_table
from priceloom.plans.marts import pricing, reviews, segments
from priceloom.sources.csv_tables import (
    stage_csv,
    file_position,
    read_csv,
    read_csv_text,
    side_by_side,
)
from priceloom.sources.locations import Location
from priceloom.sources.publishing import StagedOutput


@dataclass(frozen=True)
class MartSettings:
    """Configurable filters and thresholds for the mart builders."""

    paid_only: bool = True
    min_total_reviews: int = MIN_TOTAL_REVIEWS
    min_games_per_genre: int = MIN_GAMES_PER_GENRE


@dataclass(frozen=True)
class Mart:
    """A mart definition. Dashboards reference it by ``name``, so names must stay stable."""

    name: str
    query: Callable[..., DataFrame]
    setting: str | None = None
    label_column: str | None = None
    games_column: str | None = None

    def build(self, games: DataFrame, settings: MartSettings) -> DataFrame:
        """Return the mart's rows in output order."""
        options = (
            {self.setting: getattr(settings, self.setting)} if self.setting else {}
        )
        return self.query(games, **options)

    @property
    def is_file(self) -> bool:
        """Whether the mart is a single CSV file. Unbounded marts are directories of part files."""
        return self in FIXED_SIZE_MARTS

    def location(self, marts_dir: Location) -> Location:
        """Return the mart's output location under ``marts_dir``."""
        return marts_dir / (f"{self.name}.csv" if self.is_file else self.name)

    def draft(self, df: DataFrame, marts_dir: Location) -> StagedOutput:
        """Stage the mart's next version without publishing it."""
        return stage_csv(df, self.location(marts_dir).path, self.is_file)


PRICING_BY_SEASON = Mart(
    "q1_pricing_by_season",
    pricing.by_season,
    "paid_only",
    "ReleaseSeason",
    "releases_count",
)
PRICING_BY_MONTH = Mart(
    "q1_pricing_by_month", pricing.by_month, "paid_only", "MonthName", "releases_count"
)
REVIEW_FEATURES = Mart(
    "q2_reviews_features", reviews.features, "min_total_reviews", "Name"
)
GENRE_REVIEWS = Mart(
    "q2_genre_review_ratio",
    reviews.by_genre,
    "min_total_reviews",
    "Genre",
    "games_count",
)
MARKET_SEGMENTS = Mart(
    "q3_market_segments", segments.market_segments, label_column="Name"
)
FREE_VS_PAID = Mart(
    "q3_free_vs_paid", segments.free_vs_paid, games_column="total_games"
)
GENRE_SEGMENTS = Mart(
    "q3_genre_price_segments",
    segments.by_genre,
    "min_games_per_genre",
    "Genre",
    "games_count",
)

BUILDERS = {
    "pricing": (PRICING_BY_SEASON, PRICING_BY_MONTH),
    "reviews": (REVIEW_FEATURES, GENRE_REVIEWS),
    "segments": (MARKET_SEGMENTS, FREE_VS_PAID, GENRE_SEGMENTS),
}
ALL_MARTS = tuple(mart for marts in BUILDERS.values() for mart in marts)
FIXED_SIZE_MARTS = (PRICING_BY_SEASON, PRICING_BY_MONTH, FREE_VS_PAID)


@dataclass(frozen=True)
class PublishedMart:
    """A published version of a mart, stored at its target path or at a fallback path."""

    mart: Mart
    location: Location
    schema: StructType

    def read(self) -> DataFrame:
        """Read the published CSV output."""
        return read_csv(self.location.spark, self.location.path, self.schema)

    def contents(self) -> DataFrame:
        """Return a one-row summary with the row count, game count and first label."""
        label_expr = self.mart.label_column or "string(NULL)"
        with_position = self.read().withColumn("position", file_position())
        return with_position.selectExpr(
            "count(*) AS row_count",
            f"coalesce(sum({self.mart.games_column or 1}), 0) AS games",
            f"min_by({label_expr}, position) AS first_label",
        )

    def describe(self) -> DataFrame:
        """Return :meth:`contents` plus the mart name, CSV header and published name."""
        header = ",".join(
            read_csv_text(self.location.spark, self.location.path).columns
        )
        labels = lit(self.mart.name).alias("mart"), lit(header).alias("header")
        return self.contents().select(
            *labels, "*", lit(self.location.name).alias("published_as")
        )


def build_marts(
    spark: SparkSession,
    table_path: str,
    marts_dir: str,
    marts: Sequence[Mart] = ALL_MARTS,
    settings: MartSettings = MartSettings(),
) -> list[PublishedMart]:
    """Build ``marts`` from the clean table at ``table_path`` and publish them to ``marts_dir``."""
    return publish_marts(
        load_clean_table(spark, table_path), marts_dir, marts, settings
    )


def publish_marts(
    games: DataFrame,
    marts_dir: str,
    marts: Sequence[Mart] = ALL_MARTS,
    settings: MartSettings = MartSettings(),
    pre_publish_hook: Callable[[StagedOutput], None] | None = None,
) -> list[PublishedMart]:
    """Stage all ``marts`` concurrently, then publish them sequentially.

    All query plans are built first, so a missing column fails the run before anything is written.
    A failed write leaves all published versions unchanged.
    """
    with ThreadPoolExecutor() as pool:
        mart_dfs = list(pool.map(lambda mart: mart.build(games, settings), marts))
    output_dir = Location(games.sparkSession, marts_dir)
    published = []
    jobs = [partial(mart.draft, df, output_dir) for mart, df in zip(marts, mart_dfs)]
    with side_by_side(games.sparkSession, jobs) as staged_outputs:
        for mart, df, staged in zip(marts, mart_dfs, staged_outputs):
            if pre_publish_hook:
                pre_publish_hook(staged)
            published.append(PublishedMart(mart, staged.publish_or_keep(), df.schema))
    return published


def publish_dashboard(games: DataFrame, marts_dir: str) -> list[PublishedMart]:
    """Overwrite the three dashboard files, or raise :class:`NoGamesError` if ``games`` is empty."""
    if games.isEmpty():
        raise NoGamesError(
            f"The export has no clean game, so {marts_dir} stays as it is"
        )
    return publish_marts(games, marts_dir, FIXED_SIZE_MARTS)


def read_dashboard_rows(published: Sequence[PublishedMart]) -> list[tuple]:
    """Collect the key metrics from the current dashboard files (at most 17 rows)."""
    return [
        (
            output.location.name,
            line_no,
            row.get(output.mart.label_column, "all"),
            row[output.mart.games_column],
            row.get("median_price"),
            row.get("free_pct"),
        )
        for output in published
        for line_no, row in enumerate(output.read().toArrow().to_pylist(), start=1)
    ]


def describe(published: Sequence[PublishedMart]) -> DataFrame:
    """Return one summary row per published mart."""
    return union_all(mart.describe() for mart in published)


def union_pricing_marts(published: Sequence[PublishedMart]) -> DataFrame:
    """Union the published pricing marts, labelling each row with its mart and period."""
    return union_all(
        output.read().select(
            lit(output.mart.name).alias("mart"),
            col(output.mart.label_column).alias("period"),
            "releases_count",
            *pricing.PRICE_STATS,
        )
        for output in published
    )
