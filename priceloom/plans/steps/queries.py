"""Queries that run each cleaning or mart rule in isolation on the full tables of a data folder.

Use these to debug a mart: each returns the intermediate result after one step, often with the
step's input columns alongside its output. They call the same code as the jobs do.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from priceloom.functions import dates, numbers, predicates, prices, text
from priceloom.operators.genres import explode_known_genres
from priceloom.operators.joins import join_metrics
from priceloom.operators.ranking import (
    top_n_rows,
    sort_by_calendar,
    order_by_count_desc,
    largest_groups,
)
from priceloom.operators.statistics import compute_rounded_stats
from priceloom.operators.tables import aggregate
from priceloom.plans.catalogue.cleaning import (
    clean_values,
    conform_to_catalogue,
    drop_blank_names,
)
from priceloom.plans.catalogue.storage import (
    CLEAN_TABLE,
    build_clean_table,
    load_clean_table,
    read_games,
)
from priceloom.plans.dashboard.requests import (
    RANKING_LIMIT,
    SCATTER_LIMIT,
    select_scatter_points,
)
from priceloom.plans.deliveries.ingestion import DeliveryIngestor, read_delivery
from priceloom.plans.deliveries.shifts import (
    SHIFT_REPAIR_MAPPING,
    filter_accepted_records,
    repair_shift,
)
from priceloom.plans.marts.builders import GENRE_SEGMENTS, describe, publish_marts
from priceloom.plans.marts.pricing import PRICE, compute_price_stats
from priceloom.plans.marts.reviews import REVIEW_RATIO, reviewed_games
from priceloom.plans.marts.segments import compute_free_paid_split
from priceloom.schema import CLEAN_COLUMNS
from priceloom.sources.tables import input_path, read_export
from priceloom.sources.workspace import materialize, new_work_folder


def _read_typed_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the given columns of every raw row after value cleaning, before any row is dropped."""
    return clean_values(conform_schema(spark, data_dir)).select("row_id", *columns)


def _count_games_by(games: DataFrame, key: str) -> DataFrame:
    return aggregate(games.dropna(subset=key), [key], "count(*) AS games_count")


def repair_column_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired name, date and owners for each record of a column-shifted file."""
    ingestor = DeliveryIngestor(read_delivery(spark, data_dir))
    shifted_df = filter_accepted_records(ingestor.fields, ingestor.verdicts).filter(
        "shifted"
    )
    return repair_shift(shifted_df).select(
        "file_id", "record_no", *SHIFT_REPAIR_MAPPING
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw row to the eight catalogue columns, keeping the values as strings."""
    return conform_to_catalogue(read_export(spark, data_dir), ["row_id"])


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and collapse whitespace in the text fields of every raw row."""
    fields = ("Name", "ReleaseDate", "EstimatedOwners", "Genres", "Publisher")
    normalized_cols = (text.normalize(col(field)).alias(field) for field in fields)
    return conform_schema(spark, data_dir).select("row_id", *normalized_cols)


def default_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's categorical columns, with blanks replaced by ``Unknown``."""
    return _read_typed_rows(spark, data_dir, "EstimatedOwners", "Genres", "Publisher")


def coerce_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's numeric fields as plain numbers; other values become null."""
    fields = ("price", "positive", "negative")
    parsed_cols = (
        numbers.parse_number(col(field)).alias(f"{field}_number") for field in fields
    )
    return read_export(spark, data_dir).select("row_id", *parsed_cols)


def coerce_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's review counts, truncated toward zero; non-numeric values become 0."""
    return _read_typed_rows(spark, data_dir, "PositiveReviews", "NegativeReviews")


def is_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's price and ``IsFree`` flag."""
    return _read_typed_rows(spark, data_dir, "Price", "IsFree")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's release date with its parsed year and month."""
    return _read_typed_rows(
        spark, data_dir, "ReleaseDate", "ReleaseYear", "ReleaseMonth"
    )


def month_to_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's release month and season."""
    return _read_typed_rows(spark, data_dir, "ReleaseMonth", "ReleaseSeason")


def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's release month number and name."""
    months = _read_typed_rows(spark, data_dir, "ReleaseMonth")
    return months.withColumn("MonthName", dates.month_name(col("ReleaseMonth")))


def total_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's positive, negative and total review counts."""
    return _read_typed_rows(
        spark, data_dir, "PositiveReviews", "NegativeReviews", "TotalReviews"
    )


def review_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's positive review ratio, unrounded and unclamped."""
    return _read_typed_rows(
        spark, data_dir, "PositiveReviews", "TotalReviews", "ReviewRatio"
    )


def price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's price and price band."""
    prices_df = _read_typed_rows(spark, data_dir, "Price")
    return prices_df.withColumn("PriceBand", prices.price_band(col("Price")))


def filter_non_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a non-blank name, before deduplication."""
    return drop_blank_names(conform_schema(spark, data_dir)).select("row_id", "Name")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id of the raw row that deduplication keeps for each name."""
    return read_games(spark, data_dir).select("Name", "row_id")


def sink_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table, then load it and validate its columns as a mart builder would."""
    table_path = f"{new_work_folder(spark, 'clean')}/{CLEAN_TABLE}"
    build_clean_table(spark, input_path(data_dir, "games_raw"), table_path)
    return load_clean_table(spark, table_path, CLEAN_COLUMNS)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the scatter plot columns for all games, including those that cannot be plotted."""
    return read_games(spark, data_dir).select(
        "Name", "Price", "ReviewRatio", "Genres", "Publisher"
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games with a non-null price and review ratio."""
    return select_scatter_points(read_games(spark, data_dir)).select(
        "Name", "Price", "ReviewRatio"
    )


def filter_price_range(
    spark: SparkSession, data_dir: str, max_price: float = 19.99
) -> DataFrame:
    """Return the paid games that cost at most ``max_price``."""
    in_range = predicates.is_paid() & predicates.costs_at_most(max_price)
    return read_games(spark, data_dir).filter(in_range).select("Name", "Price")


def filter_name_regex(
    spark: SparkSession, data_dir: str, pattern: str = "dark|quest"
) -> DataFrame:
    """Return all games whose name matches ``pattern``, without pagination."""
    matches = read_games(spark, data_dir).filter(predicates.name_matches(pattern))
    return matches.select("row_id", "Name")


def filter_known_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games with a known release season."""
    known_season_df = read_games(spark, data_dir).filter(predicates.has_known_season())
    return known_season_df.select("Name", "ReleaseSeason")


def filter_review_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games with at least ten reviews and a review ratio from 0 to 1."""
    reviewed_df = read_games(spark, data_dir).filter(predicates.has_valid_reviews())
    return reviewed_df.select("Name", "ReviewRatio", "TotalReviews")


def filter_known_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre tokens counted in the marts, excluding blank and unknown ones."""
    return explode_known_genres(read_games(spark, data_dir)).select("Name", "Genre")


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's price and review ratio with the rounded values used in row-level marts."""
    rounded_cols = {
        "shown_price": numbers.round_scaled("Price", 2),
        "shown_ratio": numbers.round_scaled("ReviewRatio", 4),
    }
    return (
        read_games(spark, data_dir)
        .select("Name", "Price", "ReviewRatio")
        .withColumns(rounded_cols)
    )


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each known genre."""
    return _count_games_by(filter_known_genre(spark, data_dir), "Genre")


def having_min_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genres that meet the minimum game count for publishing."""
    return group_size(spark, data_dir).filter(predicates.has_enough_games())


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pricing marts' statistics per known genre, excluding games with a null price."""
    priced_df = read_games(spark, data_dir).dropna(subset="Price")
    return compute_price_stats(explode_known_genres(priced_df), "Genre", "games_count")


def group_multi_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review ratio and price statistics by release year for games in the review marts."""
    reviewed_df = reviewed_games(read_games(spark, data_dir)).dropna(
        subset="ReleaseYear"
    )
    return compute_rounded_stats(reviewed_df, ["ReleaseYear"], [REVIEW_RATIO, PRICE])


def group_flag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and unrounded percentage of free games per known genre."""
    count_exprs = ("count(*) AS games_count", "count_if(IsFree) AS free_games")
    genre_counts = aggregate(
        explode_known_genres(read_games(spark, data_dir)), ["Genre"], *count_exprs
    )
    return genre_counts.withColumn(
        "free_pct", numbers.percent(col("free_games"), col("games_count"))
    )


def percent_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the free and paid percentages per known genre, rounded so that they sum to 100."""
    free_pct_df = group_flag_share(spark, data_dir).select(
        "Genre", numbers.round_scaled("free_pct", 2).alias("free_pct")
    )
    return free_pct_df.withColumn("paid_pct", numbers.round_scaled("100 - free_pct", 2))


def global_flag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the free/paid split over all raw rows, to assess the effect of deduplication."""
    return compute_free_paid_split(_read_typed_rows(spark, data_dir, "IsFree"))


def left_join_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join known genre counts to paid-game price statistics, null if no game is paid."""
    exploded_df = explode_known_genres(
        materialize(read_games(spark, data_dir).select("Genres", "Price"))
    )
    paid_stats = compute_price_stats(
        exploded_df.filter(predicates.is_paid()), "Genre", "paid_games"
    )
    return join_metrics(_count_games_by(exploded_df, "Genre"), ["Genre"], paid_stats)


def sort_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all games with a release date by month, in calendar order."""
    return sort_by_calendar(
        _count_games_by(read_games(spark, data_dir), "ReleaseMonth"), "ReleaseMonth"
    )


def sort_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all games with a release date by season, ordered from Winter to Fall."""
    season_counts = _count_games_by(read_games(spark, data_dir), "ReleaseSeason")
    return sort_by_calendar(season_counts, dates.season_rank(col("ReleaseSeason")))


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games per publisher, sorted by descending count."""
    return _count_games_by(read_games(spark, data_dir), "Publisher").orderBy(
        *order_by_count_desc("Publisher")
    )


def top_n_groups(
    spark: SparkSession, data_dir: str, top_n: int | None = None
) -> DataFrame:
    """Return the top publishers by game count (25 by default), including unreviewed games."""
    publisher_counts = _count_games_by(read_games(spark, data_dir), "Publisher")
    return largest_groups(publisher_counts, "Publisher", RANKING_LIMIT.clamp(top_n))


def first_n_rows(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return the first games of the clean table in file order (2,000 by default)."""
    games = read_games(spark, data_dir).select("row_id", *CLEAN_COLUMNS)
    return top_n_rows(games, ["row_id"], SCATTER_LIMIT.clamp(limit))


def sink_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the genre segment mart, overwrite it from the next export and describe the result."""
    folder = new_work_folder(spark, "marts")
    marts = [GENRE_SEGMENTS]
    publish_marts(read_games(spark, data_dir), folder, marts)
    republished = publish_marts(
        read_games(spark, data_dir, "games_next"), folder, marts
    )
    return describe(republished).drop("published_as")
