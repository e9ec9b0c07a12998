"""Publisher metrics, grouped by exact name. Games with an unknown publisher are excluded."""

from pyspark.sql import DataFrame

from priceloom.functions.predicates import has_known_publisher
from priceloom.operators.genres import explode_distinct_genres
from priceloom.operators.joins import join_metrics
from priceloom.operators.running import OrderedGroups
from priceloom.operators.statistics import compute_exact_stats
from priceloom.operators.tables import aggregate
from priceloom.plans.catalogue.storage import get_row_order
from priceloom.plans.market.launches import filter_dated_paid_games
from priceloom.sources.workspace import materialize


def build_scorecard(games: DataFrame) -> DataFrame:
    """Summarize each publisher's game count, prices, reviews, years, main genre and top game."""
    valid_counts_sql = "PositiveReviews >= 0 AND NegativeReviews >= 0"
    metrics = materialize(
        games.filter(has_known_publisher()).selectExpr(
            "Publisher",
            "Genres",
            "IF(Price > 0, Price, NULL) AS paid_price",
            "IF(Price > 0, 1, 0) AS paid_games",
            f"IF({valid_counts_sql}, TotalReviews, 0) AS total_reviews",
            f"IF({valid_counts_sql}, double(PositiveReviews), 0) AS positive",
            "ReleaseYear AS first_year",
            "ReleaseYear AS last_year",
            "struct(-double(TotalReviews) AS rank, Name) AS top",
        )
    )
    extra_aggs = {
        "paid_games": "sum",
        "total_reviews": "try_sum",
        "positive": "sum",
        "first_year": "min",
        "last_year": "max",
        "top": "min",
    }
    publisher_stats = compute_exact_stats(
        metrics, ["Publisher"], "price_paid", "paid_price", extra_aggs
    )
    main_genres = aggregate(
        aggregate(
            explode_distinct_genres(metrics),
            ["Publisher", "Genre"],
            "-count(*) AS rank",
        ),
        ["Publisher"],
        "min(struct(rank, Genre)).Genre AS main_genre",
    )
    return join_metrics(publisher_stats, ["Publisher"], main_genres).selectExpr(
        "Publisher",
        "games_count",
        "paid_games",
        "median_price_paid",
        "total_reviews",
        "try_divide(positive, total_reviews) AS pooled_ratio",
        "first_year",
        "last_year",
        "main_genre",
        "top.Name AS top_game",
    )


def compute_concentration(games: DataFrame) -> DataFrame:
    """Compute publisher concentration (top shares and HHI) per genre, based on review counts."""
    game_genres = explode_distinct_genres(
        games.filter(has_known_publisher()).filter("TotalReviews > 0")
    )
    publisher_reviews = aggregate(
        game_genres, ["Genre", "Publisher"], "sum(double(TotalReviews)) AS reviews"
    )
    ordered_publishers = OrderedGroups.of(
        publisher_reviews.selectExpr("*", "-reviews AS rank"),
        ["Genre"],
        ["rank", "Publisher"],
    )
    running_totals = ordered_publishers.running(
        sum_before={"larger": "1", "held_by_larger": "reviews"},
        total={"genre_reviews": "reviews"},
    )
    return aggregate(
        running_totals.selectExpr("*", "reviews / genre_reviews AS share"),
        ["Genre"],
        "count(*) AS publishers",
        "max(Publisher) FILTER (WHERE larger = 0) AS top_publisher",
        "max(share) AS top_share",
        "sum(reviews) FILTER (WHERE larger < 4) / sum(reviews) AS top4_share",
        "sum(share * share) AS hhi",
        "count_if(2 * held_by_larger < genre_reviews) AS publishers_for_half",
    )


def compute_price_changes(games: DataFrame) -> DataFrame:
    """Return each dated paid game with its publisher's previous price and mean earlier price."""
    order_by = ["release_day", *get_row_order(games)]
    releases = filter_dated_paid_games(games.filter(has_known_publisher()))
    with_history = OrderedGroups.of(
        releases.select("Name", "Publisher", "Price", *order_by),
        ["Publisher"],
        order_by,
    ).running(
        sum_before={"earlier": "1", "earlier_dollars": "Price"},
        last_before={"previous_price": "Price", "previous_day": "release_day"},
    )
    return with_history.selectExpr(
        "Name",
        "Publisher",
        "release_day",
        "Price",
        "earlier + 1 AS release_no",
        "previous_price",
        "datediff(release_day, previous_day) AS days_since_previous",
        "try_divide(earlier_dollars, earlier) AS earlier_avg_price",
    )
