"""Test regressions against dense reference solutions and predictions against held-out games."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from priceloom.plans.catalogue.cleaning import clean_export
from priceloom.plans.models import queries, segments
from priceloom.plans.models.forecasts import forecast_year
from priceloom.plans.models.genres import predict_genres
from priceloom.plans.models.launch_advice import evaluate_recommendations
from priceloom.plans.models.owners import predict_owner_ranges
from priceloom.plans.models.prices import predict_prices
from priceloom.plans.models.segments import cluster_market_segments
from priceloom.sources.tables import read_export
from priceloom.sources.workspace import materialize
from tests.helpers import (
    assert_same_rows,
    at,
    run_sql_definition,
    make_df,
    collect_rows,
    count_shuffled_rows,
    write_data_folder,
)


def fit_dense_ridge(features: pd.DataFrame, target: pd.Series) -> pd.Series:
    matrix = features.assign(intercept=1).astype(float)
    penalty = np.diag(matrix.columns != "intercept")
    coefficients = np.linalg.solve(matrix.T @ matrix + penalty, matrix.T @ target)
    return pd.Series(coefficients, matrix.columns)


@pytest.fixture(scope="module")
def odd_games(spark, awkward_data):
    return materialize(clean_export(read_export(spark, awkward_data), keep=["about"]))


@pytest.fixture(scope="module")
def truth(medium_data):
    return {game["Name"]: game for game in run_sql_definition("games", medium_data)}


def test_month_effects_match_dense_fit_with_one_hot_publishers(
    spark, awkward_data, as_if_large
):
    games = pd.DataFrame(run_sql_definition("games", awkward_data))
    games = games.query("Price > 0 and ReleaseMonth > 0 and Publisher != 'Unknown'")
    factors = (
        games[["ReleaseMonth", "ReleaseYear"]]
        .astype(int)
        .astype(str)
        .join(games.Publisher)
    )
    effects = fit_dense_ridge(pd.get_dummies(factors), np.log(games.Price))
    log_prices_by_month = np.log(games.Price).groupby(games.ReleaseMonth.astype(int))
    expected = [
        (
            month,
            len(log_prices),
            float(np.exp(log_prices.mean() - log_prices_by_month.mean().mean())),
            float(np.exp(effects[f"ReleaseMonth_{month}"])),
        )
        for month, log_prices in log_prices_by_month
    ]
    assert_same_rows(queries.seasonal_price_effects(spark, awkward_data), expected)


def test_review_effects_match_dense_fit(spark, awkward_data):
    games = pd.DataFrame(run_sql_definition("games", awkward_data))
    games = games[(games.Price >= 0) & games.well_reviewed.eq(True)]
    genre_dummies = (
        games.known_tokens.str.join("|").str.get_dummies().add_prefix("genre:")
    )
    assert (genre_dummies.sum() < 50).any()
    features = genre_dummies.loc[:, genre_dummies.sum() >= 50].assign(
        log_price=np.log1p(games.Price), is_free=games.Price == 0, intercept=1
    )
    coefficients = fit_dense_ridge(features, games.ReviewRatio)
    expected = list(
        zip(features.columns, (features != 0).sum().tolist(), coefficients.tolist())
    )
    assert_same_rows(queries.review_ratio_drivers(spark, awkward_data), expected)


def test_price_predictions_beat_median_baseline(spark, medium_data, truth):
    predictions = queries.predict_price(spark, medium_data).toPandas()
    assert len(predictions) == sum(
        game["Price"] is None or game["Price"] > 0 for game in truth.values()
    )
    assert predictions.predicted_price.between(0.01, 1e12).all()
    test_set = predictions[predictions.split_name == "test"]
    baseline_price = predictions[predictions.split_name == "train"].Price.median()
    error = np.log(test_set.predicted_price / test_set.Price).abs().mean()
    assert error <= 0.7 * np.log(baseline_price / test_set.Price).abs().mean()


def test_price_model_uses_all_genres_at_high_cardinality(spark):
    games_df = spark.range(24_000).selectExpr(
        "id AS row_id",
        "string(id) AS game_name",
        "'Genre ' || id % 2001 AS genres",
        "string(round(exp(id % 2001 / 500), 2)) AS price",
        "IF(id % 3 = 1, 'Giant', string(id % 997)) AS publisher",
    )
    predictions = predict_prices(clean_export(games_df)).toPandas()
    test_set = predictions[predictions.split_name == "test"]
    error = np.log(test_set.predicted_price / test_set.Price).abs().mean()
    assert (
        error <= 0.2 * np.log(predictions.Price.median() / test_set.Price).abs().mean()
    )


def test_owner_range_votes_are_summed_across_neighbouring_cells(spark):
    # Each of the two neighbouring review-count bins has two games in the range "1 - 2" and
    # three in each of ten other ranges, so "1 - 2" wins only when votes are summed across bins.
    train_samples = [
        (n, f"{n} - {100 + k}") for n in (1, 4) for k in range(10) for _ in range(3)
    ]
    rows = [
        {
            "row_id": 5 * i + 1,
            "game_name": str(i),
            "positive": str(n),
            "estimated_owners": owners,
        }
        for i, (n, owners) in enumerate(
            [(2, ""), *train_samples, *[(1, "1 - 2"), (4, "1 - 2")] * 2]
        )
    ]
    predictions_df = predict_owner_ranges(
        clean_export(make_df(spark, "games_raw", rows))
    )
    assert (
        predictions_df.filter("split_name = 'unlabelled'").first().predicted_range
        == "1 - 2"
    )


def test_genre_scores_accumulate_across_weak_features(spark):
    # Each word co-occurs most often with four genres unique to it, and less often with "Shared".
    words = ["elm", "fir", "oak", "yew", "ash", "box"]
    samples = [
        (word, f"{word}{k}") for word in words for k in range(4) for _ in range(3)
    ]
    samples += [(word, "Shared") for word in words for _ in range(2)] + [
        (" ".join(words), "")
    ]
    rows = [
        {"row_id": 5 * i + 1, "game_name": str(i), "about": about, "genres": genre}
        for i, (about, genre) in enumerate(samples + [("other", "Common")] * 100)
    ]
    predictions_df = predict_genres(
        clean_export(make_df(spark, "games_raw", rows), keep=["about"])
    )
    assert (
        predictions_df.filter("split_name = 'unlabelled'").first().predicted_genre
        == "Shared"
    )


def test_owner_range_predictions_beat_majority_class_baseline(
    spark, medium_data, truth
):
    predictions = queries.predict_owner_range(spark, medium_data).toPandas()
    train_set, test_set = (
        predictions[predictions.split_name == split] for split in ("train", "test")
    )
    assert len(predictions) == len(truth)
    assert set(predictions.predicted_range) <= set(train_set.owner_range)
    baseline_accuracy = (test_set.owner_range == train_set.owner_range.mode()[0]).mean()
    assert (
        test_set.owner_range == test_set.predicted_range
    ).mean() >= baseline_accuracy + 0.2


def test_genre_predictions_beat_majority_class_baseline(spark, medium_data, truth):
    predictions = collect_rows(queries.infer_unknown_genres(spark, medium_data))
    true_genres = {name: set(game["known_tokens"]) for name, game in truth.items()}
    assert sorted(name for name, _, _ in predictions) == sorted(truth)
    assert all(
        (split == "unlabelled") == (not true_genres[name])
        for name, split, _ in predictions
    )
    train_genre_counts = Counter(
        genre
        for name, split, _ in predictions
        if split == "train"
        for genre in true_genres[name]
    )
    assert {genre for _, _, genre in predictions} <= set(train_genre_counts)
    test_set = [
        (true_genres[name], genre)
        for name, split, genre in predictions
        if split == "test"
    ]
    [(baseline_genre, _)] = train_genre_counts.most_common(1)
    baseline_accuracy = np.mean([baseline_genre in genres for genres, _ in test_set])
    assert (
        np.mean([genre in genres for genres, genre in test_set])
        >= baseline_accuracy + 0.2
    )


def make_games_with_many_genres(spark):
    return spark.range(2020).selectExpr(
        "id AS row_id",
        "string(id) AS Name",
        "'Genre ' || id % 101 AS Genres",
        "'Studio ' || id % 101 AS Publisher",
        "5D AS Price",
        "left('play the game', id % 14) AS about",
    )


def test_scoring_does_not_shuffle_game_genre_cross_product(spark):
    games_df = make_games_with_many_genres(spark)
    predictions = []
    shuffled_count = count_shuffled_rows(
        spark, lambda: predictions.extend(collect_rows(predict_genres(games_df)))
    )
    assert {row[::2] for row in predictions} == {
        (str(n), f"Genre {n % 101}") for n in range(2020)
    }
    assert shuffled_count < 5 * 2020


@pytest.mark.parametrize("cells", [0, 60 * 101])
def test_features_beyond_broadcast_limit_are_fully_scored(spark, as_if_large, cells):
    predictions_df = predict_genres(
        make_games_with_many_genres(spark), broadcast_cells=cells
    )
    expected = [(str(n), f"Genre {n % 101}") for n in range(2020)]
    assert_same_rows(predictions_df.drop("split_name"), expected)


PREDICTORS = [
    (predict_prices, "Price", "Price * 7", "predicted_price"),
    (predict_owner_ranges, "EstimatedOwners", "'1 - 2'", "predicted_range"),
    (predict_genres, "Genres", "'Leaked'", "predicted_genre"),
]


@pytest.mark.parametrize(("predict", "label", "altered", "prediction"), PREDICTORS)
def test_held_out_labels_do_not_leak_into_predictions(
    odd_games, predict, label, altered, prediction
):
    relabelled_df = odd_games.withColumn(
        label, expr(f"IF(row_id % 5 = 0, {altered}, {label})")
    )
    expected = dict(collect_rows(predict(odd_games).select("Name", prediction)))
    assert (
        dict(collect_rows(predict(relabelled_df).select("Name", prediction)))
        == expected
    )
    assert None not in expected.values()


@pytest.mark.parametrize(
    ("predict", "fallback"),
    [(predict_prices, 9.99), (predict_owner_ranges, None), (predict_genres, None)],
)
def test_empty_training_set_returns_fallback_for_every_game(
    odd_games, predict, fallback
):
    test_df = odd_games.filter("row_id % 5 = 0 AND Price > 0")
    assert [row[-1] for row in collect_rows(predict(test_df))] == [
        fallback
    ] * test_df.count()


def test_segments_converge_with_low_within_cluster_variance(spark, medium_data):
    games = queries.market_segment_clusters(spark, medium_data).toPandas()
    points = np.column_stack(
        [np.log1p(games.Price), games.ReviewRatio, np.log(games.TotalReviews)]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(games.segment) == set(range(6))
    centroids = np.array(
        [points[games.segment == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == games.segment).mean() >= 0.99
    assert ((points - centroids[games.segment]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_identical_games_form_one_segment(spark):
    games_df = spark.range(20).selectExpr(
        "string(id) AS Name",
        "9.99D AS Price",
        "0.5D AS ReviewRatio",
        "10L AS TotalReviews",
    )
    assert [row.segment for row in cluster_market_segments(games_df).collect()] == [
        0
    ] * 20


def test_clustering_logs_non_convergence(odd_games, monkeypatch, caplog):
    monkeypatch.setattr(segments, "MAX_ITERATIONS", 1)
    cluster_market_segments(odd_games)
    assert "still moving after 1 steps" in caplog.text


def test_forecast_extrapolates_trend_across_missing_years(spark):
    yearly_counts = {
        year: round(50 * 1.3 ** (year - 2016)) * 12
        for year in [*range(2016, 2022), 2024]
    }
    dates = [
        f"{year}-{n % 12 + 1}-1"
        for year, count in yearly_counts.items()
        for n in range(count)
    ]
    rows = [
        {"row_id": n, "game_name": str(n), "release_date": release_date, "price": "5"}
        for n, release_date in enumerate(dates)
    ]
    monthly = forecast_year(
        clean_export(make_df(spark, "games_raw", rows)), 2024
    ).toPandas()
    assert (
        monthly.forecast_releases - monthly.releases_count
    ).abs().sum() <= 0.05 * yearly_counts[2024]


def test_forecast_is_within_tolerance_of_actuals(spark, medium_data, truth):
    monthly = queries.forecast_monthly_releases(spark, medium_data).toPandas()
    releases = pd.DataFrame(truth.values()).query("ReleaseYear == 2024 and Price > 0")
    prices_by_month = releases.groupby("ReleaseMonth").Price
    assert monthly.releases_count.tolist() == prices_by_month.size().tolist()
    assert monthly.median_price.tolist() == pytest.approx(
        prices_by_month.median().tolist()
    )
    for actual, forecast in (
        (monthly.releases_count, monthly.forecast_releases),
        (monthly.median_price, monthly.forecast_median_price),
    ):
        assert (actual - forecast).abs().sum() <= 0.15 * actual.sum()


def test_target_year_does_not_leak_into_forecast(odd_games):
    forecast_cols = ("ReleaseMonth", "forecast_releases", "forecast_median_price")
    expected_df = forecast_year(odd_games.filter("ReleaseYear < 2024"), 2024).select(
        *forecast_cols
    )
    assert_same_rows(
        forecast_year(odd_games, 2024).select(*forecast_cols), collect_rows(expected_df)
    )


def test_launch_recommendations_recover_synthetic_effects(spark, tmp_path):
    # A 50% discount multiplies the Puzzle sales rate by 2.5 and has no effect on Tactics.
    genre_effects = [("Puzzle", 250, "Oct 2020"), ("Tactics", 100, "Apr 2020")] * 400
    games, updates = [], []
    for app_id, (genre, sale_reviews, best_release_date) in enumerate(genre_effects):
        release_date = ("Apr 2020", "Oct 2020")[app_id // 2 % 2]
        listing = {
            "app_id": app_id,
            "game_name": str(app_id),
            "genres": genre,
            "negative": "0",
        }
        owners = "0 - 4000" if release_date == best_release_date else "0 - 2000"
        launch = {
            "row_id": app_id,
            "release_date": release_date,
            "estimated_owners": owners,
        }
        games.append({**listing, **launch, "price": "20"})
        for day, (price, reviews) in enumerate(
            [("20", 0), ("10", 100), ("20", 100 + sale_reviews)]
        ):
            update = {
                "update_id": len(updates),
                "observed_at": at(day),
                "positive": str(reviews),
            }
            updates.append({**listing, **update, "price": price})
    games.append({"row_id": -1, "game_name": "Nothing Known", "price": "5"})
    for name, genres, price in [
        ("Misread", "Puzzle", "19,99"),
        ("Budget", "Puzzle", "10"),
        ("Both", "Puzzle,Tactics", "20"),
    ]:
        games.append(
            {"row_id": -len(games), "game_name": name, "genres": genres, "price": price}
        )
    data_dir = write_data_folder(tmp_path, games_raw=games, listing_updates=updates)

    result_df = materialize(queries.recommend_launch_price(spark, data_dir))
    recommendations = result_df.toPandas().set_index("Name")
    assert len(recommendations) == len(games)
    assert (recommendations.revenue_factor >= 1).all() and (
        recommendations.recommended_price > 0
    ).all()
    puzzle = recommendations.loc["0"]
    tactics = recommendations.loc["1"]
    assert puzzle.price_sensitivity == pytest.approx(3, abs=0.1)
    assert puzzle.recommended_price == pytest.approx(16, abs=0.15)
    assert tactics.recommended_price == pytest.approx(25, abs=0.15)
    prices = recommendations.recommended_price
    assert (
        prices["Budget"] < prices["0"] < prices["Both"] < prices["1"]
        and prices["Misread"] < 20
    )
    [(listing_count, error, baseline_error)] = collect_rows(
        evaluate_recommendations(result_df)
    )
    assert listing_count == 160 and error < 0.1 * baseline_error
    assert (puzzle.recommended_season, tactics.recommended_season) == ("Fall", "Spring")
