"""Test revenue against hand-computed values and elasticities against a bisection reference."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from priceloom.errors import ReconciliationError
from priceloom.plans.sales import revenue
from priceloom.plans.sales.queries import price_elasticity_by_genre
from tests.helpers import (
    assert_same_rows,
    run_sql_definition,
    get_file_mtimes,
    make_df,
    collect_rows,
)


def test_revenue_is_allocated_across_genres_and_reconciled(
    spark, tmp_path, monkeypatch
):
    january = [date(2025, 1, day) for day in range(1, 5)]
    reports = [
        (1, 7, january[0], 1000, 99),
        (2, 7, january[0], 1000, 2),
        (3, 7, january[0], 1000, -1),
        (4, 7, january[1], 500, 12),
        (5, 8, january[2], 0, 3),
        (6, None, january[3], 100, 1),
    ]
    listings_df = make_df(
        spark, "app_id bigint, Genres string, Price double", [(7, "X,Y,X", 9.99)]
    )
    args = make_df(spark, "daily_sales", reports), listings_df, str(tmp_path)
    expected = [
        (january[0], genre, "Cheap (<$10)", 1, 7.0, 40.0, 75.0) for genre in "XY"
    ]
    expected.append((january[0], "Unknown", "Unknown", 1, 3.0, 0.0, None))
    assert_same_rows(revenue.publish_revenue(*args), expected)
    quarantine_df = spark.read.parquet(str(tmp_path / revenue.QUARANTINE_TABLE)).select(
        "report_id", "reason"
    )
    assert_same_rows(quarantine_df, [(3, "negative_units"), (6, "no_app_id")])

    mtimes_before = get_file_mtimes(tmp_path / revenue.REVENUE_MART)
    build_mart = revenue.revenue_by_genre
    monkeypatch.setattr(
        revenue, "revenue_by_genre", lambda *inputs: build_mart(*inputs).limit(2)
    )
    with pytest.raises(ReconciliationError):
        revenue.publish_revenue(*args)
    assert get_file_mtimes(tmp_path / revenue.REVENUE_MART) == mtimes_before


def find_best_exponent(sales_groups):
    def gradient(beta):
        total = -beta
        for daily_sales in sales_groups:
            log_prices = np.log([cents for cents, _ in daily_sales])
            units = np.array([n for _, n in daily_sales])
            weights = np.exp(beta * log_prices - (beta * log_prices).max())
            total += units @ (log_prices - weights @ log_prices / weights.sum())
        return total

    low, high = -1000.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if gradient(middle) > 0 else (low, middle)
    return low


def test_elasticities_match_bisection_reference(spark, awkward_data):
    listings = run_sql_definition("clean_games_by_app_id", awkward_data)
    genres_by_app = {
        row["app_id"]: set(map(str.strip, row["Genres"].split(","))) for row in listings
    }
    sales_by_genre = defaultdict(lambda: defaultdict(list))
    for sale in run_sql_definition("sales_days", awkward_data):
        for genre in genres_by_app.get(sale["app_id"], ()):
            if genre.lower() not in ("", "unknown") and sale["price_cents"]:
                app_month = sale["app_id"], sale["sale_day"].month
                sales_by_genre[genre][app_month].append(
                    (sale["price_cents"], sale["units"])
                )

    actual = {
        row[0]: row[1:]
        for row in collect_rows(price_elasticity_by_genre(spark, awkward_data))
    }
    assert set(actual) == set(sales_by_genre) != set()
    for genre, sales_groups in sales_by_genre.items():
        daily_sales = sum(sales_groups.values(), [])
        totals = (
            len({app_id for app_id, _ in sales_groups}),
            len(daily_sales),
            sum(n for _, n in daily_sales),
        )
        assert actual[genre] == (
            *totals,
            pytest.approx(find_best_exponent(sales_groups.values()), abs=1e-6),
        )
