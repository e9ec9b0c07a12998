"""Test the dashboard star schema and refresh with recovery against hand-computed values."""

import pytest
from pyspark.sql.functions import col, explode, expr

from priceloom.errors import ReferentialIntegrityError
from priceloom.operators.ranking import with_rank
from priceloom.plans.catalogue.cleaning import clean_export
from priceloom.plans.dashboard.star_schema import StarSchema
from priceloom.plans.marts.queries import refresh_with_recovery
from tests.helpers import (
    assert_same_rows,
    at,
    get_file_mtimes,
    make_df,
    collect_rows,
    count_shuffled_rows,
    write_data_folder,
)


def listings(*rows):
    fields = ("game_name", "price", "release_date", "genres", "positive")
    return [
        {"row_id": row_id, **dict(zip(fields, row))} for row_id, row in enumerate(rows)
    ]


def test_surrogate_keys_are_stable_across_loads(spark, tmp_path):
    first = listings(
        ("B", "4", "Mar 2008", "X,Y,X", "3"), ("C", "-1", "soon", "unknown", "1")
    )
    second = listings(
        ("A", "8", "Mar 2008", "W,Y", "5"), ("B", "0", "Mar 2008", "Y", "4")
    )
    first, second = (
        clean_export(make_df(spark, "games_raw", rows)) for rows in (first, second)
    )
    model = StarSchema(spark, str(tmp_path))
    model.load(1, first)
    first_mtimes = get_file_mtimes(tmp_path)
    model.load(2, second)
    second_mtimes = get_file_mtimes(tmp_path)
    StarSchema(spark, str(tmp_path)).load(1, first)
    assert (
        first_mtimes.items()
        < second_mtimes.items()
        == get_file_mtimes(tmp_path).items()
    )

    metrics = collect_rows(model.figures())
    keys = {row[1:4] for row in metrics}
    assert (
        len(keys) == len({key[:2] for key in keys}) == len({key[::2] for key in keys})
    )
    assert min(key[2] for key in keys) > 0
    actual = {
        (row[0], row[2]): row[4:]
        for row in metrics
        if row[1] in ("genre", "release_month")
    }
    assert actual == {
        **dict.fromkeys([(1, "X"), (1, "Y"), (1, "2008-03")], (1, 3, 4.0)),
        (1, "Unknown"): (1, 1, None),
        **dict.fromkeys([(2, "Y"), (2, "2008-03")], (2, 9, 8.0)),
        (2, "W"): (1, 5, 8.0),
    }

    genre_dim = model.dimensions["genre"]
    genre_dim.add(3, genre_dim.read().filter("member = 'Y'"))
    with pytest.raises(ReferentialIntegrityError, match="genre key 3 has 2 members"):
        model.check_keys()


def test_load_shuffles_games_once_and_checks_referential_integrity(spark, tmp_path):
    seed_df = clean_export(make_df(spark, "games_raw", listings(("A", "4"))))
    games_df = seed_df.withColumn(
        "Name", explode(expr("cast(sequence(1, 3000) AS array<string>)"))
    )
    model = StarSchema(spark, str(tmp_path))
    assert count_shuffled_rows(spark, lambda: model.load(1, games_df)) < 1.5 * 3000
    members = enumerate(sorted(map(str, range(1, 3001))), start=1)
    assert_same_rows(model.dimensions["game"].read().drop("first_load"), list(members))

    model.bridge.add(2, model.bridge.read().withColumn("game_key", col("game_key") + 1))
    with pytest.raises(ReferentialIntegrityError, match="game key 3001 has 0 members"):
        model.check_keys()


def test_rank_is_global_across_range_partitions_and_equal_for_ties(spark, as_if_large):
    values = [n * n % 37 for n in range(50)]
    ranked_df = with_rank(
        make_df(spark, "value int", [(value,) for value in values]), "value", "rank"
    )
    values.sort()
    expected = [
        (v, values.index(v) + 1, values.index(v) == n) for n, v in enumerate(values)
    ]
    assert_same_rows(ranked_df, expected)


def test_refresh_with_recovery_counts_recovered_rows(spark, tmp_path):
    misaligned_csv = (
        "AppID,Name,Release date,Estimated owners,Price,DiscountAdd-ons\n"
        "1,A,Oct 2020,0 - 5,2.50,70,3\n"
    )
    files = [(file_id, "a.csv", at(file_id), misaligned_csv) for file_id in (1, 2)]
    typed_rows = listings(
        ("A", "99", "May 2020"), ("B", "4.50", "4Q08"), ("C", "7", "Late 2008")
    )
    data_dir = write_data_folder(tmp_path, export_files=files, games_typed=typed_rows)
    expected = [(10, 2, 3.5, 3.5, 2.5, 4.5, "Oct", 1, 1)]
    assert_same_rows(refresh_with_recovery(spark, data_dir), expected)
