"""Ridge regression on named sparse terms, fitted from a single aggregation of the input.

Each row has a ``target`` and ``terms``, a map from term name to value. The fit minimises the sum
of squared residuals plus the sum of squared coefficients. The intercept is not penalised.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from priceloom.operators.joins import join_lookup
from priceloom.operators.tables import aggregate
from priceloom.session import shuffle_partitions
from priceloom.sources.workspace import materialize, materialize_as_table

INTERCEPT = "intercept"

# Up to this many terms, the normal equations are collected and solved on the driver.
MAX_DIRECT_TERMS = 2500
# Tile size for computing the outer product of a group's term vector.
TERMS_PER_TILE = 256
# Relative residual tolerance at which the iterative solver stops.
TOLERANCE = 1e-11

# The target is included in the cross products as an extra term, under this reserved name.
_TARGET_TERM = ""


def fit_ridge(
    df: DataFrame,
    group: str | None = None,
    keep: str = "true",
    max_direct_terms: int = MAX_DIRECT_TERMS,
) -> DataFrame:
    """Fit a ridge model and return ``term``, ``games_count`` (non-zero rows) and ``coefficient``.

    ``keep`` is a SQL predicate on ``term`` and ``games_count`` that selects the terms to include.

    If ``group`` is set, each value of that column also gets a penalised effect. Any number of
    groups is supported because their effects are eliminated analytically: a group's optimal effect
    is always ``sum(residuals) / (group size + 1)``.
    """
    products = materialize(_build_normal_equations(df, group))
    terms = products.filter(f"term = other AND term != '{_TARGET_TERM}'").select(
        "term", "games_count"
    )
    terms = terms.filter(keep)
    collected_terms = terms.take(max_direct_terms + 1)
    if len(collected_terms) <= max_direct_terms:
        return _solve_directly(products, dict(sorted(collected_terms)))
    return _solve_conjugate_gradient(products, terms)


def predict(df: DataFrame, key: str, coefficients: DataFrame, group: str) -> DataFrame:
    """Return ``key`` and ``prediction`` per row, estimating group effects from labelled rows."""
    term_values = df.selectExpr(
        key,
        group,
        "target",
        f"explode(map_concat(terms, map('{INTERCEPT}', 1D))) AS (term, value)",
    )
    weighted = join_lookup(
        term_values, coefficients.select("term", "coefficient"), ["term"]
    )
    fitted = materialize(
        aggregate(
            weighted, [key, group, "target"], "sum(value * coefficient) AS fitted"
        )
    )
    group_effects = aggregate(
        fitted,
        [group],
        "coalesce(sum(target - fitted), 0) / (count(target) + 1) AS effect",
        "count(*) AS members",
    )
    with_effects = join_lookup(fitted, group_effects, [group], matches="members")
    return with_effects.selectExpr(key, "fitted + effect AS prediction")


def _build_normal_equations(df: DataFrame, group: str | None) -> DataFrame:
    """Build the penalised normal equations, with one ``product`` per (``term``, ``other``) pair."""
    entries = f"map_entries(map_concat(terms, map('{INTERCEPT}', 1D, '{_TARGET_TERM}', target)))"
    vectors = df.selectExpr(
        f"{entries} AS entries",
        "entries AS others",
        "true AS is_square",
        "1D AS weight",
    )
    if group:
        term_values = df.selectExpr(group, f"inline({entries})")
        group_sums = aggregate(term_values, [group, "key"], "sum(value) AS value")
        vectors = vectors.unionByName(_compute_group_corrections(group_sums, group))

    exploded = vectors.selectExpr("*", "posexplode(entries) AS (i, a)")
    pairs = exploded.selectExpr("*", "posexplode(others) AS (j, b)").filter(
        "i <= j OR NOT is_square"
    )
    triangle = aggregate(
        pairs.selectExpr(
            "a.key AS term", "b.key AS other", "a.value * b.value AS value", "weight"
        ),
        ["term", "other"],
        "sum(weight * value) AS product",
        "count_if(weight > 0 AND value != 0) AS games_count",
    )
    symmetric_pairs = "array_distinct(array(struct(term, other), struct(other AS term, term AS other)))"
    return aggregate(
        triangle.selectExpr("product", "games_count", f"inline({symmetric_pairs})"),
        ["term", "other"],
        f"sum(product) + int(term = other AND term != '{INTERCEPT}') AS product",
        "sum(games_count) AS games_count",
    )


def _compute_group_corrections(group_sums: DataFrame, group: str) -> DataFrame:
    """Split each group's term sums into tile pairs to distribute the outer product across tasks."""
    vectors = aggregate(
        group_sums,
        [group],
        "sort_array(collect_list(struct(key, value))) AS terms",
        f"-1 / (max(value) FILTER (WHERE key = '{INTERCEPT}') + 1) AS weight",
    )
    tile_i, tile_j = (
        f"slice(terms, {n} * {TERMS_PER_TILE} + 1, {TERMS_PER_TILE})" for n in "ij"
    )
    return (
        vectors.selectExpr(
            "*", f"explode(sequence(0, int((size(terms) - 1) / {TERMS_PER_TILE}))) j"
        )
        .selectExpr("*", "explode(sequence(0, j)) AS i")
        .selectExpr(
            group, "i", "j", f"{tile_i} AS entries", f"{tile_j} AS others", "weight"
        )
        .repartition(shuffle_partitions(group_sums.sparkSession), group, "i", "j")
        .selectExpr("entries", "others", "i = j AS is_square", "weight")
    )


def _solve_directly(products: DataFrame, term_counts: dict[str, int]) -> DataFrame:
    terms = [*term_counts, _TARGET_TERM]
    index = products.sparkSession.createDataFrame(
        pa.table([terms, range(len(terms))], ["a", "b"])
    )
    cells = (
        products.join(broadcast(index.toDF("term", "row")), "term")
        .join(broadcast(index.toDF("other", "column")), "other")
        .selectExpr(f"int(row * {len(terms)} + column) AS cell", "product")
        .toArrow()
    )
    matrix = np.zeros((len(terms), len(terms)))
    matrix.flat[cells["cell"].to_numpy()] = cells["product"].to_numpy()
    solution = {
        "term": pa.array(term_counts, pa.string()),
        "games_count": pa.array(term_counts.values(), pa.int64()),
        "coefficient": np.linalg.solve(matrix[:-1, :-1], matrix[:-1, -1]),
    }
    return products.sparkSession.createDataFrame(pa.table(solution))


def _solve_conjugate_gradient(products: DataFrame, terms: DataFrame) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradient, keeping all vectors in DataFrames."""
    rhs_and_diag = aggregate(
        products,
        ["term"],
        f"max(product) FILTER (WHERE other = '{_TARGET_TERM}') AS residual",
        "max(product) FILTER (WHERE other = term) AS diagonal",
    )
    state = terms.join(rhs_and_diag, "term").selectExpr(
        "*", "0D AS coefficient", "0D AS direction"
    )
    error = previous_error = initial_error = _collect_sum(
        state, "residual * residual / diagonal"
    )
    while error > TOLERANCE**2 * initial_error:
        state = state.selectExpr(
            "* EXCEPT (direction)",
            f"residual / diagonal + {error / previous_error}D * direction AS direction",
        )
        joined = join_lookup(
            products, state.selectExpr("term AS other", "direction"), ["other"]
        )
        matvec = aggregate(joined, ["term"], "sum(product * direction) AS image")
        state = materialize_as_table(state.join(matvec, "term"))
        step_size = error / _collect_sum(state, "direction * image")
        state = state.selectExpr(
            "* EXCEPT (coefficient, residual, image)",
            f"coefficient + {step_size}D * direction AS coefficient",
            f"residual - {step_size}D * image AS residual",
        )
        previous_error = error
        error = _collect_sum(state, "residual * residual / diagonal")
    return state.select("term", "games_count", "coefficient")


def _collect_sum(df: DataFrame, expr: str) -> float:
    return df.selectExpr(f"sum({expr})").first()[0]
