"""Resolve game identities across renames and relistings."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from priceloom.functions.text import normalize
from priceloom.operators.components import connected_components
from priceloom.operators.joins import join_lookup
from priceloom.operators.tables import aggregate, union_all
from priceloom.plans.catalogue.cleaning import conform_to_catalogue, drop_blank_names
from priceloom.sources.workspace import materialize


def build_identity_clusters(exports: Iterable[DataFrame]) -> DataFrame:
    """Assign each ``app_id`` to a cluster: the connected component of ids linked by shared names.

    Each id is linked only to the minimum id for each of its names, so the edge count is linear
    rather than quadratic in the number of listings that share a name.
    """
    records = drop_blank_names(
        union_all(conform_to_catalogue(raw, ["app_id"]) for raw in exports)
    )
    normalized = records.dropna(subset="app_id").select(
        "app_id", normalize(col("Name")).alias("Name")
    )
    app_names = materialize(normalized.distinct())
    name_stats = aggregate(
        app_names, ["Name"], "min(app_id) AS lowest", "count(*) AS apps"
    )
    edges = join_lookup(
        app_names, name_stats.filter("apps > 1"), ["Name"], matches="apps"
    )
    components = connected_components(edges.select("app_id", "lowest"))

    # Count each name only at its minimum id, so summing over a cluster does not double count.
    candidate_roots = union_all(
        [
            app_names.selectExpr("app_id", "app_id AS root", "0 AS names"),
            name_stats.selectExpr("lowest AS app_id", "lowest AS root", "1 AS names"),
            components.selectExpr("node AS app_id", "root", "0 AS names"),
        ]
    )
    apps = materialize(
        aggregate(
            candidate_roots,
            ["app_id"],
            "min(root) AS cluster_id",
            "sum(names) AS names",
        )
    )
    cluster_sizes = aggregate(
        apps, ["cluster_id"], "count(*) AS all_apps", "sum(names) AS all_names"
    )
    with_sizes = join_lookup(
        apps, cluster_sizes.filter("all_apps > 1"), ["cluster_id"], "left", "all_apps"
    )
    return with_sizes.selectExpr(
        "app_id",
        "cluster_id",
        "coalesce(all_apps, 1) AS cluster_apps",
        "coalesce(all_names, names) AS cluster_names",
    )
