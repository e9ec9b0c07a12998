"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Find each set's shared shingles and their frequencies in one shuffle (:mod:`shingles`). This
   defines the global order: unshared shingles first, then shared ones by ascending frequency.
3. Apply prefix filtering: similar sets must share a prefix element. Each such element is assigned a
   *hub* from the sets containing it, so a set is shuffled once per hub instead of once per element.
4. Split each hub's neighbourhood into tiles of bounded size, and join each tile using a trie
   (:mod:`prefix_tree`).
5. Join across the tiles of large neighbourhoods. Only sets outside the largest component can add a
   connection, so only those are reindexed. This keeps the cost linear for large duplicate groups.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from priceloom.llm.corpus import (
    materialize_in_small_batches,
    exclude_documents,
    deduplicate_documents,
)
from priceloom.llm.prefix_tree import all_links, spanning_links
from priceloom.llm.shingles import (
    MIN_FREQUENCY,
    summarize_shingle_sets,
    find_shared_elements,
)
from priceloom.operators.components import connected_components
from priceloom.operators.joins import join_lookup
from priceloom.operators.tables import aggregate
from priceloom.sources.workspace import materialize_as_table


@dataclass(frozen=True)
class JoinSettings:
    """``shingle_words`` and ``threshold`` define a match; the other settings tune performance."""

    shingle_words: int = 5
    threshold: float = 0.8
    tile_sets: int = 256
    hot_frequency: int = MIN_FREQUENCY

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.tile_sets) < 1:
            raise ValueError(
                f"The threshold must be in (0, 1] and the sizes positive: {self}"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, free of floating-point error."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Two documents match if the Jaccard similarity of their shingle sets is at or above the
    threshold. ``component_id`` is the smallest id in the connected component, ``class_id`` is the
    smallest id with the same shingle set, and ``is_leader`` flags the component's representative.

    Texts that are null or have no words have no shingles and never match. Rows with a null id never
    match and get a null ``component_id``. Rows with the same id are treated as one document in one
    component; if their texts differ, the one with the most shingles is compared. Empty input
    returns no rows, and other columns are ignored.
    """
    members, shingle_sets = _prepare_shingle_sets(docs, settings)
    neighbours = _build_neighbourhoods(shingle_sets, settings)

    def find_spanning_edges(tiles: DataFrame) -> DataFrame:
        return _join_tiles(
            tiles, shingle_sets, settings, spanning_links, "first long, second long"
        )

    components = connected_components(
        find_spanning_edges(_build_diagonal_tiles(neighbours))
    )
    unmerged = materialize_as_table(
        _find_unmerged_members(neighbours.filter("tiles > 1"), components)
    )
    if not unmerged.isEmpty():
        cross_tile_edges = find_spanning_edges(
            _build_tile_pairs(unmerged, neighbours, settings)
        )
        components = connected_components(components.union(cross_tile_edges))
    member_components = join_lookup(
        members, components.withColumnRenamed("node", "class_id"), ["class_id"], "left"
    )
    return member_components.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, class_id) AS component_id",
        "class_id",
        "root IS NULL AND is_representative AS is_leader",
        "text_hash",
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and a ``doc_id`` to ``class_id`` mapping.

    Each pair has class ids ``first`` < ``second`` and their ``jaccard`` similarity. The output is
    quadratic in the size of a near-duplicate group. :func:`find_near_duplicate_groups` avoids that
    cost and documents the edge cases.
    """
    members, shingle_sets = _prepare_shingle_sets(docs, settings)
    neighbours = _build_neighbourhoods(shingle_sets, settings)
    tiles = _build_tile_pairs(neighbours.select("hub", "doc_id"), neighbours, settings)
    pairs = _join_tiles(
        tiles,
        shingle_sets,
        settings,
        all_links,
        "first long, second long, jaccard double",
    )
    return pairs.distinct(), members.select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    groups = materialize_as_table(find_near_duplicate_groups(docs, settings))
    return _filter_and_deduplicate(docs, groups, "is_leader")


def _filter_and_deduplicate(
    docs: DataFrame, doc_metadata: DataFrame, predicate: str
) -> DataFrame:
    """Filter ``docs`` by a SQL predicate on ``doc_metadata`` and drop duplicate rows."""
    key_counts = doc_metadata.filter(predicate).groupBy("doc_id", "text_hash").count()
    filtered = exclude_documents(docs, doc_metadata.filter(f"NOT ({predicate})"))
    return deduplicate_documents(filtered, key_counts.filter("count > 1"))


def _prepare_shingle_sets(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row's class, and sorted ``elements`` for classes with enough overlap to match."""
    docs = docs.select("doc_id", "text")
    summaries, frequent_shingles = summarize_shingle_sets(
        docs, settings.shingle_words, settings.hot_frequency
    )
    members = materialize_as_table(_assign_equivalence_classes(summaries))
    is_eligible = "is_representative AND size > 0 AND doc_id IS NOT NULL"
    sizes = members.filter(is_eligible).select("doc_id", "size").distinct()
    total_shingles = (
        members.filter(is_eligible).selectExpr("coalesce(sum(size), 0)").first()[0]
    )

    representatives = _filter_and_deduplicate(docs, members, is_eligible)
    shared_elements = find_shared_elements(
        representatives, settings.shingle_words, total_shingles, frequent_shingles
    )
    element_weights = aggregate(
        shared_elements.repartition("doc_id"),
        ["doc_id", "frequency", "element"],
        "sum(weight) AS weight",
    )
    shingle_sets = aggregate(
        element_weights,
        ["doc_id"],
        "sort_array(collect_list(struct(frequency, element, weight))) AS elements",
        "sum(weight) AS shared",
    )
    numerator, denominator = settings.exact_threshold.as_integer_ratio()
    candidates = shingle_sets.join(sizes, "doc_id").filter(
        f"{denominator} * shared >= {numerator} * size"
    )
    return members, materialize_in_small_batches(candidates)


def _assign_equivalence_classes(summaries: DataFrame) -> DataFrame:
    """Group rows by identical shingle set, adding ``class_id`` and ``is_representative``."""
    documents = aggregate(
        summaries.filter("doc_id IS NOT NULL"),
        ["doc_id"],
        "max(struct(size, digest, text_hash)) AS chosen",
    ).withColumn("digest", col("chosen.digest"))
    duplicate_classes = aggregate(
        documents.filter("chosen.size > 0"),
        ["digest"],
        "min(doc_id) AS class_id",
        "count(*) AS copies",
    ).filter("copies > 1")
    doc_classes = join_lookup(
        documents, duplicate_classes, ["digest"], "left", matches="copies"
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "chosen.text_hash AS chosen_hash",
    )
    return summaries.join(doc_classes, "doc_id", "left").selectExpr(
        "doc_id",
        "text_hash",
        "size",
        "class_id",
        "coalesce(doc_id = class_id AND text_hash = chosen_hash, true) AS is_representative",
    )


def _build_neighbourhoods(shingle_sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign sets to hubs and tiles so that every similar pair shares a ``hub``."""
    numerator, denominator = settings.exact_threshold.as_integer_ratio()
    exploded = shingle_sets.selectExpr(
        "doc_id", "size", "shared", "posexplode(elements) AS (place, entry)"
    )
    prefixes = exploded.selectExpr(
        "doc_id",
        "size",
        "shared",
        "entry.element",
        "sum(entry.weight) OVER (PARTITION BY doc_id ORDER BY place DESC) AS remaining",
    ).filter(f"{denominator} * remaining >= {numerator} * size")
    prefixes = materialize_as_table(prefixes)
    # Pick the set with the lowest fraction of unshared shingles: it most likely matches the rest.
    hubs = aggregate(
        prefixes,
        ["element"],
        "min(struct(1 - shared / size, doc_id)).doc_id AS hub",
        "min(size) AS smallest",
        "count(*) AS holders",
    ).filter("holders > 1")
    hub_members = (
        join_lookup(prefixes, hubs, ["element"], matches="holders")
        .filter(
            f"{denominator + numerator} * remaining >= {numerator} * (size + smallest)"
        )
        .selectExpr("hub", "explode(array(doc_id, hub)) AS doc_id")
        .distinct()
    )
    return materialize_as_table(
        _assign_tiles(materialize_as_table(hub_members), settings, least=2)
    )


def _assign_tiles(
    members: DataFrame, settings: JoinSettings, least: int = 1
) -> DataFrame:
    """Hash-partition each hub's members into tiles, dropping hubs with under ``least`` members."""
    hub_sizes = members.groupBy("hub").count().filter(f"count >= {least}")
    return join_lookup(members, hub_sizes, ["hub"], matches="count").selectExpr(
        "hub",
        "doc_id",
        f"ceil(count / {settings.tile_sets}) AS tiles",
        "pmod(xxhash64(doc_id), tiles) AS tile",
    )


def _build_diagonal_tiles(neighbours: DataFrame) -> DataFrame:
    """Pair each tile with itself, replicating the hub to all tiles to connect their components."""
    return neighbours.selectExpr(
        "hub",
        "doc_id",
        "explode(IF(doc_id = hub, sequence(0, tiles - 1), array(tile))) AS stored_tile",
    ).selectExpr("*", "stored_tile AS probe_tile", "true AS is_stored")


def _find_unmerged_members(neighbours: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of each neighbourhood that are not yet in its largest component."""
    member_components = neighbours.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    member_components = member_components.selectExpr(
        "hub", "doc_id", "coalesce(root, doc_id) AS component"
    )
    largest_components = aggregate(
        member_components.groupBy("hub", "component").count(),
        ["hub"],
        "max(struct(count, component)).component AS largest",
        "sum(count) AS members",
    )
    joined = join_lookup(
        member_components, largest_components, ["hub"], matches="members"
    )
    return joined.filter("component != largest").select("hub", "doc_id")


def _build_tile_pairs(
    build_members: DataFrame, neighbours: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Pair each tile of ``build_members`` with every probe tile in the same neighbourhood."""
    build_members = materialize_as_table(_assign_tiles(build_members, settings))

    def replicate_across_tiles(side: DataFrame, other_side: DataFrame) -> DataFrame:
        tile_counts = other_side.selectExpr("hub", "tiles AS other_tiles").distinct()
        return join_lookup(side, tile_counts, ["hub"]).selectExpr(
            "hub",
            "doc_id",
            "tile",
            "explode(sequence(0, other_tiles - 1)) AS other_tile",
        )

    build_side = replicate_across_tiles(build_members, neighbours).toDF(
        "hub", "doc_id", "stored_tile", "probe_tile"
    )
    probe_side = replicate_across_tiles(neighbours, build_members).toDF(
        "hub", "doc_id", "probe_tile", "stored_tile"
    )
    return build_side.withColumn("is_stored", lit(True)).unionByName(
        probe_side.withColumn("is_stored", lit(False))
    )


def _join_tiles(
    tiles: DataFrame,
    shingle_sets: DataFrame,
    settings: JoinSettings,
    find_edges: Callable[[pa.Table, Fraction], pa.Table],
    schema: str,
) -> DataFrame:
    threshold = settings.exact_threshold

    def join_tile(tile: pa.Table) -> pa.Table:
        return find_edges(tile, threshold)

    tiles_with_sets = tiles.join(shingle_sets.drop("shared"), "doc_id")
    return tiles_with_sets.groupBy("hub", "stored_tile", "probe_tile").applyInArrow(
        join_tile, schema
    )
