"""Pairs of texts whose sets of trigrams are alike, without comparing all pairs of a group.

MinHash banding proposes buckets of likely partners, and every proposed pair is checked exactly.
A group that fits one task finds its buckets there, so that its texts are shuffled once instead of
once per band. The bands of a larger group are spread over all tasks.

A crowded bucket is not cut short. It is split by its members' rarest trigrams, which loses no
similar pair, and whatever is still large after that is tiled over many tasks.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrow_udf,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    xxhash64,
)

from priceloom.operators.joins import join_lookup, get_max_rows_per_task
from priceloom.operators.tables import aggregate
from priceloom.sources.workspace import materialize_as_table, materialize_with_stats

HASHES_PER_BAND = 8
# The chance of missing a pair right at the threshold. It falls fast above, to 0 for equal sets.
MISS_RATE = 0.003

MAX_BUCKET_SIZE = 64
TILE_SIZE = 1000

# Three code points from every position, except from the middle of a surrogate pair.
_TRIGRAM_PATTERN = r"(?s)(?![\x{DC00}-\x{DFFF}])(?=(...))"
_HASH_BATCH_SIZE = 5000

_Hasher = Callable[[pa.Array], np.ndarray]


def extract_trigrams(text: str) -> Column:
    """The different runs of three code points in the whole of a text column, lower-cased."""
    return array_distinct(regexp_extract_all(lower(text), lit(_TRIGRAM_PATTERN), 1))


def find_similar_pairs(
    rows: DataFrame,
    group: str,
    text: str,
    threshold: float,
    crowded: int = MAX_BUCKET_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """``text_a`` before ``text_b``, their ``group``, and the Jaccard ``similarity`` of trigrams.

    Only texts of one group are compared, and a text without trigrams matches nothing.
    """
    if not 0.7 <= threshold <= 1:
        raise ValueError("The similarity threshold must lie from 0.7 to 1")
    texts = rows.selectExpr(f"{group} AS scope", f"{text} AS text")
    usable = texts.filter("scope IS NOT NULL AND length(lower(text)) >= 3")
    items = materialize_with_stats(
        usable.withColumn("item", monotonically_increasing_id())
    )
    # A piece has this many texts on average, and so has room for one more whole group.
    piece_rows = max(get_max_rows_per_task(rows.sparkSession) // 2, 1)
    sizes = aggregate(items.table, ["scope"], "count(*) AS texts").filter(
        f"texts > {piece_rows}"
    )
    sized = join_lookup(items.table, sizes, ["scope"], "left", matches="texts")
    small, large = (
        sized.filter(f"texts IS {kind}").drop("texts") for kind in ("NULL", "NOT NULL")
    )

    hasher = _make_band_hasher(_compute_num_bands(threshold))
    pieces = items.rows // piece_rows + 1
    shared = _build_local_buckets(small, hasher, pieces).unionByName(
        _build_distributed_buckets(large, hasher)
    )
    members = materialize_as_table(
        shared.withColumn("length", size(extract_trigrams("text")))
    )

    in_crowds = members.filter(f"members > {crowded}")
    if not in_crowds.isEmpty():
        split = _drop_singleton_buckets(_split_by_rare_trigrams(in_crowds, threshold))
        members = members.filter(f"members <= {crowded}").unionByName(split)

    # Going through a generator keeps the filter above the removal of repeated candidates.
    common = size(
        array_intersect(extract_trigrams("text_a"), extract_trigrams("text_b"))
    )
    checked = _generate_candidate_pairs(members, threshold, tile_size).withColumn(
        "n", explode(array(common))
    )
    return checked.selectExpr(
        "text_a", "text_b", f"scope AS {group}", "n / (lengths - n) AS similarity"
    ).filter(f"similarity >= {threshold}D")


def _compute_num_bands(threshold: float) -> int:
    band_misses = 1 - threshold**HASHES_PER_BAND
    return math.ceil(math.log(MISS_RATE, band_misses)) if band_misses else 1


def _make_band_hasher(bands: int) -> _Hasher:
    """One hash per band. Two texts agree on it with the eighth power of their similarity."""
    random = np.random.default_rng(0)
    shape = (bands, HASHES_PER_BAND)
    orderings = random.integers(2**32, size=shape, dtype=np.uint32) | 1
    mixers = random.integers(2**64, size=shape, dtype=np.uint64) | 1

    def of_texts(texts: list[str]) -> np.ndarray:
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        ends = np.cumsum([len(text) for text in texts])
        grams = points << 42 | np.roll(points, -1) << 21 | np.roll(points, -2)
        grams = np.delete(grams, np.concatenate([ends - 2, ends - 1]))
        starts = np.concatenate([[0], ends[:-1]]) - 2 * np.arange(len(texts))
        for mixer in mixers[0, :3]:
            grams = (grams ^ grams >> 31) * mixer
        values = (grams >> 32).astype(np.uint32)

        hashes = np.zeros((bands, len(texts)), dtype=np.uint64)
        for at in np.ndindex(shape):
            hashes[at[0]] += (
                np.minimum.reduceat(values * orderings[at], starts) * mixers[at]
            )
        return hashes.view(np.int64)

    def band_hashes(texts: pa.Array) -> np.ndarray:
        starts = range(0, len(texts), _HASH_BATCH_SIZE)
        return np.hstack(
            [of_texts(texts.slice(at, _HASH_BATCH_SIZE).to_pylist()) for at in starts]
        )

    return band_hashes


def _build_local_buckets(items: DataFrame, hasher: _Hasher, pieces: int) -> DataFrame:
    """The items of each shared ``bucket``, for whole groups that are dealt into ``pieces``.

    Similar texts meet in many bands. Of buckets with the very same ``members``, one is enough.
    """

    def shared(piece: pa.Table) -> pa.Table:
        marks = np.random.default_rng(0).integers(
            2**64, size=len(piece), dtype=np.uint64
        )
        found = []
        for buckets in hasher(piece["lowered"]) ^ piece["scope_hash"].to_numpy():
            order = np.argsort(buckets)
            same = np.diff(buckets[order]) == 0
            rows = order[np.append(same, False) | np.append(False, same)]
            names, starts, sizes = np.unique(
                buckets[rows], return_index=True, return_counts=True
            )
            found.append((rows, names, sizes, np.add.reduceat(marks[rows], starts)))
        rows, names, sizes, digests = map(np.concatenate, zip(*found))
        is_first = np.zeros(len(names), bool)
        is_first[np.unique(digests, return_index=True)[1]] = True
        kept = piece.select(["scope", "text", "item"]).take(
            rows[np.repeat(is_first, sizes)]
        )
        names, sizes = names[is_first], sizes[is_first]
        placed = kept.append_column("bucket", pa.array(np.repeat(names, sizes)))
        return placed.append_column("members", pa.array(np.repeat(sizes, sizes)))

    result = items.selectExpr("*", "bigint(NULL) AS bucket", "bigint(NULL) AS members")
    return (
        items.selectExpr("*", f"int(pmod(xxhash64(scope), {pieces})) AS piece")
        .repartitionById(pieces, "piece")
        .selectExpr("*", "lower(text) AS lowered", "xxhash64(scope) AS scope_hash")
        .groupBy("piece")
        .applyInArrow(shared, result.schema)
    )


def _build_distributed_buckets(items: DataFrame, hasher: _Hasher) -> DataFrame:
    """The items of each shared ``bucket``, with its ``members``, for groups of any size."""

    @arrow_udf("array<bigint>")
    def band_hashes(texts: pa.Array) -> pa.Array:
        hashes = hasher(texts)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(hashes)
        return pa.ListArray.from_arrays(offsets, hashes.T.ravel())

    band = explode(band_hashes(lower("text"))).alias("band")
    banded = items.select("item", xxhash64("scope").alias("scope"), "text").select(
        "*", band
    )
    return _drop_singleton_buckets(
        banded.selectExpr("item", "scope ^ band AS bucket")
    ).join(items, "item")


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """The entries that are not alone in their ``bucket``, with its number of ``members``."""
    sizes = aggregate(entries, ["bucket"], "count(*) AS members").filter("members > 1")
    return join_lookup(entries, sizes, ["bucket"], matches="members")


def _split_by_rare_trigrams(members: DataFrame, threshold: float) -> DataFrame:
    """Move each member into one smaller bucket for each of its rarest trigrams.

    A similar text lacks at most ``1 - threshold`` of a member's trigrams. So two similar members
    always share one of their first few, in any order that the whole bucket agrees on.
    """
    entries = members.withColumn(
        "trigram", explode(extract_trigrams("text"))
    ).selectExpr("item", "bucket", "xxhash64(bucket, trigram) AS part")
    counts = aggregate(entries, ["part"], "count(*) AS uses")
    ranked = aggregate(
        join_lookup(entries, counts, ["part"], matches="uses"),
        ["item", "bucket"],
        "sort_array(collect_list(struct(uses, part))).part AS parts",
    )
    rarest = f"slice(parts, 1, length - int(ceil(length * {threshold})) + 1)"
    return materialize_as_table(
        ranked.join(members, ["item", "bucket"]).selectExpr(
            "item", "scope", "text", "length", f"explode({rarest}) AS bucket"
        )
    )


def _generate_candidate_pairs(
    members: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """The different pairs that share a bucket and are close enough in size to be similar."""
    tiles = f"ceil(members / {tile_size})"
    tiled = members.selectExpr(
        "bucket",
        "scope",
        f"pmod(xxhash64(item), {tiles})",
        f"explode(sequence(0, {tiles} - 1))",
        "text",
        "length",
    )
    left = tiled.toDF("bucket", "scope", "tile_a", "tile_b", "text_a", "length_a")
    right = tiled.toDF("bucket", "scope", "tile_b", "tile_a", "text_b", "length_b")
    return (
        left.join(right, ["bucket", "scope", "tile_a", "tile_b"])
        .filter("text_a < text_b")
        .filter(
            f"least(length_a, length_b) >= {threshold} * greatest(length_a, length_b)"
        )
        .selectExpr("scope", "text_a", "text_b", "length_a + length_b AS lengths")
        .distinct()
    )
