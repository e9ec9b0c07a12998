"""Read corpus tables and apply per-document filtering, replication and deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    to_json,
    xxhash64,
)

from priceloom.llm.bloom import split_by_membership
from priceloom.operators.joins import can_broadcast, join_lookup, salted_join
from priceloom.operators.ranking import deduplicate_by_key
from priceloom.session import session_settings
from priceloom.sources.tables import input_path, read_table
from priceloom.sources.workspace import materialize_as_table, materialize_with_stats

CORPUS_COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url", "html"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "quality"),
}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the named corpus table from ``data_dir``."""
    return read_table(spark, input_path(data_dir, table), CORPUS_COLUMNS[table])


def text_hash() -> Column:
    """Hash ``text`` to distinguish documents with a duplicate or null ``doc_id``."""
    return xxhash64("text").alias("text_hash")


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize ``df`` using small Arrow batches to limit Python UDF memory usage.

    Spark's default batches are up to 64 MB, and several copies are held outside the executor heap.
    """
    with session_settings(
        df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
    ):
        return materialize_as_table(df)


def replicate_documents(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` value in ``copy_counts`` (default 1).

    Rows are matched on ``doc_id`` and ``text_hash``. Only counts other than 1 are joined, so no
    text is shuffled as long as they can be broadcast. Otherwise, a Bloom filter keeps nearly all
    unaffected documents out of the shuffle.
    """
    joined = _join_copy_counts(docs, copy_counts.filter("copies != 1"))
    repeats = array_repeat(lit(0), coalesce("copies", lit(1)))
    return joined.select("document", explode(repeats)).select("document.*")


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` and text hash are in ``excluded_keys``, preserving all columns."""
    return replicate_documents(docs, excluded_keys.withColumn("copies", lit(0)))


def deduplicate_documents(docs: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Deduplicate the rows of ``docs`` whose ``doc_id`` and text hash are in ``duplicate_keys``.

    Only those rows are shuffled, after map-side deduplication.
    """
    if duplicate_keys.isEmpty():
        return docs
    joined = _join_copy_counts(docs, duplicate_keys.withColumn("copies", lit(1)))
    deduplicated = deduplicate_by_key(
        joined.filter("copies = 1"), ["identity"], [to_json("document")]
    )
    return (
        joined.filter("copies IS NULL").unionByName(deduplicated).select("document.*")
    )


def _join_copy_counts(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Left join ``copies``, nesting each row in a ``document`` struct to avoid name collisions."""

    def build_join_key(hash_col: Column) -> Column:
        # A struct key makes the join null-safe: null fields compare as equal.
        return struct(col("doc_id").cast("long").alias("doc_id"), hash_col).alias(
            "identity"
        )

    keyed_docs = docs.select(build_join_key(text_hash()), struct("*").alias("document"))
    counts_by_key = copy_counts.groupBy(build_join_key(col("text_hash"))).agg(
        F.max("copies").alias("copies"), count("*").alias("rows")
    )
    lookup = materialize_with_stats(counts_by_key)
    if can_broadcast(lookup):
        return join_lookup(keyed_docs, lookup, ["identity"], "left")
    candidates, unmatched = split_by_membership(keyed_docs, lookup, "identity")
    joined = salted_join(candidates, lookup.table, ["identity"], "left", matches="rows")
    return joined.unionByName(unmatched, allowMissingColumns=True)
