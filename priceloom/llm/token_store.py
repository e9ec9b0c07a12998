"""Store tokenized documents as ORC files, sorted by ascending document id.

ORC stores the token ids of all documents in a stripe as one run-length encoded integer stream. Its
row index holds min/max statistics and a Bloom filter on ``doc_id`` for each row group, so lookups
can prune files, stripes and row groups. Spark splits files at stripes and reads them in parallel.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from priceloom.llm.tokenization import BLOCK_BYTES, tokenize_text
from priceloom.operators.running import OrderedGroups
from priceloom.session import session_settings
from priceloom.sources.locations import Location
from priceloom.sources.publishing import StagedOutput
from priceloom.sources.tables import opening

STORE_SCHEMA = "doc_id long, ids array<int>"
END_ID = 2

# A row holds thousands of token ids, so Spark's default batches would take tens of megabytes each.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES - (64 << 10)),
    "spark.sql.orc.columnarReaderBatchSize": "50",
    "spark.sql.orc.columnarWriterBatchSize": "50",
}


@dataclass(frozen=True)
class OrcLayout:
    """ORC file layout settings.

    Smaller stripes and row groups improve parallelism and pruning at the cost of more metadata.
    """

    stripe_bytes: int = 32 << 20
    rows_per_group: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, str]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": "zstd",
            "orc.compression.zstd.level": "1",
            # This version has bit-packed run-length encoding; the older one has no Bloom filters.
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": "1000",
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_group),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    layout: OrcLayout = OrcLayout(),
) -> DataFrame:
    """Write each text's token ids, followed by ``end_id``, to ``path`` and return the stored data.

    Null or empty text yields only ``end_id``. Null document ids sort first, and ties are broken by
    text hash. Duplicate rows are all written. Empty input produces an empty store.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    sort_keys = ["doc_id", xxhash64("text")]
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    # Sort first so the range partitioner's sampling pass does not run the tokenizer.
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    token_ids = tokenize_text(spark, "text", tokenizer_path, end_id)
    writer = sorted_df.select("doc_id", token_ids.alias("ids")).write.options(
        **layout.options()
    )
    with session_settings(spark, _SMALL_BATCH_CONF), StagedOutput(
        Location(spark, path), writer.orc
    ) as staged:
        staged.publish()
    return read_token_store(spark, path)


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id`` and ``ids`` for all documents, or for a few ``doc_ids`` via the indexes."""
    with opening(spark, path):
        tokens_df = spark.read.schema(STORE_SCHEMA).orc(path)
    return (
        tokens_df if doc_ids is None else tokens_df.filter(col("doc_id").isin(*doc_ids))
    )


def build_token_index(tokens_df: DataFrame) -> DataFrame:
    """Return each document's ``start`` offset in the token stream, ``n_tokens`` and ``ids_crc32``.

    The checksum is computed over the token ids as little-endian unsigned 32-bit integers.
    """

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<u4")
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64()
        )

    summary_df = tokens_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        arrow_udf(compute_checksums, "long")("ids").alias("ids_crc32"),
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("split"),
    ).withColumn("place", monotonically_increasing_id())
    with session_settings(tokens_df.sparkSession, _SMALL_BATCH_CONF):
        ordered_docs = OrderedGroups.of(
            summary_df, [], ["doc_id", "file", "split", "place"]
        )
    offsets_df = ordered_docs.running(sum_before={"start": "n_tokens"})
    return offsets_df.select("doc_id", "start", "n_tokens", "ids_crc32")
