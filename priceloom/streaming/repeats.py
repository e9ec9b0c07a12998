"""Streaming deduplication without a watermark, so arbitrarily late duplicates are removed."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first row for each key. Only the keys are held in the state store.

    Streaming ``dropDuplicates`` has no map-side aggregation, so all duplicates of a hot key would
    go to one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """
    keys = list(keys)

    def is_first_occurrence(*columns: pa.Array) -> pa.Array:
        row_indices = np.arange(len(columns[0]))
        groups = pa.table([*columns, row_indices], [*keys, "row"]).group_by(
            keys, use_threads=False
        )
        return pa.array(
            np.isin(row_indices, groups.aggregate([("row", "min")])["row_min"])
        )

    is_first_in_batch = arrow_udf(is_first_occurrence, "boolean").asNondeterministic()
    return stream_df.filter(is_first_in_batch(*keys)).dropDuplicates(keys)
