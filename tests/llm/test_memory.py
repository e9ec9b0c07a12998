"""Test that a Python worker releases memory after a task."""

import os
import platform
import re
from pathlib import Path

import pyarrow as pa
import pytest

from priceloom.llm.arrays import apply_text_udf
from priceloom.llm.shared import Shared


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="measures the GNU allocator"
)
def test_worker_releases_freed_memory_to_os(spark):
    cache = Shared(spark, [])

    def get_rss_mb(pid):
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[
                    1
                ]
            )
            >> 10
        )

    def fragment_heap(texts):
        # Allocate 200 MB and retain a few scattered blocks so the heap cannot simply shrink.
        blocks = [os.urandom(64) * 1024 for _ in range(3200)]
        cache.value.extend(blocks[::-100])
        return pa.array([[os.getpid(), get_rss_mb(os.getpid())]] * len(texts))

    df = spark.range(1, numPartitions=1).selectExpr("string(id) AS text")
    [[(worker_pid, peak_mb)]] = df.select(
        apply_text_udf(fragment_heap, "text", "array<long>")
    ).collect()
    assert get_rss_mb(worker_pid) < peak_mb - 150
