import platform
from pathlib import Path

import numpy as np
import pyarrow as pa

from windowaudit.llm.batches import releasing_memory
from windowaudit.llm.rows import materialize_in_small_batches


def _resident_pages() -> int:
    return (
        int(Path("/proc/self/statm").read_text().split()[1])
        if platform.libc_ver()[0] == "glibc"
        else 0
    )


def test_finished_task_releases_freed_memory_to_os():
    rss_samples, retained_arrays = [], []

    def fragment_heap(batches):
        rss_samples.append(_resident_pages())
        arrays = [np.ones(2**13) for _ in range(2048)]
        rss_samples.append(_resident_pages())
        # Live allocations scattered across the heap prevent it from shrinking automatically.
        retained_arrays.extend(arrays[31::32])
        yield from batches

    batch = pa.record_batch({"text": ["a", None]})
    assert list(releasing_memory(iter)([])) == []
    assert list(releasing_memory(fragment_heap)(iter([batch]))) == [batch]
    baseline, peak = rss_samples
    assert _resident_pages() - baseline <= (peak - baseline) / 4


def test_python_workers_receive_small_arrow_batches(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"texts": [len(batch)]})

    original_conf = spark.conf.getAll
    texts_df = spark.range(2_000, numPartitions=1).selectExpr(
        "rpad(id, 10000, 'x') AS text"
    )
    batch_sizes = [
        row.texts
        for row in materialize_in_small_batches(
            texts_df.mapInArrow(get_batch_sizes, "texts long")
        ).collect()
    ]
    assert sum(batch_sizes) == 2_000 and max(batch_sizes) < 500
    assert spark.conf.getAll == original_conf
