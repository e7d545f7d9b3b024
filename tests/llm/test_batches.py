"""Tests for Python worker state that persists between tasks."""

from __future__ import annotations

import gc

import pyarrow as pa

from plumbline.llm.batches import map_arrow_blocks


def test_reused_worker_excludes_loaded_modules_from_gc(spark):
    def count_frozen_objects(blocks):
        for _ in blocks:
            yield pa.record_batch({"exempt": [gc.get_freeze_count()]})

    num_tasks = 4 * spark.sparkContext.defaultParallelism
    counts_df = map_arrow_blocks(
        spark.range(0, num_tasks, 1, num_tasks), count_frozen_objects, "exempt bigint"
    )
    assert max(row.exempt for row in counts_df.collect()) > 10_000
