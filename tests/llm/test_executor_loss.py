"""Results survive the loss of everything that an executor holds. The losses are staged for the tests."""

from __future__ import annotations

import pytest

from plumbline.llm import queries
from plumbline.sources.scratch import Scratch
from tests.llm.corpus import row_counts
from tests.support.settings import CLUSTER_LIKE_CONF, configured, simulate_executor_loss

SHUFFLE_QUERIES = [
    queries.deduplicated_lines,
    queries.near_duplicate_groups,
    queries.source_mix,
    queries.shard_layout,
]


@pytest.mark.parametrize("query", SHUFFLE_QUERIES, ids=lambda query: query.__name__)
def test_losses_between_all_steps_change_nothing(spark, samples, monkeypatch, query):
    tables_dir = str(samples / "sf0.001")
    store = Scratch.store

    def store_after_a_loss(scratch, frame):
        simulate_executor_loss(spark)
        return store(scratch, frame)

    undisturbed = row_counts(query(spark, tables_dir))
    monkeypatch.setattr(Scratch, "store", store_after_a_loss)
    with configured(spark, CLUSTER_LIKE_CONF):
        rows = query(spark, tables_dir)
        rows.collect()
        simulate_executor_loss(spark)
        assert row_counts(rows) == undisturbed
