"""Test the partitioned output of roles with a large number of scopes."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from plumbline.operators import joins
from plumbline.reports import access
from plumbline.reports.publication import get_current_publication, publishing
from tests.support.compare import assert_tables_equal


def test_writing_many_scopes_preserves_rows_and_small_scopes_bypass_committer(
    spark, built, refreshed, tmp_path, monkeypatch
):
    monkeypatch.setattr(access, "FEW_SCOPES", 1)
    monkeypatch.setattr(joins, "CROWD", 3)
    with publishing(spark, str(tmp_path)) as publication:
        access.write_role_folders(built, publication)
    baseline = get_current_publication(spark, refreshed[0])
    for name, folder in publication.locations().items():
        assert_tables_equal(publication.read(name), baseline.read(name))
        for part in Path(folder).glob("*/part-*"):
            scopes = pq.ParquetFile(part).read(["scope_id"])["scope_id"].to_pylist()
            assert {f"scope={scope}" for scope in scopes} == {part.parent.name}
    costs_folder = Path(publication.locations()["roles.project_manager.actual_costs"])
    assert [
        part.parent.name for part in costs_folder.glob("*/part-00000.snappy.parquet")
    ] == ["scope=E2"]
