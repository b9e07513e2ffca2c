"""Tests for storage round trips and read consistency after interrupted writes."""

import numpy as np
import pytest

from tabwright.operators.matrices import load_matrices, save_matrices
from tabwright.runtime import create_small_dataframe
from tabwright.sources import keyed_table
from tabwright.sources.folders import Folder, VersionedFolder
from tabwright.sources.keyed_table import UpsertTable


def test_uncommitted_version_is_never_read(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No complete table"):
        folder.current("table")
    with folder.new_version("first/delivery") as version:
        version.write("rows", spark.range(1))
    with pytest.raises(InterruptedError), folder.new_version("second") as version:
        version.write("rows", spark.range(2))
        raise InterruptedError
    assert folder.current().read("rows").count() == 1

    with folder.new_version("second") as version:
        version.write("rows", spark.range(3))
    assert [version.label for version in folder.versions()] == [
        "first/delivery",
        "second",
    ]
    assert folder.current().read("rows").count() == 3
    assert folder.read_all("rows").count() == 4


def test_upserts_keep_latest_row_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_INTERVAL", 3)
    table = UpsertTable(spark, str(tmp_path), ["key"])
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, None: 1}, {"a": None}, {"b": 3}, {None: 4}, {"b": 5}]
    ):
        table.add(
            create_small_dataframe(spark, changes.items(), "key string, value int"),
            str(batch_id),
        )
        expected |= changes
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            expected.items(), key=str
        )
    table.add(create_small_dataframe(spark, [("a", 9)], "key string, value int"), "1")
    assert dict(table.read().collect()) == expected
    assert len(table.layers()) == 2


@pytest.mark.parametrize("shape", [(700, 300), (0, 5)])
def test_matrix_save_load_round_trip(spark, tmp_path, shape):
    matrix = np.random.default_rng(0).standard_normal(shape).astype(np.float32)
    save_matrices(Folder(spark, str(tmp_path)), "saved", {"matrix": matrix})
    loaded = load_matrices(Folder(spark, str(tmp_path)), "saved")
    np.testing.assert_array_equal(loaded["matrix"], matrix, strict=True)
