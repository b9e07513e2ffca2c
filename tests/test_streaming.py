"""Tests that streaming results match batch results regardless of micro-batch boundaries, failures and replays."""

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tabwright.operators.stored_stats import GroupStatsStore
from tabwright.runtime import create_small_dataframe
from tabwright.sources.folders import Folder
from tests.helpers import physical_plan


def simulate_file_arrivals(source_dir, data_dir, table_name):
    """Copy the input tables, writing ``table_name`` as three part files and yielding after each."""
    table_dir = data_dir / f"{table_name}.parquet"
    shutil.copytree(source_dir, data_dir, ignore=shutil.ignore_patterns(table_dir.name))
    table_dir.mkdir()
    table = pq.read_table(Path(source_dir) / f"{table_name}.parquet")
    for part in range(3):
        pq.write_table(table[part::3], table_dir / f"part-{part}.parquet")
        yield part


def inject_commit_failure(monkeypatch, after_marker):
    """Make the next commit fail just before, or just after, its marker is written."""
    write_note = Folder.write_note

    def failing_write_note(folder, name, metadata):
        if after_marker:
            write_note(folder, name, metadata)
        raise InterruptedError

    monkeypatch.setattr(Folder, "write_note", failing_write_note)


def test_batch_reads_only_partitions_for_its_periods(spark, tmp_path):
    store = GroupStatsStore(spark, str(tmp_path), ["shop"], "year", ["price"])
    orders_df = create_small_dataframe(
        spark,
        [("a", 2001, 1.0), ("a", 2002, 2.0)],
        "shop string, year int, price double",
    )
    for batch_id, batch_df in enumerate(
        [orders_df, orders_df.limit(0), orders_df.filter("year = 2002")]
    ):
        store.add(batch_df, str(batch_id))
    assert sorted(row[1:4] for row in store.read().collect()) == [
        (2001, "unchanged", 1),
        (2002, "updated", 2),
    ]
    plan = physical_plan(store.touched_groups(batch_df))
    # The third scan is for the empty batch, which has no files to prune.
    assert (
        len(re.findall(r"PartitionFilters: .*year#\d+ = 2002", plan)),
        plan.count("ReadSchema"),
    ) == (2, 3)
