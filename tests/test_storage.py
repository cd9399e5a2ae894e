"""Tests for scratch storage and stored tables, including recovery from interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.build import make_df
from tests.support.compare import data_files, collect_rows
from tillbook.sources import stored_table
from tillbook.sources.scratch import materialize, get_shared_folder
from tillbook.sources.stored_table import Journal, StoredTable, bucketed_table

SCHEMA = "id bigint, note string"
LARGE_ID = 10**9


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cluster_requires_checkpoint_dir():
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///checkpoints/"))
        == "hdfs:///checkpoints"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", None))


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(get_shared_folder(spark).removeprefix("file:") in file for file in files)


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    table = bucketed_table(spark, str(tmp_path / "notes"), "id")
    table.replace(
        make_df(
            spark, SCHEMA, [(1, "kept"), (2, "old"), (LARGE_ID, "far"), (None, "old")]
        )
    )
    return table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = data_files(table.path)
    table.upsert(make_df(spark, SCHEMA, [(2, None), (3, "new"), (None, "new")]))
    assert collect_rows(table.read()) == [
        (None, "new"),
        (1, "kept"),
        (2, None),
        (3, "new"),
        (LARGE_ID, "far"),
    ]
    assert len(files_before & data_files(table.path)) == 1


def test_upsert_recovers_from_interrupted_overwrite_without_data_loss(
    spark, table, monkeypatch
):
    def interrupt_overwrite(*args, **kwargs):
        for file in Path(table.path, "id_bucket=0").glob("*.parquet"):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stored_table, "write_partitions", interrupt_overwrite)
        table.upsert(make_df(spark, SCHEMA, [(2, "new")]), batch_id=5)
    reopened = bucketed_table(spark, table.path, "id")
    assert reopened.holds(5)
    assert collect_rows(reopened.read()) == [
        (None, "old"),
        (1, "kept"),
        (2, "new"),
        (LARGE_ID, "far"),
    ]


def test_journal_recovers_from_torn_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.read() is None
    journal.write({"step": 2})
    (tmp_path / "journal.json").write_bytes(b"")
    assert journal.read() == {"step": 2}
