"""Tests for reading sources, publishing outputs and resolving the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_same_rows, make_df, write_source
from topcut.plans.audits.quality import source_quality_report
from topcut.sources import outputs
from topcut.sources.columns import lowercase_column_names
from topcut.sources.outputs import OutputFolder
from topcut.sources.schemas import DECKS
from topcut.sources.scratch import materialize, get_shared_folder
from topcut.sources.tables import Source


def test_column_names_are_lowercased_and_collisions_raise(spark):
    df = make_df(spark, DECKS, [(1, "ALPHA")])
    assert (
        lowercase_column_names(df.toDF("Deck_Id", "DECK")).first().asDict()
        == df.first().asDict()
    )
    with pytest.raises(ValueError, match="A, a"):
        lowercase_column_names(df.toDF("A", "a"))


def test_missing_column_error_includes_column_name(spark, tmp_path):
    source = write_source(tmp_path)
    pq.write_table(pa.table({"deck_id": [1]}), tmp_path / "decks_dim.parquet")
    with pytest.raises(KeyError, match="Column deck is missing from .*decks_dim"):
        source_quality_report(spark, source)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_shared_folder(make_fake_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn"))


def test_upsert_replaces_all_rows_for_key_even_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "PARTS_PER_MERGE", 3)
    output, expected = OutputFolder(spark, tmp_path), []
    for rows in (
        [(1, "a"), (1, "b"), (None, "c")],
        [(None, "d")],
        [(2, "e")],
        [(1, "f")],
    ):
        superseded_before = output.superseded()
        with output.commit() as commit:
            commit.upsert("decks", make_df(spark, DECKS, rows), ["deck_id"])
            assert output.superseded() == superseded_before
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_same_rows(output.read("decks"), expected)
    assert len(output.superseded()) == 3
    assert all(Path(folder).is_dir() for folder in output.superseded())


def test_ordered_table_preserves_row_order_regardless_of_file_size(spark, tmp_path):
    df = spark.range(400, numPartitions=4).filter("id % 100 < id div 4")
    output = OutputFolder(spark, tmp_path)
    with output.commit() as commit:
        commit.replace("ranking", df, ordered=True)
    assert output.read("ranking").collect() == df.collect()

    for path in Path(*output.locate("ranking")).glob("part-*"):
        path.rename(
            path.with_name(f"part-{99_998 + int(path.name[5:10])}{path.name[10:]}")
        )
    assert output.read("ranking").collect() == df.collect()


def test_appended_parts_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "PARTS_PER_MERGE", 2)
    output = OutputFolder(spark, tmp_path)
    part_counts = []
    for deck_id in range(5):
        with output.commit() as commit:
            commit.append(
                "decks", make_df(spark, DECKS, [(deck_id, "a")]), partition_by=["deck"]
            )
        part_counts.append(len(output.locate("decks")))
    assert part_counts == [1, 1, 2, 1, 2]
    assert_same_rows(output.read("decks"), [(deck_id, "a") for deck_id in range(5)])


def test_direct_parquet_read_never_mixes_table_versions(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    for name in ("old", "new"):
        with output.commit() as commit:
            commit.replace("decks", make_df(spark, DECKS, [(1, name)]))
    assert_same_rows(spark.read.parquet(*output.locate("decks")), [(1, "new")])
    for unversioned_path in (tmp_path, tmp_path / "decks"):
        with pytest.raises(AnalysisException):
            spark.read.parquet(str(unversioned_path))


def test_published_table_takes_precedence_over_plain_parquet(spark, tmp_path):
    source = write_source(tmp_path, decks_dim=[(1, "plain")])
    with OutputFolder(spark, source).commit() as commit:
        commit.replace(DECKS, make_df(spark, DECKS, [(1, "published")]))
    assert_same_rows(Source(spark, source).decks, [(1, "published")])


def test_failed_commit_leaves_tables_and_markers_unchanged(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    with pytest.raises(InterruptedError), output.commit() as commit:
        commit.mark("load")
        commit.append("decks", make_df(spark, DECKS, [(1, "a")]))
        raise InterruptedError
    assert (output.tables(), output.marks()) == ([], {})
    with pytest.raises(FileNotFoundError, match="decks"):
        output.read("decks")


def test_concurrent_write_conflict_rejects_later_commit(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    with pytest.raises(FileExistsError), output.commit() as slow_commit:
        slow_commit.mark("slower")
        with output.commit() as fast_commit:
            fast_commit.mark("faster")
    assert list(output.marks()) == ["faster"]
