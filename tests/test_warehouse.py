"""Tests for atomic warehouse writes and for scratch directories on shared storage."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, explode, lit, when

from tests.support.builders import BASE_DATE, InputTableBuilder, day
from tests.support.compare import collect_sorted_tuples
from yieldmart.functions.yields import impute_apy_split, is_apy_split_incomplete
from yieldmart.session import cached
from yieldmart.sources.files import HadoopFileSystem, Journal
from yieldmart.sources.mutations import delete_where, insert_if_absent, update_where
from yieldmart.sources.scratch import new_scratch_path
from yieldmart.sources.warehouse import Warehouse
from yieldmart.tables import BY_DAY, CHAINS, HISTORY, Table

NOTES = Table(
    "notes",
    "dds",
    {"id": "bigint", "date_": "date", "text": "string"},
    ("text",),
    (),
    BY_DAY,
)


@pytest.fixture
def notes(spark):
    def build_notes(*texts: str | None, note_date=BASE_DATE):
        text = explode(lit(list(texts)).cast("array<string>"))
        return spark.range(1).select(
            text.alias("text"), lit(note_date).alias("date_"), "id"
        )

    return build_notes


def read_texts(warehouse: Warehouse) -> str:
    """Read the notes through a new Warehouse instance and concatenate their sorted texts."""
    df = Warehouse(warehouse.spark, warehouse.location).read(NOTES)
    return "".join(text for (text,) in collect_sorted_tuples(df, "text"))


def test_missing_table_raises_and_empty_table_has_schema(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read(NOTES)
    warehouse.create([NOTES])
    assert warehouse.read(NOTES).dtypes == list(NOTES.columns.items())
    assert read_texts(warehouse) == ""


def test_append_matches_columns_by_name_and_create_preserves_rows(warehouse, notes):
    warehouse.append(NOTES, notes("a"))
    warehouse.append(NOTES, notes("a"))
    warehouse.append(NOTES, notes())
    warehouse.create([NOTES])
    assert collect_sorted_tuples(warehouse.read(NOTES)) == [(0, BASE_DATE, "a")] * 2


@pytest.mark.parametrize(
    "write", [Warehouse.append, Warehouse.insert, Warehouse.replace]
)
def test_not_null_violation_fails_write_atomically(warehouse, notes, write):
    warehouse.append(NOTES, notes("a"))
    with pytest.raises(Exception, match="notes.text must not be null"):
        write(warehouse, NOTES, notes("b", None))
    assert read_texts(warehouse) == "a"


def test_reader_has_snapshot_isolation_during_table_rewrite(warehouse, notes):
    warehouse.append(NOTES, notes("a", "b"))
    before_df = warehouse.read(NOTES)
    update_where(warehouse, NOTES, col("text") == "b", {"text": lit("c")})
    assert read_texts(warehouse) == "ac"
    warehouse.truncate(NOTES)
    assert read_texts(warehouse) == ""
    assert before_df.count() == 2
    assert len(warehouse.unused_folders(NOTES)) == 2


def test_update_without_matches_is_noop(warehouse, notes):
    warehouse.append(NOTES, notes("a"))
    update_where(warehouse, NOTES, col("text") == "b", {"text": lit("c")})
    assert warehouse.unused_folders(NOTES) == []


def test_labelled_append_overwrites_only_same_label(warehouse, notes):
    for text, label in (("a", None), ("b", "one"), ("c", "two"), ("d", "one")):
        warehouse.append(NOTES, notes(text), label)
    assert read_texts(warehouse) == "acd"


def test_replace_day_overwrites_rows_regardless_of_write_method(warehouse, notes):
    warehouse.append(NOTES, notes("a").union(notes("b", note_date=day(1))))
    warehouse.replace_day(NOTES, day(1), notes("c"))
    warehouse.replace_day(NOTES, day(2), notes("d"))
    warehouse.append(NOTES, notes("e", note_date=day(1)))
    assert read_texts(warehouse) == "acde"
    warehouse.replace_day(NOTES, day(1), notes("f"))
    warehouse.replace_day(NOTES, day(2), notes())
    assert collect_sorted_tuples(warehouse.read(NOTES), "text", "date_") == [
        ("a", BASE_DATE),
        ("f", day(1)),
    ]


def test_ids_increase_monotonically_across_inserts_and_imports(warehouse, notes):
    warehouse.insert(NOTES, notes("a", "b"))
    insert_if_absent(warehouse, NOTES, notes("a"))
    insert_if_absent(warehouse, NOTES, notes("a", "c"))
    warehouse.append(NOTES, notes("d").withColumn("id", lit(10**15)))
    warehouse.insert(NOTES, notes("e"))
    ids = dict(collect_sorted_tuples(warehouse.read(NOTES), "text", "id"))
    assert read_texts(warehouse) == "abcde"
    assert 0 < ids["a"] < ids["b"] < ids["c"] < ids["d"] == 10**15 < ids["e"]


def test_branch_does_not_write_to_source(spark, tmp_path):
    tables = InputTableBuilder()
    tables.add(CHAINS, chain="old")
    exports = Warehouse(spark, tables.export(tmp_path))
    source_files = set(tmp_path.rglob("*"))
    branch = exports.branch([CHAINS])
    branch.insert(CHAINS, spark.sql("select 'new' as chain"))
    assert collect_sorted_tuples(branch.branch([CHAINS]).read(CHAINS)) == [
        (1, "old"),
        (2, "new"),
    ]
    assert set(tmp_path.rglob("*")) == source_files


@pytest.mark.parametrize("partition_by", [None, "date_"])
def test_reads_export_from_parquet_directory(warehouse, notes, partition_by):
    notes("a", "b").write.parquet(
        f"{warehouse.location}/notes.parquet", partitionBy=partition_by
    )
    assert collect_sorted_tuples(warehouse.read(NOTES)) == [
        (0, BASE_DATE, "a"),
        (0, BASE_DATE, "b"),
    ]


def test_small_cached_dataframe_writes_one_file_and_is_unpersisted(
    spark, warehouse, notes
):
    with cached(notes(*"abcdefgh").distinct()) as df:
        warehouse.append(NOTES, df)
    assert len(warehouse.read(NOTES).inputFiles()) == 1
    assert not df.is_cached
    assert (
        spark.conf.get("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning")
        == "false"
    )


def test_journal_returns_latest_entry_and_rejects_conflicting_write(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    writer = Journal(fs, str(tmp_path))
    follower = Journal(fs, str(tmp_path))
    assert follower.newest() == (0, None)
    for version in range(1, 20):
        writer.record({"n": version}, after=version - 1)
        assert Journal(fs, str(tmp_path)).newest() == (version, {"n": version})
        if version % 6 == 0:
            assert follower.newest() == (version, {"n": version})
    with pytest.raises(FileExistsError):
        follower.record({}, after=18)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    conf = {"spark.master": "yarn"}
    cluster_session = Mock(conf=conf, sparkContext=Mock(getCheckpointDir=lambda: None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "work")
    conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert new_scratch_path(cluster_session, "work").startswith(
        "hdfs:///shared/yieldmart/work-"
    )


@pytest.fixture
def history(spark, warehouse):
    """Write three days each for eight snapshots (two per partition), with one missing base APY."""
    measures = (
        "id as tvlusd",
        "5 as apy",
        "if(id = 13, -1, 2) as apybase",
        "3 as apyreward",
    )
    keys = (
        "id",
        "id div 3 * 32768 as pool_id",
        f"date '{BASE_DATE}' + int(id % 3) as date_",
    )
    warehouse.append(HISTORY, spark.range(24).selectExpr(*keys, *measures))
    return warehouse.read(HISTORY)


def get_rewritten_partitions(warehouse: Warehouse, before_df) -> list[str]:
    """Return the history partitions whose files have changed since ``before_df`` was read."""
    changed_files = set(before_df.inputFiles()) ^ set(
        warehouse.read(HISTORY).inputFiles()
    )
    return sorted({path.split("/")[-2] for path in changed_files})


def test_single_row_update_rewrites_one_partition(warehouse, history):
    update_where(warehouse, HISTORY, is_apy_split_incomplete(), impute_apy_split())
    repaired_df = warehouse.read(HISTORY)
    assert get_rewritten_partitions(warehouse, history) == ["snapshots=2"]
    assert collect_sorted_tuples(repaired_df.exceptAll(history), "id", "apybase") == [
        (13, 0)
    ]
    assert repaired_df.count() == 24
    update_where(warehouse, HISTORY, is_apy_split_incomplete(), impute_apy_split())
    assert get_rewritten_partitions(warehouse, repaired_df) == []


def test_update_moves_row_to_new_partition(warehouse, notes):
    export_df = notes("a", "b").union(notes("c", note_date=day(1)))
    export_df.write.parquet(f"{warehouse.location}/notes.parquet")
    branch = warehouse.branch([NOTES])
    update_where(branch, NOTES, col("text") == "b", {"date_": lit(day(1))})
    assert collect_sorted_tuples(branch.read_partitions(NOTES, [day(1)]), "text") == [
        ("b",),
        ("c",),
    ]
    assert read_texts(branch) == "abc"


def test_failed_update_leaves_table_unchanged(warehouse, history):
    with pytest.raises(Exception, match="must not be null"):
        update_where(warehouse, HISTORY, col("id") == 7, {"apy": lit(None)})
    assert get_rewritten_partitions(warehouse, history) == []


def test_delete_rewrites_only_affected_partitions(spark, warehouse, history):
    is_last_row = when(col("id") == 23, True)
    delete_where(warehouse, HISTORY, is_last_row, spark.range(1).toDF("pool_id"))
    assert get_rewritten_partitions(warehouse, history) == [
        "snapshots=0",
        "snapshots=3",
    ]
    assert sorted(collect_sorted_tuples(warehouse.read(HISTORY), "id")) == [
        (n,) for n in range(3, 23)
    ]


def test_compaction_rewrites_only_partitions_with_multiple_writes(warehouse, history):
    late_row_values = {"id": lit(99), "date_": lit(day(9))}
    warehouse.append(HISTORY, history.filter("id = 7").withColumns(late_row_values))
    fragmented_df = warehouse.read(HISTORY)
    warehouse.compact(HISTORY)
    compacted_df = warehouse.read(HISTORY)
    assert get_rewritten_partitions(warehouse, fragmented_df) == ["snapshots=1"]
    assert len(warehouse.read_partitions(HISTORY, [1]).inputFiles()) == 1
    assert collect_sorted_tuples(compacted_df) == collect_sorted_tuples(fragmented_df)
    warehouse.compact(HISTORY)
    assert get_rewritten_partitions(warehouse, compacted_df) == []


def test_compaction_skips_date_partitions_with_single_write(warehouse, notes):
    for text, offset in (("a", 0), ("b", 1), ("c", 2), ("d", 2)):
        warehouse.append(NOTES, notes(text, note_date=day(offset)))
    old_files = set(warehouse.read(NOTES).inputFiles())
    warehouse.compact(NOTES)
    new_files = set(warehouse.read(NOTES).inputFiles())
    assert (len(new_files), len(new_files & old_files), read_texts(warehouse)) == (
        3,
        2,
        "abcd",
    )
