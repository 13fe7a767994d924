"""Test versioned tables and the shared scratch folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, nullif, raise_error, when

from fleetmuster.sources.scratch import ScratchSpace, get_shared_folder
from fleetmuster.sources.table import Table
from tests.support import to_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        tmp_path / "table",
        spark.range(0).select(nullif("id", lit(-1)).alias("id")).schema,
    )


def test_table_supports_self_overwrite_and_retains_old_versions(spark, table):
    original_df = table.replace(spark.range(2))
    for _ in range(8):
        table.replace(table.read().withColumn("id", col("id") + 1))
    assert table.current().number == 9
    assert to_sorted_tuples(table.read()) == [(8,), (9,)]
    assert (
        to_sorted_tuples(original_df)
        == to_sorted_tuples(table.read(table.version(1)))
        == [(0,), (1,)]
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).withColumn(
                "id", when(col("id") < 99, 1).otherwise(raise_error("disk"))
            )
        )
    assert to_sorted_tuples(table.read()) == [(0,), (1,)]


def test_put_overwrites_only_the_part_with_the_same_label(spark, table):
    for label, df in [
        ("a", spark.range(1)),
        ("b", spark.range(5, 6)),
        ("b", spark.range(7, 8)),
    ]:
        table.put(label, df)
    assert to_sorted_tuples(table.read()) == [(0,), (7,)]


def test_conflicting_concurrent_commit_is_rejected(spark, table):
    table.create()
    base_version = table.current()
    folder, draft_df = table.draft(spark.range(3))
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        table.publish({"all": folder}, draft_df.schema, after=base_version)
    assert table.read().count() == 1


def test_create_truncates_table_only_with_reset(spark, table):
    table.replace(spark.range(2))
    table.create()
    assert table.read().count() == 2
    table.create(reset=True)
    assert table.read().dtypes == [("id", "bigint")] and table.read().isEmpty()


def test_external_files_are_not_modified(spark, table, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    original_files = sorted((tmp_path / "theirs").iterdir())
    table.adopt(str(tmp_path / "theirs"))
    assert table.replace(table.read().filter("id > 0")).count() == 2
    assert sorted((tmp_path / "theirs").iterdir()) == original_files


def test_unused_folders_are_listed_but_not_removed(spark, table):
    table.replace(spark.range(1))
    oldest_folders = table.folders()
    table.replace(spark.range(2))
    table.put("more", spark.range(3))
    assert table.unused_folders(keep=3) == []
    assert (
        table.unused_folders(keep=2) == table.unused_folders(keep=1) == oldest_folders
    )
    uncommitted_folder, _ = table.draft(spark.range(4))
    assert table.unused_folders(keep=9) == [f"{table.path}/{uncommitted_folder}"]
    assert table.read(table.version(1)).count() == 1


def test_scratch_space_removes_only_its_own_folder(spark):
    shared_folder = Path(get_shared_folder(spark))
    retained_df = ScratchSpace(spark, "lasting").keep(spark.range(2))
    with ScratchSpace(spark, "passing") as scratch:
        assert scratch.keep_counting(spark.range(5), col("id") > 2)[1] == 2
        assert list(shared_folder.glob("passing-*"))
    assert not list(shared_folder.glob("passing-*")) and retained_df.count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        get_shared_folder(SimpleNamespace(conf={"spark.checkpoint.dir": "hdfs:/work/"}))
        == "hdfs:/work"
    )
