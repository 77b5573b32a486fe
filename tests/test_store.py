from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, raise_error

from caseloom.session import (
    checkpoint,
    run_concurrently,
    materialize,
    get_shared_folder,
    short_lived_steps,
    new_work_folder,
)
from caseloom.sources.folders import exists
from caseloom.sources.store import MAX_BROADCAST_KEYS, Append, Merge, Replace, Store
from caseloom.sources.tables import create_local_df
from tests.support import assert_rows, get_physical_plan


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, "key STRING, n INT")


def test_multi_table_commit_is_atomic(spark, rows, output_dir):
    Store(spark, output_dir).commit(
        {"a": Append(rows(("x", 1))), "b": Replace(rows(("x", 1)))}, {"run": 1}
    )
    failing_df = spark.range(1).select(
        raise_error("stopped").cast("string").alias("key")
    )
    with pytest.raises(Exception, match="stopped"):
        Store(spark, output_dir).commit(
            {"a": Append(rows(("y", 2))), "b": Replace(failing_df)}, {"run": 2}
        )

    store = Store(spark, output_dir)
    assert store.note("run") == 1
    store.commit({"a": Append(rows(("y", 2))), "b": Replace(rows(("y", 2)))})
    assert_rows(store.read("a"), [("x", 1), ("y", 2)])
    assert_rows(store.read("b"), [("y", 2)])


def test_concurrent_writer_is_rejected(spark, rows, output_dir):
    first_writer = Store(spark, output_dir)
    second_writer = Store(spark, output_dir)
    first_writer.commit({"a": Append(rows(("x", 1)))})
    with pytest.raises(FileExistsError):
        second_writer.commit({"a": Append(rows(("y", 2)))})
    assert_rows(Store(spark, output_dir).read("a"), [("x", 1)])


@pytest.mark.parametrize("max_folders", [1, 16])
def test_merge_upserts_deletes_and_keeps_highest_version(
    spark, rows, output_dir, monkeypatch, max_folders
):
    monkeypatch.setattr("caseloom.sources.store.MAX_MERGE_FOLDERS", max_folders)
    store = Store(spark, output_dir)
    initial_df = rows(("x", 5), ("y", 1), ("z", 1))
    updates_df = rows(("x", 3)).withColumn("added", lit("new"))
    store.commit(
        {
            "children": Merge(initial_df.union(initial_df), ["key"]),
            "greatest": Merge(initial_df, ["key"], ["n"]),
        }
    )
    store.commit(
        {
            "children": Merge(updates_df, ["key"], also_remove=rows(("y", 0))),
            "greatest": Merge(updates_df, ["key"], ["n"]),
        }
    )
    assert_rows(
        store.read("children"), [("x", 3, "new"), ("z", 1, None), ("z", 1, None)]
    )
    assert_rows(
        store.read("greatest"), [("x", 5, None), ("y", 1, None), ("z", 1, None)]
    )
    assert len(store.folders("children")) == min(max_folders, 2)


def test_csv_table_round_trip_preserves_text(spark, rows, output_dir):
    data = [(' a, "b"\\\nc ', 1), ("é", 2)]
    store = Store(spark, output_dir)
    store.commit({"report": Replace(rows(*data), ["n"], "csv")})
    assert_rows(store.read("report"), data)


def test_reading_missing_table_requires_schema(spark, output_dir):
    assert Store(spark, output_dir).read("a", "n INT").isEmpty()
    with pytest.raises(KeyError, match="no table"):
        Store(spark, output_dir).read("a")


def test_intermediate_results_are_written_to_shared_folder(spark):
    assert spark.conf.get("spark.checkpoint.dir", "") in get_shared_folder(spark)
    assert new_work_folder(spark, "x").startswith(get_shared_folder(spark))
    assert all(
        urlparse(get_shared_folder(spark)).path in file
        for file in materialize(spark.range(3)).inputFiles()
    )
    checkpointed_rdd = checkpoint(spark.range(3))._jdf.queryExecution().logical().rdd()
    assert (
        checkpointed_rdd.getCheckpointFile().get().startswith(get_shared_folder(spark))
    )


def test_cleanup_removes_only_results_materialized_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_steps(spark):
        (files,) = run_concurrently(spark, lambda: materialize(outer_df).inputFiles())
        assert files and all(exists(spark, file) for file in files)
    assert not any(exists(spark, file) for file in files)
    assert outer_df.count() == 3


def test_key_filtered_read_broadcasts_only_up_to_threshold(spark, output_dir):
    store = Store(spark, output_dir)
    store.commit({"numbers": Append(spark.range(2 * MAX_BROADCAST_KEYS))})
    for num_keys, is_broadcast in [
        (MAX_BROADCAST_KEYS, True),
        (MAX_BROADCAST_KEYS + 1, False),
    ]:
        filtered_df = store.read("numbers", only=spark.range(num_keys))
        assert_rows(filtered_df, [(key,) for key in range(num_keys)])
        assert ("Broadcast" in get_physical_plan(filtered_df)) == is_broadcast
