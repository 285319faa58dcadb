from __future__ import annotations

import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from scanlake.schemas import DATE, INT, TEXT, build_struct
from scanlake.sinks.stores import RunStore, TableStore, TableSpec, build_changeset
from scanlake.sinks.tables import write_table
from tests.builders import (
    collect_multiset,
    collect_by_key,
    make_df,
    get_physical_plan,
    get_week_start,
)

PAIR_SCHEMA = build_struct(name=TEXT, n=INT)
TABLE_SPECS = {
    "state": TableSpec(PAIR_SCHEMA, ("name",)),
    "log": TableSpec(PAIR_SCHEMA),
}


def pairs(*rows):
    return make_df("name string, n int", rows)


def commit(store, *rows):
    store.commit(dict.fromkeys(TABLE_SPECS, pairs(*rows)))


def test_write_table_does_not_overwrite_existing_table(out):
    original_df = write_table(out, "t", pairs(("a", 1)))
    with pytest.raises(AnalysisException):
        write_table(out, "t", pairs(("b", 2)))
    assert collect_multiset(original_df, "name") == {"a": 1}


def test_keyed_tables_upsert_and_unkeyed_tables_append(spark, out):
    store = TableStore(spark, out, TABLE_SPECS)
    assert store.read("state").isEmpty()
    commit(store, ("a", 1), (None, 1))
    commit(store, (None, 2), ("", 3))
    assert collect_by_key(store.read("state"), "name", "n") == {"a": 1, None: 2, "": 3}
    assert store.read("log").count() == 4


def test_changeset_deletes_keys_unless_upserted(spark, out):
    store = TableStore(spark, out, TABLE_SPECS)
    commit(store, ("a", 1), ("b", 1), ("c", 1))
    stale_keys_df = make_df("name string", [("a",), ("b",)])
    store.commit(
        {"state": build_changeset(stale_keys_df, pairs(("b", 2))), "log": pairs()}
    )
    assert collect_by_key(store.read("state"), "name", "n") == {"b": 2, "c": 1}


def test_commit_is_atomic_across_tables(spark, out):
    store = TableStore(spark, out, TABLE_SPECS)
    commit(store, ("a", 1))
    failing_df = spark.range(1).select(
        F.raise_error("lost").cast("string").alias("name"), F.lit(1)
    )
    with pytest.raises(Exception, match="lost"):
        store.commit({"state": pairs(("a", 2)), "log": failing_df.toDF("name", "n")})
    assert collect_multiset(store.read("state")) == {("a", 1): 1}
    commit(store, ("a", 3))
    assert collect_multiset(store.read("state")) == {("a", 3): 1}


def test_commit_rejects_duplicate_batch_id(spark, out):
    store = TableStore(spark, out, TABLE_SPECS)
    commit(store, ("a", 1))
    with pytest.raises(FileExistsError):
        store.commit(dict.fromkeys(TABLE_SPECS, pairs(("a", 2))), batch_id=0)
    assert collect_multiset(store.read("log")) == {("a", 1): 1}


def test_snapshots_preserve_rows_and_reduce_files_read(spark, out):
    store = TableStore(spark, out, TABLE_SPECS, snapshot_every=2)
    for n, name in enumerate(["a", None, "b", None, "a"]):
        commit(store, (name, n))
    state_df = store.read("state")
    assert collect_by_key(state_df, "name", "n") == {"a": 4, None: 3, "b": 2}
    assert len({path.split("/")[-2] for path in state_df.inputFiles()}) == 1
    assert store.read("log").count() == 5
    assert (len(store.unused_folders("state")), store.unused_folders("log")) == (4, [])


def test_republishing_run_overwrites_its_rows_even_when_empty(spark, out):
    schema = build_struct(run_date=DATE, n=INT)
    store = RunStore(spark, out, {"runs": schema, "details": schema}, anchor="runs")
    initial_df = make_df(
        "run_date date, n int", [(get_week_start(0), 1), (get_week_start(1), 1)]
    )
    store.publish({"runs": initial_df, "details": initial_df})
    rerun_df = make_df("run_date date, n int", [(get_week_start(1), 2)])
    store.publish({"runs": rerun_df, "details": rerun_df.limit(0)})
    assert collect_by_key(store.read("runs"), "run_date", "n") == {
        get_week_start(0): 1,
        get_week_start(1): 2,
    }
    assert collect_by_key(store.read("details"), "run_date", "n") == {
        get_week_start(0): 1
    }
    assert store.unused_folders("runs") == []
    store.publish({"runs": initial_df, "details": initial_df})
    assert len(store.unused_folders("runs")) == 2


def test_key_lookup_prunes_bucket_partitions(spark, out):
    store = TableStore(
        spark, out, {"state": TableSpec(PAIR_SCHEMA, ("name",), bucket_by="name")}
    )
    store.commit({"state": pairs(*[(f"k{i}", i) for i in range(100)])})
    store.commit({"state": pairs(("k7", -7))})
    matched_df = store.read("state", only=pairs(("k7", 0)))
    assert collect_multiset(matched_df) == {("k7", -7): 1}
    assert re.search(
        r"PartitionFilters: \[.*\(bucket#\d+ = \d+\)\]", get_physical_plan(matched_df)
    )
    assert store.read("state").count() == 100


def test_compaction_preserves_rows_and_next_batch_id(spark, out):
    store = TableStore(spark, out, TABLE_SPECS, snapshot_every=2)
    for i in range(3):
        commit(store, ("a", i))
    for _ in range(2):
        store.compact()
    assert (len(store.locations("log")), store.next_batch_id()) == (1, 3)
    commit(store, ("b", 3))
    assert collect_multiset(store.read("log"), "n") == dict.fromkeys(range(4), 1)
    assert collect_by_key(store.read("state"), "name", "n") == {"a": 2, "b": 3}
