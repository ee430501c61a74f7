"""The stored table of newest rows: late, repeated and interrupted deliveries."""

import os

import pytest
from oracle import assert_matches

from labelscope.plans import registry
from labelscope.plans.reference_sql import reference_sql
from labelscope.session import fresh_folder
from labelscope.sources import keyed_store
from labelscope.sources.keyed_store import KeyedStore

SCHEMA = "id long, value double, name string, day int"


@pytest.fixture
def store(spark):
    return KeyedStore(spark, fresh_folder(spark, "store"), "id", ["day"], buckets=5)


def rows_of(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_registry_equals_one_choice_over_all_rows(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    assert_matches(registry.upsert_patient_records(spark, folder), reference_sql("upsert_patient_records"), folder)


@pytest.mark.parametrize("fan", [2, 32])
def test_late_repeated_and_tied_rows(spark, store, monkeypatch, fan):
    monkeypatch.setattr(keyed_store, "FAN", fan)
    nan = float("nan")
    first = [(1, 1.0, "a", 5), (2, 2.0, "b", 5), (None, 9.0, "lost", 5), (3, 1.0, None, None), (4, nan, "a", 1)]
    later = [(1, 0.0, "late", 4), (2, 3.0, "a", 5), (3, None, "z", None), (4, 1e300, "z", 1), (5, 1.0, "é", 2), (5, 1.0, "z", 2)]
    assert store.merge("one", spark.createDataFrame(first, SCHEMA))
    assert store.merge("two", spark.createDataFrame(later, SCHEMA))
    wanted = [(1, 1.0, "a", 5), (2, 3.0, "a", 5), (3, 1.0, None, None), (4, nan, "a", 1), (5, 1.0, "é", 2)]
    assert rows_of(store.read()) == sorted(map(repr, wanted))
    assert not store.merge("two", spark.createDataFrame(later, SCHEMA))
    assert store.merge("two again", spark.createDataFrame(later, SCHEMA))
    assert rows_of(store.read()) == sorted(map(repr, wanted))
    assert rows_of(store.rejected()) == [repr((None, 9.0, "lost", 5))]


def test_a_delivery_rewrites_only_its_own_buckets(spark, store):
    store.merge("all", spark.range(100).selectExpr("id", "1D AS value", "'a' AS name", "1 AS day"))
    before = store.version().buckets
    store.merge("one", spark.createDataFrame([(7, 2.0, "b", 2)], SCHEMA))
    after = store.version().buckets
    assert len(before) == 5 and sum(before[b] != after[b] for b in before) == 1
    assert store.read().count() == 100 and store.read().where("id = 7").first().value == 2.0


def test_a_delivery_is_read_once_for_its_rejects_and_once_for_the_table(spark, store):
    reads = spark.sparkContext.accumulator(0)

    def counted(row):
        reads.add(1)
        return row

    rows = [(None, 0.0, "lost", 1), *[(k, 1.0, "a", 1) for k in range(9)]]
    store.merge("one", spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), SCHEMA))
    assert reads.value == 2 * len(rows)
    assert store.read().count() == 9 and store.rejected().count() == 1


def test_a_stop_before_the_log_entry_changes_nothing(spark, store, monkeypatch):
    store.merge("one", spark.createDataFrame([(1, 1.0, "a", 1)], SCHEMA))

    def stopped(version):
        raise KeyboardInterrupt

    new = spark.createDataFrame([(1, 2.0, "b", 2), (None, 0.0, "c", 2)], SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(store, "_commit", stopped)
        with pytest.raises(KeyboardInterrupt):
            store.merge("two", new)
    resumed = KeyedStore(spark, store.root, "id", ["day"], buckets=5)
    assert rows_of(resumed.read()) == [repr((1, 1.0, "a", 1))] and resumed.rejected().count() == 0
    assert resumed.merge("two", new)
    assert rows_of(resumed.read()) == [repr((1, 2.0, "b", 2))] and resumed.rejected().count() == 1


def test_empty_deliveries(spark, store):
    assert store.merge("none", spark.createDataFrame([], SCHEMA))
    assert store.read().count() == 0


def test_rows_are_not_rewritten_by_every_delivery(spark, store, monkeypatch):
    monkeypatch.setattr(keyed_store, "FAN", 4)
    written = []
    for day in range(1, 18):
        rows = spark.range(day * 10, day * 10 + 20).selectExpr("id", f"{day}D AS value", "'a' AS name", f"{day} AS day")
        store.merge(f"{day:02d}", rows)
        folders = {p[0] for parts in store.version().buckets.values() for p in parts if p[0].startswith(f"{day:02d}-")}
        written.append(sum(spark.read.parquet(f"{store.root}/data/{f}").count() for f in folders))
    assert sum(written) < 17 * 20 * 2  # rewriting whole buckets would take about 1,700 rows
    assert max(len(parts) for parts in store.version().buckets.values()) <= 6
    assert {r.id: r.value for r in store.read().collect()} == {i: float(min(i // 10, 17)) for i in range(10, 190)}
