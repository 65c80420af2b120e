import random
from pathlib import Path

import pytest

from tests.support import to_multiset, make_df
from wordkin.sources import store as store_module
from wordkin.sources.store import MergeStrategy, Table

SCHEMA = "k STRING, v BIGINT"
KEYED_TABLE = Table("keyed", SCHEMA, key=("k",))
LOG_TABLE = Table("log", SCHEMA)


def test_unwritten_table_is_empty(store):
    assert (store.read(KEYED_TABLE).columns, store.read(KEYED_TABLE).count()) == (
        ["k", "v"],
        0,
    )


@pytest.mark.parametrize(
    "merge, combine",
    [
        (MergeStrategy.REPLACE, lambda old, new: new),
        (MergeStrategy.GREATEST, max),
        (MergeStrategy.SUM, int.__add__),
    ],
)
def test_upserts_merge_by_key_across_compactions(
    spark, store, monkeypatch, merge, combine
):
    monkeypatch.setattr(store_module, "MAX_UNCOMPACTED_LOADS", 2)
    table, rng, expected = Table("keyed", SCHEMA, ("k",), merge), random.Random(4), {}
    apply_deletes = merge is MergeStrategy.REPLACE
    for batch_size in (3000, 20, 20, 3000, 3000, 20):
        rows = [
            (str(k), rng.randrange(5))
            for k in rng.sample(range(2 * batch_size), batch_size)
        ]
        with store.load() as load:
            load.upsert(
                table,
                make_df(spark, rows, SCHEMA),
                delete_where="v = 0" if apply_deletes else None,
            )
        expected |= {
            k: combine(expected[k], v) if k in expected else v for k, v in rows
        }
        assert to_multiset(store.read(table)) == to_multiset(
            (k, v) for k, v in expected.items() if v or not apply_deletes
        )
    filtered_df = store.snapshot().read(
        table, only=make_df(spark, [(str(k),) for k in range(10)], "k STRING")
    )
    assert to_multiset(filtered_df) == to_multiset(
        store.read(table).filter("length(k) = 1")
    )


def test_interrupted_load_leaves_tables_unchanged(spark, store):
    old_df = make_df(spark, [("a", 1)], SCHEMA)
    new_df = make_df(spark, [("b", 2)], SCHEMA)
    with store.load() as load:
        load.replace(KEYED_TABLE, old_df)
        load.append(LOG_TABLE, old_df)
    with pytest.raises(KeyboardInterrupt), store.load("second") as load:
        load.replace(KEYED_TABLE, new_df)
        load.append(LOG_TABLE, new_df)
        raise KeyboardInterrupt
    assert (
        to_multiset(store.read(KEYED_TABLE))
        == to_multiset(store.read(LOG_TABLE))
        == to_multiset(old_df)
    )
    assert not store.snapshot().has_applied("second")
    assert len(store.unused_folders()) == 2


def test_snapshot_is_isolated_from_later_loads(spark, store):
    with store.load() as load:
        load.replace(KEYED_TABLE, make_df(spark, [("a", 1)], SCHEMA))
    snapshot = store.snapshot()
    with store.load() as load:
        load.replace(KEYED_TABLE, make_df(spark, [], SCHEMA))
    assert (snapshot.read(KEYED_TABLE).count(), store.read(KEYED_TABLE).count()) == (
        1,
        0,
    )
    assert all(Path(folder).is_dir() for folder in store.unused_folders())


def test_concurrent_loads_conflict_only_on_same_table(spark, store):
    df = make_df(spark, [("a", 1)], SCHEMA)
    with store.load() as outer_load, store.load() as inner_load:
        outer_load.append(LOG_TABLE, df)
        inner_load.upsert(KEYED_TABLE, df)
    with pytest.raises(
        store_module.ConcurrentLoadError
    ), store.load() as outer_load, store.load() as inner_load:
        outer_load.append(LOG_TABLE, df)
        inner_load.append(LOG_TABLE, df)
    assert (store.read(KEYED_TABLE).count(), store.read(LOG_TABLE).count()) == (1, 2)


def test_write_with_missing_column_is_rejected(spark, store):
    with pytest.raises(ValueError, match="lack"), store.load() as load:
        load.replace(KEYED_TABLE, make_df(spark, [("a",)], "k STRING"))


def test_overwrites_only_written_and_emptied_partitions(spark, store):
    table = Table("parts", SCHEMA, partition_by=("v",))
    with store.load() as load:
        load.replace_partitions(
            table, make_df(spark, [("a", 1), ("b", 11), ("c", 2), ("d", 3)], SCHEMA)
        )
    with store.load() as load:
        load.replace_partitions(
            table, make_df(spark, [("e", 2)], SCHEMA), emptied=[(1,)]
        )
    assert to_multiset(store.read(table)) == to_multiset(
        [("b", 11), ("e", 2), ("d", 3)]
    )
