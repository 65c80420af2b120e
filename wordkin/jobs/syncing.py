"""Sync both indexes to an external key-value store by sending it the changes from each load."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from wordkin import tables
from wordkin.sources import files
from wordkin.sources.store import Snapshot, Store, Table

CHANGE_SCHEMA = (
    "load_no INT, index_name STRING, entry_key STRING, action STRING, entry_list STRING"
)


@dataclass(frozen=True)
class SyncTarget:
    """A Spark sink that changes are appended to, and a checkpoint directory that tracks which loads were sent.

    The sink should be keyed on ``(index_name, entry_key)`` and treat the ``delete`` action as a tombstone. If the
    options include a ``path``, each load is written to a numbered subdirectory of it.
    """

    format: str
    options: Mapping[str, str]
    progress: str

    def send(self, changes: DataFrame, load_no: int) -> None:
        options = dict(self.options)
        if "path" in options:
            options["path"] = f"{options['path']}/{load_no:012d}"
            if files.exists(changes.sparkSession, f"{options['path']}/_SUCCESS"):
                return
        changes.write.format(self.format).options(**options).mode("append").save()


def sync_changes(store: Store, target: SyncTarget) -> None:
    """Send the changes of each unsynced load to the target, in order. Streaming micro-batches also count as loads.

    Delivery is at-least-once: a load is checkpointed after it is sent, so a failure in between causes a resend, which
    is idempotent for a key-value store.
    """
    # The checkpoint store records one empty commit for each load sent.
    checkpoint = Store(store.spark, target.progress)
    for load_no in range(checkpoint.latest_version() + 1, store.latest_version() + 1):
        with checkpoint.load():
            target.send(index_changes(store, load_no), load_no)


def index_changes(store: Store, load_no: int) -> DataFrame:
    """Return a ``CHANGE_SCHEMA`` row for each key a load inserted, updated or deleted. Load numbers start at 1."""
    before = store.snapshot(load_no - 1)
    after = store.snapshot(load_no)
    forward, inverted = (
        _diff_snapshots(table, before, after)
        for table in (tables.USER_VOCAB, tables.VOCAB_USER)
    )
    return forward.union(inverted).select(lit(load_no).alias("load_no"), "*")


def _diff_snapshots(table: Table, before: Snapshot, after: Snapshot) -> DataFrame:
    touched = after.touched_keys(table, before)
    old, new = (
        snapshot.read(table, only=touched)
        .toDF("entry_key", "list")
        .select("entry_key", struct("list").alias(side))
        for side, snapshot in (("old", before), ("new", after))
    )
    changes = old.join(new, "entry_key", "full").filter("old IS DISTINCT FROM new")
    action = "if(new IS NULL, 'delete', 'upsert') AS action"
    return changes.selectExpr(
        f"'{table.name}' AS index_name", "entry_key", action, "new.list AS entry_list"
    )
