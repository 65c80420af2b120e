"""Retract deleted posts from the term counts and both indexes without recounting the remaining posts."""

from pyspark.sql import DataFrame

from wordkin import tables
from wordkin.jobs.indexing import (
    update_term_counts,
    apply_vocabulary_changes,
    replace_indexes,
)
from wordkin.operators import vocabulary
from wordkin.operators.partitioning import broadcast_if_small
from wordkin.operators.posts import texts
from wordkin.operators.vocabulary import VocabularyRules
from wordkin.sources.scratch import materialize
from wordkin.sources.store import Store


def index_history(history: DataFrame, store: Store, rules: VocabularyRules) -> None:
    """Rebuild the full term counts and both indexes from ``history``."""
    with store.load() as txn:
        txn.replace(
            tables.TERM_COUNTS,
            vocabulary.term_counts(texts(history, rules.lang), rules),
        )
        txn.replace(tables.RETRACTED_POSTS, history.limit(0))
        replace_indexes(
            materialize(
                vocabulary.select_top_terms(txn.read(tables.TERM_COUNTS), rules.size)
            ),
            txn,
        )


def retract(
    deleted: DataFrame, history: DataFrame, store: Store, rules: VocabularyRules
) -> DataFrame:
    """Retract every row of the indexed ``history`` whose ``id_str`` is in ``deleted`` and is not already retracted.

    Returns ``(uid, word, change, old_tf, new_tf)`` for the pairs that ``left`` or ``entered`` the indexes. The ids are
    committed atomically with the tables, so duplicate delete events and retries after a failure are idempotent.
    """
    with store.load() as txn:
        deleted_ids = materialize(deleted.select("id_str").distinct())
        pending_ids = materialize(
            deleted_ids.join(
                txn.read(tables.RETRACTED_POSTS, only=deleted_ids),
                "id_str",
                "left_anti",
            )
        )
        txn.upsert(tables.RETRACTED_POSTS, pending_ids)
        posts = history.join(broadcast_if_small(pending_ids), "id_str", "left_semi")
        edges = materialize(update_term_counts(posts, txn, rules, times=-1))
        apply_vocabulary_changes(edges, txn)
    return edges.filter("was_kept != is_kept").selectExpr(
        "uid",
        "word",
        "if(is_kept, 'entered', 'left') AS change",
        "tf - tf_added AS old_tf",
        "tf AS new_tf",
    )


def read_term_counts(store: Store) -> DataFrame:
    """Read ``(uid, word, tf)`` for the remaining posts, skipping fully retracted terms, whose counts sum to 0."""
    return store.read(tables.TERM_COUNTS).filter("tf > 0")
