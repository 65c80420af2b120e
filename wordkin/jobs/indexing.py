"""Build and incrementally update the forward and inverted indexes."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from wordkin import tables
from wordkin.operators import indexes, vocabulary
from wordkin.operators.posts import filter_by_language, project_posts, texts
from wordkin.operators.vocabulary import VocabularyRules
from wordkin.sources import schemas
from wordkin.sources.lines import read_posts
from wordkin.sources.scratch import materialize
from wordkin.sources.store import Transaction, Snapshot, Store

log = logging.getLogger(__name__)


def read_forward_index(snapshot: Snapshot | Store) -> DataFrame:
    """Read the forward index as ``(uid, words)``.

    The key is named ``user`` only in the stored table, because Spark silently resolves a missing ``user`` column to
    the current login name.
    """
    return snapshot.read(tables.USER_VOCAB).toDF("uid", "words")


def read_index_entries(store: Store) -> DataFrame:
    """Read both indexes from the same snapshot as ``(index_name, entry_key, entry_list)``."""
    snapshot = store.snapshot()
    forward, inverted = (
        snapshot.read(t).select(lit(t.name), "*")
        for t in (tables.USER_VOCAB, tables.VOCAB_USER)
    )
    return forward.union(inverted).toDF("index_name", "entry_key", "entry_list")


def as_user_vocab(forward: DataFrame) -> DataFrame:
    return forward.selectExpr("uid AS user", "words")


def register_index_views(forward: DataFrame, inverted: DataFrame) -> None:
    """Register the SQL views ``user_vocab (user, words)`` and ``vocab_user (word, users)``."""
    as_user_vocab(forward).createOrReplaceTempView(tables.USER_VOCAB.name)
    inverted.select("word", "users").createOrReplaceTempView(tables.VOCAB_USER.name)


def register_post_views(posts: DataFrame, lang: str) -> None:
    """Register the SQL views ``tweet`` (all raw posts) and ``tweet_info`` (projected and filtered to ``lang``)."""
    posts.createOrReplaceTempView("tweet")
    project_posts(filter_by_language(posts, lang)).createOrReplaceTempView(
        tables.TWEET_INFO.name
    )


def import_indexes(
    store: Store, forward: DataFrame | None = None, inverted: DataFrame | None = None
) -> None:
    """Initialize the serving tables from externally built ``(uid, words)`` and ``(word, users)`` rows."""
    with store.load() as txn:
        if forward is not None:
            txn.replace(tables.USER_VOCAB, as_user_vocab(forward))
        if inverted is not None:
            txn.replace(tables.VOCAB_USER, inverted)


def build_indexes(
    path: str, store: Store, rules: VocabularyRules, show: int = indexes.PREVIEW_ROWS
) -> None:
    """Index the JSON post files at ``path`` and upsert both serving tables.

    A word's new posting list overwrites the stored one, dropping users from earlier runs; ``merge_indexes`` keeps them.
    To avoid recomputing the lists, the SQL views and the first ``show`` rows are read from this run's written output.
    """
    edges = materialize(
        vocabulary.build_vocabulary_edges(
            read_posts(store.spark, path, schemas.POST_TEXT), rules
        )
    )
    with store.load() as txn:
        forward = read_forward_index(
            txn.upsert(
                tables.USER_VOCAB, as_user_vocab(indexes.build_forward_index(edges))
            )
        )
        inverted = txn.upsert(
            tables.VOCAB_USER, indexes.build_inverted_index(edges)
        ).read(tables.VOCAB_USER)
    register_post_views(read_posts(store.spark, path), rules.lang)
    register_index_views(forward, inverted)
    if show:
        as_user_vocab(forward.orderBy("uid")).show(show)
        inverted.orderBy("word").show(show)


def preview_indexes(
    edges: DataFrame, n_rows: int = indexes.PREVIEW_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Build the first ``n_rows`` rows of the forward and inverted indexes from materialized edges."""
    user_edges, word_edges = (
        indexes.filter_to_first_keys(edges, key, n_rows) for key in ("uid", "word")
    )
    return indexes.build_forward_index(user_edges), indexes.build_inverted_index(
        word_edges
    )


def store_edges(posts: DataFrame, store: Store, rules: VocabularyRules) -> None:
    with store.load() as txn:
        txn.replace(tables.EDGES, vocabulary.build_vocabulary_edges(posts, rules))


def rebuild_indexes(posts: DataFrame, store: Store, rules: VocabularyRules) -> None:
    """Atomically replace the edges and both indexes."""
    with store.load() as txn:
        txn.replace(tables.EDGES, vocabulary.build_vocabulary_edges(posts, rules))
        replace_indexes(txn.read(tables.EDGES), txn)


def replace_indexes(edges: DataFrame, txn: Transaction) -> None:
    txn.replace(tables.USER_VOCAB, as_user_vocab(indexes.build_forward_index(edges)))
    txn.replace(tables.VOCAB_USER, indexes.build_inverted_index(edges))


def upsert_vocabularies(
    posts: DataFrame, txn: Transaction, rules: VocabularyRules
) -> None:
    """Upsert the forward index rows of the users who have words in ``posts``."""
    txn.upsert(
        tables.USER_VOCAB,
        as_user_vocab(
            indexes.build_forward_index(vocabulary.build_vocabulary_edges(posts, rules))
        ),
    )


def merge_indexes(posts: DataFrame, store: Store, rules: VocabularyRules) -> DataFrame:
    """Upsert the forward index, update the inverted index to its exact transpose, and return the changes per word."""
    with store.load() as txn:
        upsert_vocabularies(posts, txn, rules)
        edges = indexes.explode_forward_index(read_forward_index(txn))
        txn.replace(
            tables.INDEX_CHANGES,
            indexes.diff_inverted_index(txn.read(tables.VOCAB_USER), edges),
        )
        changes = txn.read(tables.INDEX_CHANGES)
        txn.upsert(
            tables.VOCAB_USER,
            changes.filter("action != 'keep'"),
            delete_where="users IS NULL",
        )
    return changes


def initialize_vocabularies(
    history: DataFrame, store: Store, rules: VocabularyRules
) -> None:
    """Store the term counts and vocabularies of ``history`` as the baseline for ``update_vocabularies``."""
    with store.load() as txn:
        txn.replace(
            tables.TERM_COUNTS,
            vocabulary.term_counts(texts(history, rules.lang), rules),
        )
        edges = vocabulary.select_top_terms(txn.read(tables.TERM_COUNTS), rules.size)
        initial_edges = edges.selectExpr(
            "*", "0 AS tf_added", "false AS is_new", "'' AS changed_by"
        )
        txn.replace(tables.RUNNING_EDGES, initial_edges)


def update_term_counts(
    posts: DataFrame, txn: Transaction, rules: VocabularyRules, times: int = 1
) -> DataFrame:
    """Add the posts to the stored term counts, and return their authors' vocabularies before and after the update.

    Returns ``(uid, word, tf, tf_added, was_kept, is_kept)``. Only the counts of these authors are merged. Pass
    ``times=-1`` to subtract the posts instead.
    """
    counts = vocabulary.term_counts(texts(posts, rules.lang), rules)
    deltas = materialize(counts.withColumn("tf", times * col("tf")))
    stored_counts = txn.read(tables.TERM_COUNTS, only=deltas.select("uid"))
    txn.upsert(tables.TERM_COUNTS, deltas)
    totals = materialize(
        stored_counts.selectExpr("*", "0L AS tf_added")
        .union(deltas.selectExpr("*", "tf"))
        .groupBy("uid", "word")
        .agg(
            F.sum("tf").alias("tf"),
            F.sum("tf_added").alias("tf_added"),
            expr("sum(tf - tf_added) AS tf_before"),
        )
    )
    before = vocabulary.select_top_terms(
        totals.filter("tf_before > 0"), rules.size, score="tf_before"
    )
    after = vocabulary.select_top_terms(totals.filter("tf > 0"), rules.size)
    return (
        before.withColumn("now", lit(False))
        .union(after.withColumn("now", lit(True)))
        .groupBy("uid", "word", "tf", "tf_added")
        .agg(expr("any(NOT now) AS was_kept"), expr("any(now) AS is_kept"))
    )


def apply_vocabulary_changes(edges: DataFrame, txn: Transaction) -> None:
    """Update the affected rows of both indexes from the materialized result of ``update_term_counts``."""
    changes = edges.filter("was_kept != is_kept")
    changed_users = edges.join(changes, "uid", "left_semi").withColumn(
        "word", expr("if(is_kept, word, NULL)")
    )
    txn.upsert(
        tables.USER_VOCAB,
        as_user_vocab(indexes.build_forward_index(changed_users)),
        delete_where="words = ''",
    )

    stored_edges = indexes.explode_inverted_index(
        txn.read(tables.VOCAB_USER, only=changes.select("word"))
    )
    unchanged_edges = stored_edges.join(changes, ["uid", "word"], "left_anti")
    inverted = indexes.build_inverted_index(
        unchanged_edges.union(changes.selectExpr("if(is_kept, uid, NULL)", "word"))
    )
    txn.upsert(tables.VOCAB_USER, inverted, delete_where="n_users = 0")


def update_vocabularies(
    posts: DataFrame, store: Store, rules: VocabularyRules, load_name: str
) -> DataFrame:
    """Incrementally update the vocabularies with ``posts``, unless ``load_name`` has already been applied.

    Returns all vocabularies as ``(uid, word, tf, tf_added, is_new)``; the last two columns show this load's changes.
    """
    if store.snapshot().has_applied(load_name):
        log.warning("skipping the load %s, which was folded in before", load_name)
    else:
        with store.load(load_name) as txn:
            changes = update_term_counts(posts, txn, rules).withColumns(
                {
                    "tf": expr("if(is_kept, tf, NULL)"),
                    "is_new": ~col("was_kept"),
                    "changed_by": lit(load_name),
                }
            )
            txn.upsert(tables.RUNNING_EDGES, changes, delete_where="tf IS NULL")
    in_load = col("changed_by") == load_name
    delta_columns = {
        "tf_added": when(in_load, col("tf_added")).otherwise(0),
        "is_new": in_load & col("is_new"),
    }
    return (
        store.read(tables.RUNNING_EDGES).withColumns(delta_columns).drop("changed_by")
    )


def build_language_index(
    posts: DataFrame, store: Store, stop_lists: Mapping[str, Collection[str]]
) -> None:
    """Write one inverted index for each language that has a stop list."""
    with store.load() as txn:
        edges = vocabulary.build_multilingual_edges(posts, stop_lists)
        txn.replace(
            tables.LANGUAGE_INDEX, indexes.build_inverted_index(edges, by=["lang"])
        )
