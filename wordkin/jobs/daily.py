"""Jobs that validate, load, join and export the daily files."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from wordkin import tables
from wordkin.functions.times import created_at_millis, utc_date
from wordkin.operators import posts as post_ops
from wordkin.operators.activity import join_vocabularies_to_posts
from wordkin.operators.grouping import max_per_key
from wordkin.operators.indexes import build_forward_index
from wordkin.operators.timelines import build_screen_name_history
from wordkin.operators.vocabulary import VocabularyRules, build_vocabulary_edges
from wordkin.sources import lines, schemas
from wordkin.sources.store import Store

QUARANTINED_VERDICTS = ("malformed", "incomplete", "bad_time")
LOAD_NAME = re.compile(r"[A-Za-z0-9._-]+")
UNKNOWN_DAY = "unknown"
VOCABULARY_SNAPSHOT = "vocabulary_snapshot"


def validate_lines(post_lines: DataFrame, store: Store) -> DataFrame:
    """Validate ``(file_name, line)`` rows, write them partitioned by verdict, and return counts per file and verdict."""
    with store.load() as txn:
        txn.replace(tables.CHECKED_LINES, post_ops.with_validation_verdict(post_lines))
    return (
        store.read(tables.CHECKED_LINES)
        .groupBy("file_name", "verdict")
        .agg(count("*").alias("n_lines"))
    )


def read_quarantined_lines(store: Store) -> DataFrame:
    return store.read(tables.CHECKED_LINES).filter(
        col("verdict").isin(*QUARANTINED_VERDICTS)
    )


def load_daily_files(
    store: Store, posts_path: str | None = None, vocabulary_path: str | None = None
) -> None:
    """Overwrite the daily tables with data from the given paths, leaving the source files in place."""
    with store.load() as txn:
        if posts_path:
            txn.replace(tables.DAILY_POSTS, lines.read_posts(store.spark, posts_path))
        if vocabulary_path:
            txn.replace(
                tables.DAILY_VOCAB,
                lines.read_vocabularies(store.spark, vocabulary_path),
            )


def join_daily_files(posts_path: str, vocabulary_path: str, store: Store) -> DataFrame:
    """Load today's posts and yesterday's vocabularies, and return ``(user, words, tid)`` joined on screen name."""
    load_daily_files(store, posts_path, vocabulary_path)
    snapshot = store.snapshot()
    return join_vocabularies_to_posts(
        snapshot.read(tables.DAILY_VOCAB), snapshot.read(tables.DAILY_POSTS)
    )


def export_vocabularies(posts: DataFrame, store: Store, rules: VocabularyRules) -> str:
    """Overwrite the vocabulary snapshot, keyed by screen name, and return the directory containing its text files."""
    index_by_name = build_forward_index(
        build_vocabulary_edges(posts, rules, key="uname"), by=["uname"]
    )
    snapshot = lines.format_vocabulary_lines(
        index_by_name.selectExpr("uname AS user", "words")
    )
    with store.load() as txn:
        txn.replace_text(VOCABULARY_SNAPSHOT, snapshot.select("line"))
    return txn.text_folder(VOCABULARY_SNAPSHOT)


def upsert_post_info(
    posts: DataFrame, store: Store, lang: str = post_ops.ENGLISH
) -> None:
    """Upsert projected posts by id. Each load is deduplicated to the maximum row per id, regardless of input order."""
    projected = post_ops.project_posts(post_ops.filter_by_language(posts, lang)).filter(
        "tid IS NOT NULL"
    )
    deduplicated = max_per_key(projected, ["tid"], ["tweet", "udesc", "uid", "uname"])
    with store.load() as txn:
        txn.upsert(
            tables.TWEET_INFO, deduplicated.selectExpr("*", "string(NULL) AS time")
        )


def upsert_post_files(path: str, store: Store) -> None:
    upsert_post_info(lines.read_posts(store.spark, path, schemas.POST_TEXT), store)


def ingest_posts_by_day(posts: DataFrame, store: Store, load_name: str) -> None:
    """Write posts partitioned by the UTC day of ``created_at``, overwriting only rows with the same ``load_name``."""
    if not LOAD_NAME.fullmatch(load_name):
        raise ValueError(
            f"a load's name may hold letters, digits, dots, dashes and underscores, unlike {load_name!r}"
        )
    timestamped = posts.withColumn("created_ms", created_at_millis(col("created_at")))
    day = coalesce(utc_date(col("created_ms")).cast("string"), lit(UNKNOWN_DAY))
    # Rebalance to avoid small files while still splitting skewed days across multiple tasks.
    rebalanced = timestamped.withColumns(
        {"post_day": day, "load_name": lit(load_name)}
    ).hint("rebalance", "post_day")
    with store.load() as txn:
        txn.replace_partitions(tables.POSTS_BY_DAY, rebalanced, emptied=[(load_name,)])


def describe_days(store: Store) -> DataFrame:
    """Return the post count, distinct user count, and earliest and latest timestamps for each ingested day."""
    return (
        store.read(tables.POSTS_BY_DAY)
        .groupBy("post_day")
        .agg(
            count("*").alias("n_posts"),
            count_distinct("user.id_str").alias("n_users"),
            F.min("created_ms").alias("first_ms"),
            F.max("created_ms").alias("last_ms"),
        )
    )


def store_name_history(posts: DataFrame, store: Store) -> None:
    with store.load() as txn:
        txn.replace(tables.NAME_HISTORY, build_screen_name_history(posts))
