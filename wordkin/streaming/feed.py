"""Publish the live feed to a topic and ingest the topic into post tables.

A *feed* is a stream of ``(msg_id, received_at, lon, lat, payload)`` rows; *messages* are a topic's ``value`` rows.
Tables keep the greatest row per key, so late and duplicate messages need neither a watermark nor streaming state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from wordkin import tables
from wordkin.functions.geo import WORLD_BOUNDS, BoundingBox
from wordkin.operators.grouping import max_per_key
from wordkin.operators.posts import (
    DELETED_ID_SQL,
    ENGLISH,
    has_text_key,
    project_posts,
    parse_posts,
    select_timestamped_texts,
    filter_has_text_key,
)
from wordkin.sources import schemas
from wordkin.sources.scratch import materialize
from wordkin.sources.store import Transaction, Store
from wordkin.sources.topics import Topic
from wordkin.streaming.runs import Run

DEDUPLICATION_SALTS = 16


def located(feed: DataFrame, bbox: BoundingBox = WORLD_BOUNDS) -> DataFrame:
    return feed.filter(bbox.contains(col("lon"), col("lat")))


def to_messages(feed: DataFrame) -> DataFrame:
    return feed.selectExpr("payload AS value")


def parse_valid_posts(
    df: DataFrame, column: str = "payload", keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Parse a JSON column and project the English posts that have text, a screen name and a valid ``timestamp``."""
    return select_timestamped_texts(parse_posts(df, column), keep=keep)


def get_latest_locations(
    feed: DataFrame, bbox: BoundingBox = WORLD_BOUNDS
) -> DataFrame:
    """Return ``(uid, lon, lat)`` from each user's latest published message in a stored feed."""
    published = parse_posts(located(feed, bbox), "payload").filter(
        has_text_key("payload")
    )
    locations = project_posts(
        published, ["received_at", "msg_id", "lon", "lat"]
    ).filter("uid IS NOT NULL")
    return max_per_key(
        locations, ["uid"], ["received_at", "msg_id", "lon", "lat"]
    ).select("uid", "lon", "lat")


def publish(
    feed: DataFrame, topic: Topic, run: Run, bbox: BoundingBox = WORLD_BOUNDS
) -> StreamingQuery:
    """Start the producer, which publishes the posts within ``bbox`` to the topic unchanged."""
    return run.start(
        topic.writer(to_messages(filter_has_text_key(located(feed, bbox), "payload")))
    )


def upsert_latest_posts(messages: DataFrame, store: Store, run: Run) -> StreamingQuery:
    """Start the consumer, which upserts the latest English post for each screen name."""
    return run.load(
        parse_valid_posts(messages, "value").select("uname", "timestamp", "tweet"),
        store,
        _upsert_latest,
    )


def upsert_latest_posts_by_uid(
    feed: DataFrame, store: Store, run: Run
) -> StreamingQuery:
    """Upsert the latest English post and its screen name for each user id. Ties go to the highest ``msg_id``."""
    value_cols = ["timestamp", "msg_id", "uname", "tweet"]

    def process_batch(batch: DataFrame, load: Transaction) -> None:
        load.upsert(tables.LATEST_BY_ID, max_per_key(batch, ["uid"], value_cols))

    return run.load(
        parse_valid_posts(feed, keep=["msg_id"])
        .filter("uid IS NOT NULL")
        .select("uid", *value_cols),
        store,
        process_batch,
    )


def run_live_feed(
    feed: DataFrame,
    topic: Topic,
    store: Store,
    run: Run,
    bbox: BoundingBox = WORLD_BOUNDS,
) -> list[StreamingQuery]:
    """Start the producer and consumer on one topic. Each has its own checkpoint and can be restarted independently."""
    producer = publish(feed, topic, run.part("producer"), bbox)
    if run.interval is None:
        producer.awaitTermination()
    return [
        producer,
        upsert_latest_posts(topic.subscribe(store.spark), store, run.part("consumer")),
    ]


def backfill_latest_posts(posts: DataFrame, store: Store) -> None:
    """Backfill ``LATEST_POSTS`` from historical posts without overwriting newer rows."""
    with store.load() as load:
        _upsert_latest(select_timestamped_texts(posts), load, from_history=True)


def read_latest_posts(store: Store) -> DataFrame:
    """Read the latest posts as ``(user, timestamp, tweet, origin)``, where ``origin`` is ``history`` or ``stream``."""
    origin = when(col("from_history"), "history").otherwise("stream")
    return (
        store.read(tables.LATEST_POSTS)
        .withColumn("origin", origin)
        .drop("from_history")
    )


def select_english_posts(messages: DataFrame) -> DataFrame:
    """Return ``(user, timestamp, tweet)`` for every valid English post in ``messages``."""
    return parse_valid_posts(messages, "value").selectExpr(
        "uname AS user", "timestamp", "tweet"
    )


def join_vocabulary(
    feed: DataFrame, vocabularies: DataFrame, store: Store, run: Run
) -> StreamingQuery:
    """Join valid posts to ``(user, words)`` vocabularies on screen name and append the result to ``POSTS_WITH_VOCAB``.

    The vocabularies are written once, sharded by screen name, so each micro-batch reads only the shards it needs.
    """
    with store.load() as vocab_load:
        vocab_load.replace(
            tables.LIVE_VOCAB, vocabularies.withColumnRenamed("user", "uname")
        )

    def process_batch(batch: DataFrame, load: Transaction) -> None:
        batch = materialize(batch)
        joined = batch.join(
            vocab_load.read(tables.LIVE_VOCAB, only=batch.select("uname")), "uname"
        )
        load.append(tables.POSTS_WITH_VOCAB, joined.withColumnRenamed("uname", "user"))

    return run.load(
        parse_valid_posts(feed, keep=["msg_id"]).select("msg_id", "uname", "timestamp"),
        store,
        process_batch,
    )


def deduplicate_posts(feed: DataFrame) -> DataFrame:
    """Return one ``(tid, msg_id, uid, tweet)`` row per post id, no matter how late its duplicates arrive.

    A salted first pass mitigates skew, so that a heavily duplicated post does not overload a single task.
    """
    posts = project_posts(parse_posts(feed, "payload"), ["msg_id"]).filter(
        "tid IS NOT NULL AND tweet IS NOT NULL"
    )
    salted = posts.selectExpr(
        "tid",
        "msg_id",
        "uid",
        "tweet",
        f"pmod(hash(msg_id), {DEDUPLICATION_SALTS}) AS salt",
    )
    return salted.dropDuplicates(["tid", "salt"]).drop("salt").dropDuplicates(["tid"])


def backfill_live_posts(posts: DataFrame, store: Store) -> None:
    with store.load() as load:
        _upsert_live(_extract_post_changes(posts, removed_id="string(NULL)"), load)


def upsert_live_posts(messages: DataFrame, store: Store, run: Run) -> StreamingQuery:
    """Upsert English posts by id. A delete notice writes a tombstone that takes precedence in any arrival order."""
    parsed = parse_posts(
        messages, "value", f"{schemas.POST_TEXT}, {schemas.DELETE_NOTICE}"
    )
    return run.load(
        _extract_post_changes(parsed, removed_id=DELETED_ID_SQL), store, _upsert_live
    )


def read_live_posts(store: Store) -> DataFrame:
    return (
        store.read(tables.LIVE_POSTS)
        .filter("NOT removed")
        .select("tid", "uid", "tweet")
    )


def _upsert_latest(
    posts: DataFrame, load: Transaction, from_history: bool = False
) -> None:
    latest = max_per_key(posts, ["uname"], ["timestamp", "tweet"]).withColumnRenamed(
        "uname", "user"
    )
    load.upsert(
        tables.LATEST_POSTS, latest.withColumn("from_history", lit(from_history))
    )


def _extract_post_changes(posts: DataFrame, removed_id: str) -> DataFrame:
    upsert_sql = f"struct(if(lang = '{ENGLISH}', id_str, NULL) AS tid, false AS removed, text AS tweet, user.id_str AS uid)"
    tombstone_sql = f"struct({removed_id} AS tid, true AS removed, string(NULL) AS tweet, string(NULL) AS uid)"
    return posts.selectExpr(f"inline(array({upsert_sql}, {tombstone_sql}))").filter(
        "tid IS NOT NULL"
    )


def _upsert_live(changes: DataFrame, load: Transaction) -> None:
    load.upsert(
        tables.LIVE_POSTS, max_per_key(changes, ["tid"], ["removed", "tweet", "uid"])
    )
