"""Queries that run the streaming jobs over the recorded feed until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from wordkin import tables
from wordkin.jobs.indexing import read_index_entries
from wordkin.operators.posts import filter_has_text_key
from wordkin.plans.workspace import (
    materialize_stream,
    create_temp_store,
    create_temp_topic,
    create_available_now_run,
)
from wordkin.sources.corpus import Corpus
from wordkin.sources.scratch import scratch_path
from wordkin.sources.topics import FolderTopic
from wordkin.streaming import feed, monitoring, serving
from wordkin.streaming.runs import Run


def feed_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed's geotagged posts to a topic and return its contents."""
    topic = create_temp_topic(spark)
    feed.publish(
        _read_feed_stream(spark, data_dir), topic, create_available_now_run(spark)
    ).awaitTermination()
    return topic.read(spark)


def latest_post_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all messages, geotagged or not, and upsert each user's latest English post."""
    store = create_temp_store(spark)
    feed.upsert_latest_posts(
        _read_message_stream(spark, data_dir), store, create_available_now_run(spark)
    ).awaitTermination()
    return feed.read_latest_posts(store).drop("origin")


def live_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and consumer on one topic and return the latest-post table."""
    store = create_temp_store(spark)
    for query in feed.run_live_feed(
        _read_feed_stream(spark, data_dir),
        create_temp_topic(spark),
        store,
        create_available_now_run(spark),
    ):
        query.awaitTermination()
    return feed.read_latest_posts(store).drop("origin")


def latest_post_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the latest-post table from historical posts, then upsert from the stream."""
    store = create_temp_store(spark)
    feed.backfill_latest_posts(Corpus(spark, data_dir).table("posts"), store)
    feed.upsert_latest_posts(
        _read_message_stream(spark, data_dir), store, create_available_now_run(spark)
    ).awaitTermination()
    return feed.read_latest_posts(store)


def stream_geo_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages with valid coordinates."""
    return materialize_stream(
        feed.located(_read_feed_stream(spark, data_dir)).select("msg_id", "lon", "lat")
    )


def stream_has_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that have a text key, even if its value is null."""
    return materialize_stream(
        filter_has_text_key(
            _read_feed_stream(spark, data_dir).select("msg_id", "payload"), "payload"
        )
    )


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the unfiltered feed into a topic and return its contents."""
    return _replay_to_topic(spark, data_dir).read(spark)


def stream_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed into a topic and return the messages a subscriber receives."""
    return materialize_stream(_replay_to_topic(spark, data_dir).subscribe(spark))


def stream_latest_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest-post table by subscribing to the replayed topic."""
    store = create_temp_store(spark)
    messages = _replay_to_topic(spark, data_dir).subscribe(spark)
    feed.upsert_latest_posts(
        messages, store, create_available_now_run(spark)
    ).awaitTermination()
    return feed.read_latest_posts(store).drop("origin")


def stream_micro_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append English posts to a log with a live run's five-second trigger, stopping once the query is idle."""
    english_posts = feed.select_english_posts(_read_message_stream(spark, data_dir))
    path = scratch_path(spark, "log")
    query = Run(scratch_path(spark, "progress")).append(english_posts, path)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema(english_posts.schema).parquet(path)


def stream_english_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the screen name, timestamp and text of every valid English message."""
    return materialize_stream(
        feed.select_english_posts(_read_message_stream(spark, data_dir))
    )


def stream_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts, which the feed can redeliver after a reconnect."""
    return materialize_stream(
        feed.deduplicate_posts(_read_feed_stream(spark, data_dir))
    )


def stream_vocab_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming English post with its author's vocabulary from the previous day."""
    store = create_temp_store(spark)
    vocabularies = Corpus(spark, data_dir).daily_vocabularies()
    feed.join_vocabulary(
        _read_feed_stream(spark, data_dir),
        vocabularies,
        store,
        create_available_now_run(spark),
    ).awaitTermination()
    return store.read(tables.POSTS_WITH_VOCAB)


def stream_post_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the keyed post table from historical posts, then apply upserts and deletes from the feed."""
    store = create_temp_store(spark)
    feed.backfill_live_posts(Corpus(spark, data_dir).table("posts"), store)
    feed.upsert_live_posts(
        _read_message_stream(spark, data_dir), store, create_available_now_run(spark)
    ).awaitTermination()
    return feed.read_live_posts(store)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of published posts, notices, malformed messages and late arrivals."""
    store = create_temp_store(spark)
    monitoring.monitor_feed_health(
        _read_feed_stream(spark, data_dir), store, create_available_now_run(spark)
    ).awaitTermination()
    return store.read(tables.FEED_HEALTH)


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words by distinct user count in two-hour windows that slide hourly."""
    store = create_temp_store(spark)
    rules = Corpus(spark, data_dir).rules()
    monitoring.count_window_words(
        _read_feed_stream(spark, data_dir),
        store,
        create_available_now_run(spark),
        rules,
    ).awaitTermination()
    return monitoring.read_trending_words(store)


def approx_heavy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stream's most frequent terms (heavy hitters) with a fixed-size summary."""
    store = create_temp_store(spark)
    rules = Corpus(spark, data_dir).rules()
    monitoring.summarize_terms(
        _read_feed_stream(spark, data_dir),
        store,
        create_available_now_run(spark),
        rules,
    ).awaitTermination()
    return monitoring.read_heavy_terms(store)


def stream_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the forward and inverted indexes from the stream and return their entries."""
    store = create_temp_store(spark)
    rules = Corpus(spark, data_dir).rules()
    serving.update_indexes(
        _read_message_stream(spark, data_dir),
        store,
        create_available_now_run(spark),
        rules,
    ).awaitTermination()
    return read_index_entries(store)


def stream_realtime_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user in the stream, find the indexed user who best matches their latest post."""
    corpus = Corpus(spark, data_dir)
    store = create_temp_store(spark)
    run = create_available_now_run(spark)
    index_edges = corpus.stored_edges()
    rules = corpus.rules()
    serving.match_latest_posts(
        _read_feed_stream(spark, data_dir), index_edges, store, run, rules
    ).awaitTermination()
    return store.read(tables.LIVE_MATCHES).drop("msg_id")


def stream_lookup_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve streaming user lookups with the user's stored vocabulary and latest post in the lookback window."""
    corpus = Corpus(spark, data_dir)
    store = create_temp_store(spark)
    requests = corpus.stream("lookup_requests")
    forward_index = corpus.scan("stored_user_vocab")
    serving.serve_lookups(
        requests,
        _read_feed_stream(spark, data_dir),
        forward_index,
        store,
        create_available_now_run(spark),
    ).awaitTermination()
    return serving.read_lookup_answers(store)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).stream("feed_messages")


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.to_messages(_read_feed_stream(spark, data_dir))


def _replay_to_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    topic = create_temp_topic(spark)
    create_available_now_run(spark).start(
        topic.writer(_read_message_stream(spark, data_dir))
    ).awaitTermination()
    return topic
