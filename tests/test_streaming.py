"""Test streaming jobs on out-of-order input delivered in chunks, with a restart per chunk and one replayed micro-batch."""

import random
import time
from collections import Counter
from dataclasses import replace
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest

from tests.support import to_multiset, make_df
from wordkin import tables
from wordkin.jobs import syncing
from wordkin.jobs.indexing import read_index_entries
from wordkin.plans import common_sql, streams, streams_sql
from wordkin.sources.corpus import TABLES, Corpus
from wordkin.sources.topics import (
    FolderTopic,
    KafkaTopic,
    stream_parquet,
    resolve_topic,
)
from wordkin.streaming import feed, monitoring, serving
from wordkin.streaming.runs import ROCKSDB_PROVIDER, STATE_STORE_PROVIDER_KEY, Run

N_CHUNKS = 3


class FileStreamSimulator:
    """Simulate a file stream source by writing a table's rows to a directory in random order."""

    def __init__(self, spark, data_dir: str, table_name: str, base_dir: Path):
        self.rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
        self.folder = base_dir / table_name
        self.order = random.Random(13).sample(range(len(self.rows)), len(self.rows))
        self.folder.mkdir()
        self.stream = stream_parquet(spark, str(self.folder), TABLES[table_name])

    def deliver(self, chunk_id: int) -> None:
        pq.write_table(
            self.rows.take(self.order[chunk_id::N_CHUNKS]), self.folder / ".arriving"
        )
        (self.folder / ".arriving").rename(self.folder / f"{chunk_id}.parquet")


@pytest.fixture
def messages(spark, data_dir, tmp_path) -> FileStreamSimulator:
    return FileStreamSimulator(spark, data_dir, "feed_messages", tmp_path)


@pytest.fixture
def corpus(spark, data_dir) -> Corpus:
    return Corpus(spark, data_dir)


@pytest.fixture
def run_in_pieces(messages, tmp_path):
    def run_with_restarts(start_query, *extra_sources: FileStreamSimulator) -> None:
        checkpoint_dir = tmp_path / "progress"
        for chunk_id in range(N_CHUNKS):
            for source in (messages, *extra_sources):
                source.deliver(chunk_id)
            start_query(Run(str(checkpoint_dir), interval=None)).awaitTermination()
            if chunk_id == 1:
                # Simulate a crash after the batch is written but before Spark commits it to the checkpoint.
                for filename in ("1", ".1.crc"):
                    (checkpoint_dir / "commits" / filename).unlink()

    return run_with_restarts


@pytest.fixture
def expected(duck):
    return lambda sql: to_multiset(duck.sql(sql).fetchall())


def test_publishing(spark, messages, run_in_pieces, expected, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    run_in_pieces(lambda run: feed.publish(messages.stream, topic, run))
    assert to_multiset(topic.read(spark)) == expected(streams_sql.FEED_PUBLISH_JOB)


def test_latest_posts_backfill_is_idempotent(
    messages, corpus, store, run_in_pieces, expected
):
    def start_query(run: Run):
        feed.backfill_latest_posts(corpus.scan("posts"), store)
        return feed.upsert_latest_posts(feed.to_messages(messages.stream), store, run)

    run_in_pieces(start_query)
    assert to_multiset(feed.read_latest_posts(store)) == expected(
        streams_sql.LATEST_POST_BACKFILL
    )


def test_producer_and_consumer_run_concurrently(messages, store, expected, tmp_path):
    run = Run(str(tmp_path / "progress"), interval="100 milliseconds")
    queries = feed.run_live_feed(
        messages.stream, FolderTopic(str(tmp_path / "topic")), store, run
    )
    expected_rows = expected(streams_sql.LIVE_FEED_JOB)
    deadline = time.monotonic() + 120
    try:
        for chunk_id in range(N_CHUNKS):
            messages.deliver(chunk_id)
            queries[0].processAllAvailable()
        while (
            to_multiset(feed.read_latest_posts(store).drop("origin")) != expected_rows
        ):
            assert time.monotonic() < deadline
            queries[1].processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def assert_deduplicated(actual, duck) -> None:
    source_rows = duck.sql(
        f"SELECT tid, msg_id, uid, tweet FROM {common_sql.FEED_MESSAGES} WHERE tid NOTNULL AND tweet NOTNULL"
    )
    actual_rows, source_rows = to_multiset(actual), to_multiset(source_rows.fetchall())
    assert actual_rows <= source_rows
    assert sorted(row[0] for row in actual_rows) == sorted(
        {row[0] for row in source_rows}
    )


def test_deduplicates_across_restarts(spark, messages, run_in_pieces, duck, tmp_path):
    run_in_pieces(
        lambda run: run.append(
            feed.deduplicate_posts(messages.stream), str(tmp_path / "log")
        )
    )
    assert_deduplicated(spark.read.parquet(str(tmp_path / "log")), duck)


def test_deduplicates_within_batch(spark, data_dir, duck):
    assert_deduplicated(streams.stream_replay_dedup(spark, data_dir), duck)


def test_deleted_posts_stay_deleted(messages, corpus, store, run_in_pieces, expected):
    def start_query(run: Run):
        feed.backfill_live_posts(corpus.scan("posts"), store)
        return feed.upsert_live_posts(feed.to_messages(messages.stream), store, run)

    run_in_pieces(start_query)
    assert to_multiset(feed.read_live_posts(store)) == expected(
        streams_sql.STREAM_POST_DELETES
    )


def test_feed_health(messages, store, run_in_pieces, expected):
    run_in_pieces(
        lambda run: monitoring.monitor_feed_health(messages.stream, store, run)
    )
    assert to_multiset(store.read(tables.FEED_HEALTH)) == expected(
        streams_sql.STREAM_FEED_HEALTH
    )
    malformed_df = store.read(tables.BROKEN_MESSAGES).select("msg_id", "payload")
    assert to_multiset(malformed_df) == expected(
        f"SELECT msg_id, payload FROM {common_sql.FEED_MESSAGES} WHERE doc IS NULL"
    )


def test_trending_words(messages, corpus, store, run_in_pieces, expected):
    run_in_pieces(
        lambda run: monitoring.count_window_words(
            messages.stream, store, run, corpus.rules()
        )
    )
    assert to_multiset(monitoring.read_trending_words(store)) == expected(
        streams_sql.STREAM_TRENDING_WORDS
    )


def test_english_rows(spark, messages, run_in_pieces, expected, tmp_path):
    run_in_pieces(
        lambda run: run.append(
            feed.select_english_posts(feed.to_messages(messages.stream)),
            str(tmp_path / "log"),
        )
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "log"))) == expected(
        streams_sql.STREAM_ENGLISH_ROWS
    )


def test_vocabulary_join(messages, corpus, store, run_in_pieces, expected):
    run_in_pieces(
        lambda run: feed.join_vocabulary(
            messages.stream, corpus.daily_vocabularies(), store, run
        )
    )
    assert to_multiset(store.read(tables.POSTS_WITH_VOCAB)) == expected(
        streams_sql.STREAM_VOCAB_JOIN
    )


def test_index_updates_sync_to_external_store(
    spark, messages, corpus, store, run_in_pieces, expected, tmp_path
):
    target = syncing.SyncTarget(
        "parquet", {"path": str(tmp_path / "outside")}, str(tmp_path / "sent")
    )

    def start_query(run: Run):
        run_with_sync = replace(
            run,
            after_load=lambda source_store: syncing.sync_changes(source_store, target),
        )
        return serving.update_indexes(
            feed.to_messages(messages.stream), store, run_with_sync, corpus.rules()
        )

    run_in_pieces(start_query)
    latest_by_key = {
        row[1:3]: row
        for row in spark.read.parquet(f"{tmp_path}/outside/*")
        .orderBy("load_no")
        .collect()
    }
    synced_rows = [
        (*key, row.entry_list)
        for key, row in latest_by_key.items()
        if row.action == "upsert"
    ]
    assert (
        to_multiset(read_index_entries(store))
        == to_multiset(synced_rows)
        == expected(streams_sql.STREAM_INDEX_UPDATE)
    )


def test_dedup_state_defaults_to_rocksdb_without_changing_session_config(
    spark, messages, tmp_path
):
    messages.deliver(0)
    run = Run(str(tmp_path / "progress"), interval=None)
    run.append(
        feed.deduplicate_posts(messages.stream), str(tmp_path / "posts")
    ).awaitTermination()
    assert ROCKSDB_PROVIDER in (tmp_path / "progress" / "offsets" / "0").read_text()
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_live_matches(messages, corpus, store, run_in_pieces, expected):
    edges = corpus.stored_edges()
    rules = corpus.rules()
    run_in_pieces(
        lambda run: serving.match_latest_posts(
            messages.stream, edges, store, run, rules
        )
    )
    assert to_multiset(store.read(tables.LIVE_MATCHES).drop("msg_id")) == expected(
        streams_sql.STREAM_REALTIME_MATCH
    )


def test_late_arriving_posts_update_lookup_results(
    spark, messages, corpus, store, run_in_pieces, expected, tmp_path
):
    requests = FileStreamSimulator(spark, corpus.folder, "lookup_requests", tmp_path)
    forward_index = corpus.scan("stored_user_vocab")
    run_in_pieces(
        lambda run: serving.serve_lookups(
            requests.stream, messages.stream, forward_index, store, run
        ),
        requests,
    )
    assert to_multiset(serving.read_lookup_answers(store)) == expected(
        streams_sql.STREAM_LOOKUP_SERVING
    )


@pytest.fixture
def uses(duck) -> Counter:
    terms = duck.sql(
        f"SELECT unnest(terms) FROM {common_sql.tokenize_posts(common_sql.filter_valid_posts(common_sql.FEED_MESSAGES))}"
    )
    return Counter(word for (word,) in terms.fetchall())


def test_term_summary_respects_capacity_and_error_bound(
    messages, corpus, store, run_in_pieces, uses
):
    run_in_pieces(
        lambda run: monitoring.summarize_terms(
            messages.stream, store, run, corpus.rules(), capacity=100
        )
    )
    summary = dict(store.read(tables.TERM_SUMMARY).collect())
    assert summary.pop(None) == uses.total()
    assert 0 < len(summary) <= 100 < len(uses)
    assert all(
        0 <= n - summary.get(word, 0) <= uses.total() / 101 for word, n in uses.items()
    )


def test_heavy_hitter_estimates(spark, data_dir, uses):
    actual = streams.approx_heavy_terms(spark, data_dir).collect()
    error_bound = uses.total() / 2000
    assert {word for word, n in uses.items() if n >= 2 * error_bound} <= {
        row.word for row in actual
    }
    assert all(
        uses[word] >= error_bound >= abs(uses[word] - n) and total == uses.total()
        for word, n, total in actual
    )


def test_resolves_topic_uris():
    servers = "a.example:9092,b.example:9092"
    assert resolve_topic(f"kafka://{servers}/posts") == KafkaTopic(servers, "posts")
    assert resolve_topic("hdfs:///topics/posts") == FolderTopic("hdfs:///topics/posts")


def test_kafka_topic_passes_connector_options(spark):
    topic = KafkaTopic("a.example:9092", "posts")
    mock_df = MagicMock()
    mock_spark = MagicMock()
    servers = {"kafka.bootstrap.servers": "a.example:9092"}
    topic.writer(mock_df)
    mock_df.writeStream.format.assert_called_once_with("kafka")
    mock_df.writeStream.format.return_value.options.assert_called_once_with(
        **servers, topic="posts"
    )

    mock_options = mock_spark.readStream.format.return_value.options
    mock_options.return_value.load.return_value = make_df(
        spark, [(b"k", "é".encode())], "key BINARY, value BINARY"
    )
    assert to_multiset(topic.subscribe(mock_spark)) == to_multiset([("é",)])
    mock_spark.readStream.format.assert_called_once_with("kafka")
    assert (
        mock_options.call_args.kwargs.items()
        >= {**servers, "subscribe": "posts", "startingOffsets": "earliest"}.items()
    )
