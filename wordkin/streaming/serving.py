"""Streaming queries that update indexes, matches and lookup answers from the live feed."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wordkin import tables
from wordkin.functions.times import HOUR_MS, utc_micros
from wordkin.jobs.indexing import update_term_counts, apply_vocabulary_changes
from wordkin.matching.matches import top_matches
from wordkin.matching.profiles import build_dictionary, build_profiles
from wordkin.operators.grouping import max_per_key
from wordkin.operators.posts import parse_posts
from wordkin.operators.timelines import as_of_join
from wordkin.operators.vocabulary import VocabularyRules, term_counts
from wordkin.sources.scratch import materialize
from wordkin.sources.store import Transaction, Store
from wordkin.streaming.feed import parse_valid_posts
from wordkin.streaming.runs import Run

LOOKBACK_US = 6 * HOUR_MS * 1000


def update_indexes(
    messages: DataFrame, store: Store, run: Run, rules: VocabularyRules
) -> StreamingQuery:
    """Incrementally update both indexes to match a full rebuild. Each batch rewrites only the rows it changes."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        apply_vocabulary_changes(
            materialize(update_term_counts(batch_df, txn, rules)), txn
        )

    return run.load(parse_posts(messages, "value").drop("value"), store, process_batch)


def match_latest_posts(
    feed: DataFrame,
    index_edges: DataFrame,
    store: Store,
    run: Run,
    rules: VocabularyRules,
) -> StreamingQuery:
    """Match each feed user's latest post to the indexed user with the highest word overlap and upsert the result.

    Index postings are written once, sharded by word, so each batch reads only the shards for the words it contains.
    """
    dictionary = build_dictionary(index_edges)
    index = build_profiles(index_edges, dictionary)
    with store.load() as setup_txn:
        setup_txn.replace(tables.LIVE_POSTINGS, index.postings)

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        latest_posts = materialize(
            max_per_key(batch_df, ["uid"], ["timestamp", "msg_id", "tweet", "udesc"])
        )
        query_profiles = build_profiles(term_counts(latest_posts, rules), dictionary)
        postings = setup_txn.read(
            tables.LIVE_POSTINGS,
            only=query_profiles.users.selectExpr("explode(codes) AS code"),
        )
        matches = top_matches(
            query_profiles, 1, replace(index, wanted_postings=postings)
        )
        txn.upsert(
            tables.LIVE_MATCHES,
            latest_posts.join(matches, "uid", "left").fillna({"overlap": 0}),
        )

    return run.load(
        parse_valid_posts(feed, keep=["msg_id"]).filter("uid IS NOT NULL"),
        store,
        process_batch,
    )


def serve_lookups(
    requests: DataFrame,
    feed: DataFrame,
    forward_index: DataFrame,
    store: Store,
    run: Run,
    lookback_us: int = LOOKBACK_US,
) -> StreamingQuery:
    """Answer each user lookup with the stored vocabulary and the user's latest post in the lookback window.

    A request is answered in the batch it arrives in, and the answer is updated if a newer post that predates the
    request arrives late. A stream-stream join would delay answers until the watermark passes and drop late data.
    Requests and posts are sharded by hour, and each batch reads only the shards within ``lookback_us`` of its rows.
    """
    with store.load() as setup_txn:
        setup_txn.replace(tables.LOOKUP_VOCAB, forward_index)
    user_requests = requests.filter("kind = 'user'").select(
        "request_id", "uid", utc_micros(col("requested_at")).alias("time")
    )
    feed_posts = parse_valid_posts(
        feed, keep=["msg_id", utc_micros(col("received_at")).alias("time")]
    )
    events = user_requests.unionByName(
        feed_posts.select("uid", "time", "msg_id", "tweet"), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        batch_df = materialize(batch_df)
        new_requests = batch_df.filter("request_id IS NOT NULL")
        vocabularies = setup_txn.read(
            tables.LOOKUP_VOCAB, only=new_requests.select("uid")
        )
        txn.append(tables.OPEN_LOOKUPS, new_requests.join(vocabularies, "uid"))
        txn.append(tables.RECENT_POSTS, batch_df.filter("msg_id IS NOT NULL"))

        lookups = txn.read(
            tables.OPEN_LOOKUPS, only=_explode_hour_shards(batch_df, 0, lookback_us)
        )
        recent_posts = txn.read(
            tables.RECENT_POSTS, only=_explode_hour_shards(batch_df, lookback_us, 0)
        )
        answers = as_of_join(lookups, recent_posts, lookback_us)
        answers = answers.selectExpr(
            "*", "event.time AS received", "event.msg_id", "event.tweet"
        )
        txn.upsert(tables.LOOKUP_ANSWERS, answers)

    return run.load(events.filter("uid IS NOT NULL"), store, process_batch)


def read_lookup_answers(store: Store) -> DataFrame:
    return store.read(tables.LOOKUP_ANSWERS).select(
        "request_id", "uid", "words", "msg_id", "tweet"
    )


def _explode_hour_shards(df: DataFrame, before_us: int, after_us: int) -> DataFrame:
    hours_expr = f"sequence((time - {before_us}) DIV {tables.HOUR_US}, (time + {after_us}) DIV {tables.HOUR_US})"
    return df.selectExpr("uid", f"explode({hours_expr}) AS shard")
