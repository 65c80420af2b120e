"""Incremental metrics for the live feed.

Each micro-batch adds its counts to a table. Unlike a watermarked aggregation, this never has to drop late messages
to bound its state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wordkin import tables
from wordkin.functions.geo import WORLD_BOUNDS, BoundingBox
from wordkin.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    epoch_millis,
    floor_to,
    utc_millis,
)
from wordkin.operators.grouping import top_per_group
from wordkin.operators.posts import has_text_key, parse_posts
from wordkin.operators.vocabulary import VocabularyRules, term_counts, explode_terms
from wordkin.sources.scratch import materialize
from wordkin.sources.store import Transaction, Store
from wordkin.streaming.feed import parse_valid_posts
from wordkin.streaming.runs import Run

LATE_AFTER_MS = 10 * MINUTE_MS
SUMMARY_CAPACITY = 8000


def monitor_feed_health(
    feed: DataFrame, store: Store, run: Run, bbox: BoundingBox = WORLD_BOUNDS
) -> StreamingQuery:
    """Count messages per hour by outcome, and append malformed ones to the ``BROKEN_MESSAGES`` dead-letter table."""
    received_ms = utc_millis(col("received_at"))
    outcome = (
        when(~col("well_formed"), "broken")
        .when(~has_text_key("payload"), "notices")
        .when(~bbox.contains(col("lon"), col("lat")), "unlocated")
        .otherwise("published")
    )
    classified = parse_posts(
        feed, "payload", "text STRING, timestamp_ms STRING"
    ).select(
        floor_to(received_ms, HOUR_MS).alias("hour_ms"),
        outcome.alias("fate"),
        (epoch_millis(col("timestamp_ms")) < received_ms - LATE_AFTER_MS).alias("late"),
        when(~col("well_formed"), struct(*feed.columns)).alias("broken"),
    )

    def process_batch(batch: DataFrame, load: Transaction) -> None:
        batch = materialize(batch)
        counts = batch.groupBy("hour_ms").agg(
            count("*").alias("n_messages"),
            *(
                expr(f"count_if(fate = '{x}') AS n_{x}")
                for x in ("broken", "notices", "unlocated", "published")
            ),
            expr("count_if(fate = 'published' AND late) AS n_late"),
        )
        load.upsert(tables.FEED_HEALTH, counts)
        load.append(
            tables.BROKEN_MESSAGES,
            batch.filter("broken IS NOT NULL").select("broken.*").hint("rebalance"),
        )

    return run.load(classified, store, process_batch)


def count_window_words(
    feed: DataFrame,
    store: Store,
    run: Run,
    rules: VocabularyRules,
    slide_ms: int = HOUR_MS,
    slides_per_window: int = 2,
) -> StreamingQuery:
    """Count occurrences and distinct users of each term in the post text, over sliding event-time windows."""
    slide_start = floor_to(col("timestamp"), slide_ms)
    posts = parse_valid_posts(feed).select(
        "uname", "tweet", lit("").alias("udesc"), slide_start.alias("slide")
    )
    window_starts = array(
        *(col("slide") - offset * slide_ms for offset in range(slides_per_window))
    )
    key_cols = ["window_ms", "word", "uname"]

    def process_batch(batch: DataFrame, load: Transaction) -> None:
        user_terms = term_counts(batch, rules, ["slide", "uname"]).withColumn(
            "window_ms", explode(window_starts)
        )
        user_terms = materialize(
            user_terms.groupBy(key_cols).agg(F.sum("tf").alias("tf"))
        )
        existing = load.read(
            tables.WINDOW_SPEAKERS, only=user_terms.select("window_ms", "uname")
        )
        existing = existing.withColumn("known", lit(True))
        user_terms = materialize(user_terms.join(existing, key_cols, "left"))
        new_user_count = expr("count_if(known IS NULL) AS n_users")
        counts = user_terms.groupBy("window_ms", "word").agg(
            new_user_count, F.sum("tf").alias("n_uses")
        )
        load.append(tables.WINDOW_SPEAKERS, user_terms.filter("known IS NULL"))
        load.upsert(tables.WINDOW_WORDS, counts)

    return run.load(posts, store, process_batch)


def read_trending_words(store: Store, n_words: int = 10) -> DataFrame:
    """Return the top ``n_words`` words per window by distinct user count, with their ``word_rank``."""
    counts = store.read(tables.WINDOW_WORDS)
    return top_per_group(
        counts, ["window_ms"], [desc("n_users"), "word"], n_words, rank="word_rank"
    )


def summarize_terms(
    feed: DataFrame,
    store: Store,
    run: Run,
    rules: VocabularyRules,
    capacity: int = SUMMARY_CAPACITY,
) -> StreamingQuery:
    """Maintain a Misra-Gries heavy-hitters summary of all terms, using at most ``capacity`` counters.

    Each counter underestimates by less than N / capacity. The row with a null word holds N, the exact total count.
    """

    def process_batch(batch: DataFrame, load: Transaction) -> None:
        counts = (
            batch.rollup("word")
            .agg(count("*").alias("n_uses"))
            .union(load.read(tables.TERM_SUMMARY))
        )
        # Take two extra rows: the total, which sorts first as the largest count, and the first counter over capacity.
        top_counts = materialize(
            counts.groupBy("word")
            .agg(F.sum("n_uses").alias("n_uses"))
            .orderBy(desc("n_uses"), "word")
            .limit(capacity + 2)
        )
        n_rows, min_count = top_counts.selectExpr("count(*)", "min(n_uses)").first()
        decrement = min_count if n_rows == capacity + 2 else 0
        summary = top_counts.selectExpr(
            "word", f"n_uses - if(word IS NULL, 0, {decrement}) AS n_uses"
        )
        load.replace(tables.TERM_SUMMARY, summary.filter("n_uses > 0"))

    return run.load(
        explode_terms(parse_valid_posts(feed), rules, by=()), store, process_batch
    )


def read_heavy_terms(store: Store, min_share: float = 1 / 2000) -> DataFrame:
    """Return ``(word, n_uses, n_total)`` for terms guaranteed to make up at least ``min_share`` of all occurrences."""
    summary = store.read(tables.TERM_SUMMARY)
    n_total = summary.selectExpr("coalesce(max(n_uses), 0)").first()[0]
    heavy_hitters = summary.filter(
        col("word").isNotNull() & (col("n_uses") >= n_total * min_share)
    )
    return heavy_hitters.withColumn("n_total", lit(n_total).cast("bigint"))
