"""Queries that read, validate, join and export the daily files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wordkin import tables
from wordkin.jobs import daily, indexing, publishing
from wordkin.operators import activity, posts
from wordkin.plans.workspace import create_temp_store
from wordkin.sources import inference, lines
from wordkin.sources.corpus import Corpus
from wordkin.sources.scratch import scratch_path


def daily_vocab_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load today's post files and yesterday's vocabulary files, and join them on screen name."""
    corpus = Corpus(spark, data_dir)
    joined = daily.join_daily_files(
        corpus.as_files("post_lines"),
        corpus.as_files("vocab_lines"),
        create_temp_store(spark),
    )
    return joined.drop("tid")


def active_user_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join yesterday's vocabularies to each of today's posts, reading the raw lines directly."""
    corpus = Corpus(spark, data_dir)
    return activity.join_vocabularies_to_posts(
        corpus.daily_vocabularies(), corpus.daily_posts()
    ).drop("tid")


def daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the vocabulary file from historical posts, load it with today's posts, and join the two."""
    corpus = Corpus(spark, data_dir)
    store = create_temp_store(spark)
    snapshot_path = daily.export_vocabularies(
        corpus.table("posts"), store, corpus.rules()
    )
    return daily.join_daily_files(corpus.as_files("post_lines"), snapshot_path, store)


def daily_join_by_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join today's distinct authors to their stored vocabularies on user id."""
    corpus = Corpus(spark, data_dir)
    return activity.join_authors_to_vocabularies(
        corpus.daily_posts(), corpus.scan("stored_user_vocab")
    )


def daily_vocab_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two daily files, classifying users as active, new (no vocabulary) or idle (no posts)."""
    corpus = Corpus(spark, data_dir)
    return activity.compute_vocabulary_coverage(
        corpus.daily_vocabularies(), corpus.daily_posts()
    )


def vocab_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the comma-delimited vocabulary files."""
    return lines.read_vocabularies(
        spark, Corpus(spark, data_dir).as_files("vocab_lines")
    )


def vocab_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vocabulary file, keyed by screen name, for the next daily join and return its lines."""
    corpus = Corpus(spark, data_dir)
    snapshot_path = daily.export_vocabularies(
        corpus.table("posts"), create_temp_store(spark), corpus.rules()
    )
    return lines.read_lines(spark, snapshot_path).selectExpr(
        "substring_index(line, ',', 1) AS user", "line"
    )


def load_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical vocabulary snapshot, overwrite it with yesterday's files, and return the table."""
    corpus = Corpus(spark, data_dir)
    store = create_temp_store(spark)
    snapshot_path = daily.export_vocabularies(
        corpus.table("posts"), store, corpus.rules()
    )
    for path in (snapshot_path, corpus.as_files("vocab_lines")):
        daily.load_daily_files(store, vocabulary_path=path)
    return store.read(tables.DAILY_VOCAB)


def json_declared_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON post files into a typed table, and select top-level and nested fields."""
    store = create_temp_store(spark)
    daily.load_daily_files(
        store, posts_path=Corpus(spark, data_dir).as_files("post_lines")
    )
    return store.read(tables.DAILY_POSTS).selectExpr(
        "id",
        "id_str",
        "created_at",
        "timestamp_ms",
        "lang",
        "text",
        "favorited",
        "user.id_str AS uid",
        "user.screen_name AS uname",
        "user.followers_count",
        "retweeted_status.user.screen_name AS repost_of",
        "retweeted_status.retweet_count AS repost_count",
        "array_size(entities.urls) AS n_urls",
        "array_size(entities.user_mentions) AS n_mentions",
        "array_size(entities.hashtags) AS n_hashtags",
    )


def json_scan_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query nested profile fields and arrays directly from the JSON files, without loading them into a table."""
    return lines.read_posts(
        spark, Corpus(spark, data_dir).as_files("post_lines")
    ).selectExpr(
        "id_str AS tid",
        "source",
        "in_reply_to_screen_name",
        "user.verified",
        "user.utc_offset",
        "user.time_zone",
        "array_join(entities.hashtags.text, '|') AS hashtags",
    )


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and save the schema of the JSON files, and return the type of each field, including nested fields."""
    field_types = inference.collect_field_types(
        lines.read_lines(spark, Corpus(spark, data_dir).as_files("post_lines"))
    )
    inference.save_schema(field_types, scratch_path(spark, "schema"))
    return inference.infer_types_by_path(field_types)


def json_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON files with an inferred schema, and return each post's id, creation time, language and text."""
    path = Corpus(spark, data_dir).as_files("post_lines")
    schema_path = scratch_path(spark, "schema")
    inference.save_schema(
        inference.collect_field_types(lines.read_lines(spark, path)), schema_path
    )
    parsed_posts = lines.read_posts(
        spark, path, inference.load_schema(spark, schema_path)
    )
    return parsed_posts.to(
        StructType.fromDDL("id_str STRING, created_at STRING, lang STRING, text STRING")
    )


def json_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the daily lines, quarantine invalid ones, and return counts by file and validation status."""
    return daily.validate_lines(
        Corpus(spark, data_dir).table("post_lines"), create_temp_store(spark)
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored post as a JSON message."""
    return posts.encode_posts(Corpus(spark, data_dir).table("posts"))


def json_encode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored posts as JSON Lines files for replay, and read the messages back."""
    path = scratch_path(spark, "messages")
    lines.write_lines(json_encode(spark, data_dir), "value", path)
    return lines.read_lines(spark, path).selectExpr(
        "from_json(line, 'id_str STRING').id_str AS tid", "line AS value"
    )


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed message and project its post fields, which are null for malformed messages."""
    parsed_posts = posts.parse_posts(
        Corpus(spark, data_dir).table("feed_messages"), "payload"
    )
    return posts.project_posts(parsed_posts, ["msg_id", "well_formed"])


def post_info_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical posts into the post info table, upsert the daily files, and return the table."""
    corpus = Corpus(spark, data_dir)
    store = create_temp_store(spark)
    daily.upsert_post_info(corpus.table("posts"), store)
    daily.upsert_post_files(corpus.as_files("post_lines"), store)
    return store.read(tables.TWEET_INFO)


def tweet_info_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical posts into the post info table, deduplicating by post id, and return the table."""
    store = create_temp_store(spark)
    daily.upsert_post_info(Corpus(spark, data_dir).table("posts"), store)
    return store.read(tables.TWEET_INFO)


def land_posts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the posts partitioned by creation date, and return a summary of each day."""
    store = create_temp_store(spark)
    daily.ingest_posts_by_day(Corpus(spark, data_dir).scan("posts"), store, "history")
    return daily.describe_days(store)


def sql_tables_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish historical data, then the daily files twice, as SQL tables, and query the counts per day and load."""
    corpus = Corpus(spark, data_dir)
    store = create_temp_store(spark)
    database = f"wordkin_{uuid.uuid4().hex}"
    stored_vocabularies = indexing.as_user_vocab(corpus.scan("stored_user_vocab"))
    publishing.publish(
        store, database, "history", corpus.scan("posts"), stored_vocabularies
    )
    daily_posts = lines.parse_post_lines(corpus.table("post_lines"))
    for _ in range(2):
        publishing.publish(
            store, database, "daily", daily_posts, corpus.daily_vocabularies()
        )
    return spark.sql(f"""
        SELECT post_day, load_name, sum(n_posts) AS n_posts, count(DISTINCT uid) AS n_users,
               coalesce(sum(n_posts * n_lines), 0) AS n_joined
        FROM (SELECT post_day, load_name, t.user.id_str AS uid, t.user.screen_name AS uname, count(*) AS n_posts
              FROM {database}.tweets AS t GROUP BY ALL)
        LEFT JOIN (SELECT v.user AS uname, count(*) AS n_lines FROM {database}.user_vocab AS v GROUP BY ALL)
        USING (uname) GROUP BY ALL""")


def screen_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's screen name history (SCD Type 2), which links id-keyed and name-keyed tables."""
    store = create_temp_store(spark)
    daily.store_name_history(Corpus(spark, data_dir).scan("posts"), store)
    return store.read(tables.NAME_HISTORY)
