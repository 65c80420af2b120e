"""Build, audit and query the forward and inverted indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wordkin import tables
from wordkin.jobs import indexing, retraction, syncing
from wordkin.operators import indexes, lookups, related
from wordkin.operators.posts import ENGLISH, extract_deleted_ids
from wordkin.plans.workspace import create_temp_store
from wordkin.sources.corpus import Corpus
from wordkin.sources.scratch import materialize, scratch_path
from wordkin.sources.store import Store


def index_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the daily JSON files, upsert the result into the stored indexes, and return both tables."""
    corpus = Corpus(spark, data_dir)
    store = _prepare_serving_store(corpus)
    indexing.build_indexes(corpus.as_files("post_lines"), store, corpus.rules())
    return indexing.read_index_entries(store)


def index_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both indexes from all posts, publish them together, and return their entries with list lengths."""
    corpus = Corpus(spark, data_dir)
    store = create_temp_store(spark)
    indexing.rebuild_indexes(corpus.table("posts"), store, corpus.rules())
    n_items = expr(
        "octet_length(entry_list) - octet_length(replace(entry_list, '|')) + 1L"
    )
    return indexing.read_index_entries(store).withColumn("n_items", n_items)


def index_consistent_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily vocabularies so that both indexes are consistent, and return the merge action for each word."""
    corpus = Corpus(spark, data_dir)
    return indexing.merge_indexes(
        corpus.daily_posts(), _prepare_serving_store(corpus), corpus.rules()
    )


def index_retraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index historical posts, apply the feed's delete events, and return the user-word pairs removed or added."""
    corpus = Corpus(spark, data_dir)
    store = create_temp_store(spark)
    rules = corpus.rules()
    retraction.index_history(corpus.table("posts"), store, rules)
    deleted_ids = extract_deleted_ids(corpus.table("feed_messages"), "payload")
    return retraction.retract(deleted_ids, corpus.scan("posts"), store, rules)


def serving_store_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import, update and rebuild the indexes, syncing each load to an external store, and return all synced changes."""
    corpus = Corpus(spark, data_dir)
    store = _prepare_serving_store(corpus)
    rules = corpus.rules()
    target_path = scratch_path(spark, "outside")
    target = syncing.SyncTarget(
        "parquet", {"path": target_path}, progress=scratch_path(spark, "progress")
    )
    syncing.sync_changes(store, target)
    indexing.build_indexes(corpus.as_files("post_lines"), store, rules, show=0)
    syncing.sync_changes(store, target)
    indexing.rebuild_indexes(corpus.table("posts"), store, rules)
    syncing.sync_changes(store, target)
    return spark.read.schema(syncing.CHANGE_SCHEMA).parquet(f"{target_path}/*")


def user_vocab_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the vocabularies of today's authors into the stored forward index, and return the index."""
    corpus = Corpus(spark, data_dir)
    store = create_temp_store(spark)
    indexing.import_indexes(store, forward=corpus.scan("stored_user_vocab"))
    with store.load() as load:
        indexing.upsert_vocabularies(corpus.daily_posts(), load, corpus.rules())
    return store.read(tables.USER_VOCAB)


def vocab_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert today's words into the stored inverted index, and return the index."""
    corpus = Corpus(spark, data_dir)
    store = create_temp_store(spark)
    indexing.import_indexes(store, inverted=corpus.scan("stored_vocab_user"))
    indexing.build_indexes(corpus.as_files("post_lines"), store, corpus.rules(), show=0)
    return store.read(tables.VOCAB_USER)


def forward_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forward index (user to words) from all posts."""
    return indexing.as_user_vocab(
        indexes.build_forward_index(Corpus(spark, data_dir).post_edges())
    )


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index (word to users) from all posts."""
    return indexes.build_inverted_index(Corpus(spark, data_dir).post_edges()).select(
        "word", "users"
    )


def paged_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index in pages of about 50 users, so that row size does not grow with the user count."""
    return indexes.build_paged_inverted_index(
        materialize(Corpus(spark, data_dir).post_edges()), page_size=50
    )


def edges_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored inverted index into ``(user, word)`` pairs."""
    return Corpus(spark, data_dir).stored_inverted_edges().toDF("user", "word")


def multilingual_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one inverted index per language in a single pass, using each language's stop words."""
    corpus = Corpus(spark, data_dir)
    store = create_temp_store(spark)
    indexing.build_language_index(corpus.table("posts"), store, corpus.stop_lists())
    return store.read(tables.LANGUAGE_INDEX)


def entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index from each hashtag, mention and URL to the users who posted it."""
    return indexes.build_entity_index(Corpus(spark, data_dir).table("posts"))


def index_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-word pairs present in only one of the two stored indexes."""
    corpus = Corpus(spark, data_dir)
    return indexes.find_index_drift(
        corpus.table("stored_user_vocab"), corpus.table("stored_vocab_user")
    )


def index_sql_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored indexes as SQL views and return the first rows of each."""
    corpus = Corpus(spark, data_dir)
    return _preview_indexes(
        corpus.scan("stored_user_vocab"), corpus.scan("stored_vocab_user")
    )


def index_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first rows of both indexes as built from all posts."""
    return _preview_indexes(
        *indexing.preview_indexes(materialize(Corpus(spark, data_dir).post_edges()))
    )


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register raw posts, projected posts and both indexes as SQL views, and count each one's rows and distinct keys."""
    corpus = Corpus(spark, data_dir)
    indexing.register_post_views(corpus.scan("posts"), ENGLISH)
    indexing.register_index_views(
        corpus.scan("stored_user_vocab"), corpus.scan("stored_vocab_user")
    )
    return spark.sql(
        """
        SELECT 'tweet' AS view_name, count(*) AS n_rows, count(DISTINCT id_str) AS n_keys FROM tweet
        UNION ALL SELECT 'tweet_info', count(*), count(DISTINCT tid) FROM tweet_info
        UNION ALL SELECT 'user_vocab', count(*), count(DISTINCT v.user) FROM user_vocab AS v
        UNION ALL SELECT 'vocab_user', count(*), count(DISTINCT word) FROM vocab_user"""
    )


def user_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the vocabulary for each user request."""
    corpus = Corpus(spark, data_dir)
    results = lookups.look_up_users(
        corpus.scan("stored_user_vocab"), corpus.requests("user")
    )
    return results.selectExpr("request_id", "uid AS user", "words", "n_words")


def word_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and request count for each requested word."""
    corpus = Corpus(spark, data_dir)
    results = lookups.look_up_words(
        corpus.scan("stored_vocab_user"),
        lookups.count_requested_words(corpus.requests("word")),
    )
    return results.select("word", "users", "n_users", "n_requests")


def multi_word_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each multi-word request, return the users whose vocabulary contains all the words."""
    corpus = Corpus(spark, data_dir)
    return lookups.find_users_with_all_words(
        corpus.table("stored_vocab_user"), corpus.requests("word")
    )


def shared_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words shared by each requested pair of users."""
    corpus = Corpus(spark, data_dir)
    pairs = corpus.requests("pair").selectExpr(
        "request_id", "uid", "other_uid AS match_uid"
    )
    return lookups.find_shared_words(corpus.scan("stored_user_vocab"), pairs)


def related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's top five related words by Jaccard similarity of their user sets, for query expansion."""
    return related.find_related_words(Corpus(spark, data_dir).stored_edges())


def _prepare_serving_store(corpus: Corpus) -> Store:
    store = create_temp_store(corpus.spark)
    indexing.import_indexes(
        store, corpus.table("stored_user_vocab"), corpus.table("stored_vocab_user")
    )
    return store


def _preview_indexes(forward: DataFrame, inverted: DataFrame) -> DataFrame:
    indexing.register_index_views(forward, inverted)
    forward_preview, inverted_preview = (
        indexes.preview_index(
            forward.sparkSession.table(name).toDF("entry_key", "entry_list"),
            "entry_key",
        ).select(lit(name).alias("index_name"), "row_no", "entry_key", "entry_list")
        for name in (tables.USER_VOCAB.name, tables.VOCAB_USER.name)
    )
    return forward_preview.union(inverted_preview)
