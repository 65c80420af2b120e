"""User matching and match graph queries."""

from pyspark.sql import DataFrame, SparkSession

from wordkin import tables
from wordkin.jobs import indexing, matching
from wordkin.matching import matches, network
from wordkin.matching.profiles import Profiles, GeoFilter
from wordkin.operators import reports
from wordkin.operators.activity import build_active_edges
from wordkin.operators.indexes import explode_forward_index, explode_inverted_index
from wordkin.plans.vocabularies import weighted_terms
from wordkin.plans.workspace import create_temp_store, create_available_now_run
from wordkin.sources.corpus import Corpus
from wordkin.sources.scratch import materialize
from wordkin.streaming.feed import upsert_latest_posts_by_uid, get_latest_locations

STRONG_OVERLAP = 20
NEARBY_KM = 50.0


def best_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the best-match table from raw posts, matching each user to the user who shares the most vocabulary words."""
    corpus = Corpus(spark, data_dir)
    store = create_temp_store(spark)
    matching.match_posts(corpus.table("posts"), store, corpus.rules())
    return store.read(tables.BEST_MATCHES)


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's best match from raw posts, including all ties."""
    return matches.all_best_matches(_post_profiles(Corpus(spark, data_dir)))


def weighted_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find best matches, giving more weight to words that both users post often or have in their descriptions."""
    edges = materialize(
        weighted_terms(spark, data_dir).selectExpr("uid", "word", "score AS weight")
    )
    best_matches = matches.top_matches(matches.prepare_profiles(edges), 1)
    return best_matches.selectExpr("uid", "match_uid", "score AS strength", "overlap")


def match_reply_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reply rate between users and their best matches, grouped by overlap."""
    corpus = Corpus(spark, data_dir)
    return reports.reply_rate(
        materialize(matches.top_matches(_post_profiles(corpus), 1)),
        corpus.scan("posts"),
    )


def top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each indexed user's ten best matches, and read them back."""
    store = create_temp_store(spark)
    matching.rank_matches(Corpus(spark, data_dir).stored_edges(), store, k=10)
    return store.read(tables.TOP_MATCHES)


def user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of indexed users who share at least 20 words."""
    return matches.find_overlapping_pairs(
        _stored_profiles(Corpus(spark, data_dir)), STRONG_OVERLAP
    )


def mutual_best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of indexed users who are each other's best match."""
    return matches.mutual_best_matches(_stored_profiles(Corpus(spark, data_dir)))


def best_match_rare_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find best matches, including ties, counting only words used by at most 50 users."""
    return matches.find_rare_word_best_matches(
        Corpus(spark, data_dir).stored_edges(), max_users=50
    )


def rarity_weighted_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find best matches with IDF weighting, so that rare words score higher than common ones."""
    return matches.find_idf_weighted_matches(Corpus(spark, data_dir).stored_edges())


def match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the requested users on demand: look up their words, then those words' users, and rank the top 20."""
    corpus = Corpus(spark, data_dir)
    requested_vocabularies = corpus.table("stored_user_vocab").join(
        corpus.requests("match").select("uid").distinct(), "uid"
    )
    query_edges = materialize(explode_forward_index(requested_vocabularies))
    posting_lists = corpus.table("stored_vocab_user").join(
        query_edges.select("word").distinct(), "word"
    )
    return matches.find_top_matches_among(
        query_edges, materialize(explode_inverted_index(posting_lists)), 20
    ).drop("score")


def match_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each match request from the serving tables with the matched user, their latest post and the shared words."""
    corpus = Corpus(spark, data_dir)
    store = create_temp_store(spark)
    indexing.import_indexes(store, forward=corpus.table("stored_user_vocab"))
    upsert_latest_posts_by_uid(
        corpus.stream("feed_messages"), store, create_available_now_run(spark)
    ).awaitTermination()
    return matching.find_matches(
        store, corpus.requests("match").select("request_id", "uid")
    )


def active_user_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find best matches among the screen names that posted today, using yesterday's vocabularies."""
    corpus = Corpus(spark, data_dir)
    edges = materialize(
        build_active_edges(corpus.daily_vocabularies(), corpus.daily_posts())
    )
    best_matches = matches.top_matches(matches.prepare_profiles(edges), 1)
    return best_matches.selectExpr(
        "uid AS uname", "match_uid AS match_uname", "overlap"
    )


def nearby_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's best match within 50 km, using the latest locations from the feed."""
    corpus = Corpus(spark, data_dir)
    latest_locations = materialize(get_latest_locations(corpus.table("feed_messages")))
    return matches.find_nearby_matches(
        corpus.stored_edges(), GeoFilter(latest_locations, NEARBY_KM)
    )


def match_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the best matches for the stored index, apply the daily files, and return the matches that changed."""
    corpus = Corpus(spark, data_dir)
    store = create_temp_store(spark)
    indexing.import_indexes(store, forward=corpus.table("stored_user_vocab"))
    matching.match_index(store)
    return matching.refresh_matches(corpus.daily_posts(), store, corpus.rules())


def approx_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an approximate best match for every indexed user, at a cost linear in the index size."""
    return matches.find_approximate_matches(Corpus(spark, data_dir).stored_edges())


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with a vocabulary Jaccard similarity of at least 0.5. The search happens to have full recall."""
    return matches.find_jaccard_pairs(
        Corpus(spark, data_dir).stored_edges(), min_jaccard=0.5
    )


def approx_match_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many other users share at least one word with each user."""
    return reports.match_pool(Corpus(spark, data_dir).stored_edges())


def match_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph linking users who share at least 20 words."""
    corpus = Corpus(spark, data_dir)
    return network.communities(
        _stored_uids(corpus), _stored_profiles(corpus), STRONG_OVERLAP
    )


def one_to_one_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily assign each user at most one partner from the top-ten lists, strongest matches first."""
    return network.pair_off(
        matches.top_matches(_stored_profiles(Corpus(spark, data_dir)), 10)
    )


def match_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance for each requested pair in the graph of top-three matches, up to four hops."""
    corpus = Corpus(spark, data_dir)
    uids = _stored_uids(corpus)
    pairs = (
        corpus.requests("pair")
        .join(uids, "uid")
        .join(uids.toDF("other_uid"), "other_uid")
    )
    match_edges = matches.top_matches(_stored_profiles(corpus), 3)
    return network.with_hops(
        pairs.select("request_id", "uid", "other_uid"), match_edges, max_hops=4
    )


def match_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's popularity across all top-ten lists to identify hubs in the match graph."""
    corpus = Corpus(spark, data_dir)
    return network.popularity(
        _stored_uids(corpus), matches.top_matches(_stored_profiles(corpus), 10)
    )


def _post_profiles(corpus: Corpus) -> Profiles:
    return matches.prepare_profiles(
        materialize(corpus.post_edges().select("uid", "word"))
    )


def _stored_profiles(corpus: Corpus) -> Profiles:
    return matches.prepare_profiles(corpus.stored_edges())


def _stored_uids(corpus: Corpus) -> DataFrame:
    return corpus.scan("stored_user_vocab").select("uid")
