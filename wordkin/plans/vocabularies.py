"""Queries for user vocabularies, their variants and related reports."""

from pyspark.sql import DataFrame, SparkSession

from wordkin import tables
from wordkin.jobs import indexing
from wordkin.operators import reports, vocabulary
from wordkin.operators.indexes import build_forward_index
from wordkin.operators.posts import texts
from wordkin.plans.workspace import create_temp_store
from wordkin.sources.corpus import Corpus


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies per user."""
    corpus = Corpus(spark, data_dir)
    return vocabulary.term_counts(texts(corpus.table("posts")), corpus.rules())


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 100 most frequent terms with their ranks."""
    return vocabulary.select_top_terms(
        term_frequency(spark, data_dir)
    ).withColumnRenamed("word_rank", "rank")


def vocabulary_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user-word edge table used for both indexes and all matching, and read it back."""
    corpus = Corpus(spark, data_dir)
    store = create_temp_store(spark)
    indexing.store_edges(corpus.table("posts"), store, corpus.rules())
    return store.read(tables.EDGES)


def sorted_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's vocabulary in alphabetical order, without term counts."""
    return build_forward_index(Corpus(spark, data_dir).post_edges())


def url_free_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sorted vocabularies with all URLs removed, so leftover URL tokens do not cause false matches."""
    return build_forward_index(Corpus(spark, data_dir).post_edges(all_links=True))


def bigram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vocabularies by ranking unigrams and bigrams together."""
    edges = Corpus(spark, data_dir).post_edges(max_ngram=2)
    return edges.selectExpr(
        "uid", "word AS term", "if(contains(word, ' '), 2, 1) AS n_words", "tf"
    )


def weighted_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vocabularies in which words from the user's description have triple weight."""
    corpus = Corpus(spark, data_dir)
    return vocabulary.build_weighted_edges(texts(corpus.table("posts")), corpus.rules())


def stemmed_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vocabularies of stems, each labelled with the user's most frequent surface form."""
    return vocabulary.build_stemmed_edges(term_frequency(spark, data_dir))


def incremental_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the historical term counts, then merge in the daily files without rescanning the history."""
    corpus = Corpus(spark, data_dir)
    store = create_temp_store(spark)
    rules = corpus.rules()
    indexing.initialize_vocabularies(corpus.table("posts"), store, rules)
    return indexing.update_vocabularies(
        corpus.daily_posts(), store, rules, load_name="daily files"
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items, users and words remaining after each stage of the index build."""
    corpus = Corpus(spark, data_dir)
    return reports.cleaning_funnel(corpus.table("posts"), corpus.rules())


def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that appear in at least 10% of vocabularies. They make matching less precise and more expensive."""
    return reports.stopword_candidates(Corpus(spark, data_dir).post_edges())


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the month-over-month change in each vocabulary, which shows how quickly an index goes stale."""
    corpus = Corpus(spark, data_dir)
    return reports.vocabulary_drift(corpus.table("posts"), corpus.rules())


def approx_word_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count for each word, per month and overall."""
    corpus = Corpus(spark, data_dir)
    return reports.word_audience(corpus.table("posts"), corpus.rules())
