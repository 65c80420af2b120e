"""One query per text cleaning stage, for inspecting its effect on real posts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, count, explode, size

from wordkin.functions import text, times
from wordkin.operators import posts, vocabulary
from wordkin.sources.corpus import Corpus


def english_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts whose language is exactly ``en``."""
    english = posts.filter_by_language(Corpus(spark, data_dir).scan("posts"))
    return english.selectExpr(
        "id_str", "user.id_str AS uid", "created_at", "lang", "text"
    )


def pare_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every post to the five fields needed for matching."""
    return posts.project_posts(Corpus(spark, data_dir).scan("posts"))


def epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's timestamp string and its parsed epoch milliseconds (null if invalid)."""
    millis = times.epoch_millis(col("timestamp_ms")).alias("millis")
    return (
        Corpus(spark, data_dir)
        .scan("posts")
        .select(col("id_str").alias("tid"), "timestamp_ms", millis)
    )


def combine_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend the author's description to the text of each English post."""
    return _select_post_columns(spark, data_dir, text=_combined_text_col())


def strip_non_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove accented letters, emoji and other non-ASCII characters from the combined text."""
    return _select_post_columns(
        spark, data_dir, text=text.strip_non_ascii(_combined_text_col())
    )


def strip_leading_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ASCII text with any URL at the start of the description removed."""
    return _select_post_columns(spark, data_dir, text=_cleaned_text_col())


def lowercase_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's lowercase tokens before punctuation is stripped."""
    return _select_post_columns(
        spark,
        data_dir,
        tokens=_join_tokens(
            text.split_on_spaces(text.separate_words(_cleaned_text_col()))
        ),
    )


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each punctuated token with its stripped form and count. Punctuation-only tokens are dropped."""
    tokens = _select_post_columns(
        spark,
        data_dir,
        token=explode(text.split_on_spaces(text.separate_words(_cleaned_text_col()))),
    )
    changed_tokens = tokens.withColumn(
        "word", text.strip_punctuation(col("token"))
    ).filter("word NOT IN ('', token)")
    return changed_tokens.groupBy("token", "word").agg(count("*").alias("n_uses"))


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned words of each English post, description first."""
    return _select_post_columns(spark, data_dir, words=_join_tokens(_words_col()))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the English stop words from each post."""
    return _select_post_columns(
        spark,
        data_dir,
        tokens=_join_tokens(
            Corpus(spark, data_dir).rules(custom_stop_words=()).tokens()
        ),
    )


def remove_custom_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the custom social media stop words from each post."""
    return _select_post_columns(
        spark,
        data_dir,
        tokens=_join_tokens(
            text.remove_stop_words(_words_col(), text.CUSTOM_STOP_WORDS)
        ),
    )


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each projected English post, removing both English and custom stop words."""
    tokenized = _read_tokenized_posts(spark, data_dir)
    return tokenized.withColumns(
        {
            "tokens": _join_tokens(col("tokens")),
            "n_tokens": size("tokens").cast("bigint"),
        }
    )


def user_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user ID and tokens of each post."""
    return tokenize_posts(spark, data_dir).select("uid", "tokens")


def user_representation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's multiset of token lists, from which their vocabulary is derived."""
    corpus = Corpus(spark, data_dir)
    return vocabulary.build_user_representations(
        posts.texts(corpus.table("posts")), corpus.rules()
    )


def flatten_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each user's token lists into a bag of words, with one count per token."""
    tokens = _explode_tokens(spark, data_dir).filter("uid IS NOT NULL")
    return tokens.groupBy("uid", "token").agg(count("*").alias("n_uses"))


def drop_link_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token, excluding fragments of shortened URLs."""
    filtered_tokens = _explode_tokens(spark, data_dir).filter(
        ~text.is_short_url_token(col("token"))
    )
    return filtered_tokens.groupBy("token").agg(count("*").alias("n_uses"))


def drop_short_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token with at least two characters."""
    filtered_tokens = _explode_tokens(spark, data_dir).filter(
        ~text.is_too_short(col("token"))
    )
    return filtered_tokens.groupBy("token").agg(count("*").alias("n_uses"))


def term_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's unigrams followed by its bigrams, joined by ``|``."""
    return _select_post_columns(
        spark,
        data_dir,
        terms=array_join(Corpus(spark, data_dir).rules(max_ngram=2).terms(), "|"),
    )


def _select_post_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    post_texts = posts.texts(Corpus(spark, data_dir).table("posts"))
    return post_texts.select(
        "uid", "tid", *(column.alias(name) for name, column in columns.items())
    )


def _read_tokenized_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = Corpus(spark, data_dir)
    return posts.texts(corpus.table("posts")).withColumn(
        "tokens", corpus.rules().tokens()
    )


def _explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    words = _select_post_columns(spark, data_dir, token=explode(_words_col()))
    return words.filter(Corpus(spark, data_dir).rules().is_token(col("token")))


def _combined_text_col() -> Column:
    return text.combine_text(col("udesc"), col("tweet"))


def _cleaned_text_col() -> Column:
    return text.strip_leading_link(text.strip_non_ascii(_combined_text_col()))


def _words_col() -> Column:
    return text.words(col("udesc"), col("tweet"))


def _join_tokens(tokens: Column) -> Column:
    return concat_ws(" ", tokens)
