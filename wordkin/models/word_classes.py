"""A part-of-speech lexicon with one tag per word, learned from tagged sentences, and the vocabularies that use it."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    rtrim,
    sha1,
    sort_array,
    struct,
    unhex,
    when,
)

from wordkin.functions import text
from wordkin.operators.partitioning import splittable
from wordkin.operators.vocabulary import VOCABULARY_SIZE, select_top_terms

NOUN, ADJECTIVE = "NN", "JJ"
DEFAULT_TAG = NOUN

# Parts of speech that say little about a user's interests.
EXCLUDED_TAGS = ("DET", "CNJ", "RB", "JJ", "PRP", "TO", "IN")

# Repost and link markers, which are never part of a phrase.
MARKUP_WORDS = ("rt", "http", "https")

# In an encoded post a noun is followed by a space, an adjective by "+", and any other word is replaced with "|".
NOUN_CHUNK_PATTERN = r"(?<![\w+])[\w+]+ (?:[\w ]* )?"


def explode_labelled_tokens(sentences: DataFrame) -> DataFrame:
    """Explode ``(tokens, tags)`` rows into ``(token, tag)`` pairs, dropping pairs with a null."""
    return sentences.selectExpr(
        "inline(arrays_zip(tokens, tags)) AS (token, tag)"
    ).dropna()


def learn_lexicon(sentences: DataFrame) -> DataFrame:
    """Return ``(word, tag)`` with each word's most frequent tag."""
    counts = (
        explode_labelled_tokens(sentences)
        .groupBy(col("token").alias("word"), "tag")
        .count()
    )
    return counts.groupBy("word").agg(expr("min(struct(-count, tag)).tag AS tag"))


def with_tag(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    return words.join(splittable(lexicon), "word", "left").fillna({"tag": DEFAULT_TAG})


def build_pos_filtered_edges(
    counts: DataFrame,
    lexicon: DataFrame,
    excluded_tags: Collection[str] = EXCLUDED_TAGS,
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Return ``(uid, word, tag, tf)`` with each user's top terms after filtering out ``excluded_tags``."""
    filtered = with_tag(counts, lexicon).filter(
        ~text.is_in_word_list(col("tag"), excluded_tags)
    )
    return select_top_terms(filtered, size).select("uid", "word", "tag", "tf")


def extract_noun_phrases(
    projected_posts: DataFrame, lexicon: DataFrame, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return ``(uid, phrase, tf)`` with each user's most frequent noun phrases.

    A phrase has at least two words: optional adjectives followed by nouns.
    """
    word, tag = col("word"), col("tag")
    posts = projected_posts.filter("uid IS NOT NULL").withColumn(
        "post", unhex(sha1("tweet"))
    )
    words = posts.select(
        "uid",
        "post",
        posexplode(text.words(lit(""), col("tweet"))).alias("pos", "word"),
    )
    encoded_word = (
        when(
            text.is_in_word_list(word, MARKUP_WORDS)
            | text.is_short_url_token(word)
            | ~tag.isin(NOUN, ADJECTIVE),
            "|",
        )
        .when(tag == NOUN, concat(word, lit(" ")))
        .otherwise(concat(word, lit("+")))
    )
    ordered_words = sort_array(
        collect_set(struct("pos", encoded_word.alias("marked")))
    )["marked"]
    phrases = (
        with_tag(words, lexicon)
        .groupBy("uid", "post")
        .agg(
            array_join(ordered_words, "").alias("marked"),
            expr("count_if(pos = 0) AS n_copies"),
        )
        .select(
            "uid",
            "n_copies",
            explode(regexp_extract_all("marked", lit(NOUN_CHUNK_PATTERN), 0)).alias(
                "chunk"
            ),
        )
        .withColumn("phrase", rtrim(replace("chunk", lit("+"), lit(" "))))
        .filter(col("phrase").contains(" "))
    )
    counts = phrases.groupBy("uid", "phrase").agg(F.sum("n_copies").alias("tf"))
    return select_top_terms(counts, size, term="phrase").drop("word_rank")
