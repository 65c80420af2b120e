"""Build user vocabularies from projected posts.

Splitting a post yields its *words*. Removing stop words leaves its *tokens*, and removing URL fragments and single
characters from those leaves its *terms*. A user's *vocabulary* is their most frequent terms, stored as *edges*: one
``(uid, word)`` row each. Term counts are aggregated map-side, so the shuffle load of a high-volume account is bounded
by its number of distinct words.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    transform,
)

from wordkin.functions import text
from wordkin.functions.stemming import with_stem
from wordkin.operators.grouping import top_per_group
from wordkin.operators.partitioning import splittable
from wordkin.operators.posts import ENGLISH, project_posts, texts
from wordkin.sources.scratch import materialize

VOCABULARY_SIZE = 100


@dataclass(frozen=True)
class VocabularyRules:
    """Tokenization and filtering settings for building vocabularies."""

    stop_words: Collection[str]
    custom_stop_words: Collection[str] = text.CUSTOM_STOP_WORDS
    lang: str = ENGLISH
    size: int = VOCABULARY_SIZE
    all_links: bool = False
    max_ngram: int = 1

    @property
    def removed_words(self) -> set[str]:
        return {*self.stop_words, *self.custom_stop_words}

    def words(self, description: bool = True, tweet: bool = True) -> Column:
        """Split a projected post's user description, tweet text or both into words."""
        return text.words(
            col("udesc") if description else lit(""),
            col("tweet") if tweet else lit(""),
            self.all_links,
        )

    def tokens(self) -> Column:
        return text.remove_stop_words(self.words(), self.removed_words)

    def terms(self) -> Column:
        """Return a projected post's terms in order, followed by their n-grams if enabled."""
        unigrams = F.filter(self.words(), lambda word: self.is_term(word))
        # Bind the array to a lambda variable so the post is tokenized once, however often the n-grams reference it.
        return transform(
            array(unigrams), lambda terms: text.ngrams(terms, self.max_ngram)
        )[0]

    def is_token(self, word: Column) -> Column:
        return ~text.is_in_word_list(word, self.removed_words)

    def is_term(self, word: Column) -> Column:
        return (
            ~text.is_too_short(word)
            & ~text.is_short_url_token(word)
            & self.is_token(word)
        )


def explode_terms(
    projected_posts: DataFrame, rules: VocabularyRules, by: Sequence[str] = ("uid",)
) -> DataFrame:
    """Return one ``word`` row per term occurrence, dropping posts with a null in any ``by`` column."""
    for column in by:
        projected_posts = projected_posts.filter(projected_posts[column].isNotNull())
    if rules.max_ngram > 1:
        return projected_posts.select(*by, explode(rules.terms()).alias("word"))
    # Filter after the explode to benefit from codegen, which a lambda over the array would not use.
    return projected_posts.select(*by, explode(rules.words()).alias("word")).filter(
        rules.is_term(col("word"))
    )


def term_counts(
    projected_posts: DataFrame, rules: VocabularyRules, by: Sequence[str] = ("uid",)
) -> DataFrame:
    """Compute the term frequency ``tf`` for each ``by`` group and ``word``."""
    return (
        explode_terms(projected_posts, rules, by)
        .groupBy(*by, "word")
        .agg(count("*").alias("tf"))
    )


def select_top_terms(
    counts: DataFrame,
    size: int = VOCABULARY_SIZE,
    by: Sequence[str] = ("uid",),
    term: str = "word",
    score: str = "tf",
) -> DataFrame:
    """Return each group's top ``size`` terms with their ``word_rank``, breaking ties by term in code point order."""
    return top_per_group(counts, by, [desc(score), term], size, rank="word_rank")


def build_vocabulary_edges(
    posts: DataFrame, rules: VocabularyRules, key: str = "uid"
) -> DataFrame:
    """Build ``(key, word, tf, word_rank)`` edges from parsed posts. ``key`` is ``uid`` or ``uname``."""
    return select_top_terms(
        term_counts(texts(posts, rules.lang), rules, [key]), rules.size, [key]
    )


def build_user_representations(
    projected_posts: DataFrame, rules: VocabularyRules
) -> DataFrame:
    """Return one row per user and distinct token list, with its post count and the user's totals."""
    token_lists = projected_posts.filter("uid IS NOT NULL").select(
        "uid", rules.tokens().alias("list")
    )
    list_counts = materialize(
        token_lists.groupBy(
            "uid",
            array_join("list", " ").alias("tokens"),
            F.size("list").alias("n_tokens"),
        ).agg(count("*").alias("n_posts"))
    )
    user_totals = list_counts.groupBy("uid").agg(
        F.sum("n_posts").alias("user_posts"),
        expr("sum(n_posts * n_tokens) AS user_tokens"),
    )
    return list_counts.drop("n_tokens").join(splittable(user_totals), "uid")


def count_terms_by_field(
    projected_posts: DataFrame, rules: VocabularyRules
) -> DataFrame:
    """Count each user's terms by source field, returning ``(uid, word, tf_desc, tf_text)``."""
    words_by_field = array(rules.words(tweet=False), rules.words(description=False))
    return (
        projected_posts.filter("uid IS NOT NULL")
        .select("uid", posexplode(words_by_field).alias("field", "words"))
        .select("uid", "field", explode("words").alias("word"))
        .filter(rules.is_term(col("word")))
        .groupBy("uid", "word")
        .agg(
            expr("count_if(field = 0) AS tf_desc"),
            expr("count_if(field = 1) AS tf_text"),
        )
    )


def build_weighted_edges(
    projected_posts: DataFrame,
    rules: VocabularyRules,
    description_weight: int = 3,
    text_weight: int = 1,
) -> DataFrame:
    """Build vocabularies ranked by a field-weighted ``score``, which by default favors descriptions over post text."""
    score = description_weight * col("tf_desc") + text_weight * col("tf_text")
    scored = count_terms_by_field(projected_posts, rules).withColumn("score", score)
    return select_top_terms(scored, rules.size, score="score").drop("word_rank")


def build_stemmed_edges(counts: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Build stemmed vocabularies from term counts. A stem's display ``label`` is the user's most frequent form."""
    counts = materialize(counts)
    stems = splittable(with_stem(counts.select("word").distinct()))
    stem_counts = (
        counts.join(stems, "word")
        .groupBy("uid", "stem")
        .agg(
            expr("min(struct(-tf, word)).word AS label"),
            F.sum("tf").alias("tf"),
            count("*").alias("n_forms"),
        )
    )
    return select_top_terms(stem_counts, size, term="stem").drop("word_rank")


def build_multilingual_edges(
    posts: DataFrame,
    stop_words_by_lang: Mapping[str, Collection[str]],
    shared_rules: VocabularyRules = VocabularyRules(stop_words=()),
) -> DataFrame:
    """Build ``(lang, uid, word, ...)`` edges in one pass for every language that has a stop word list."""
    projected_posts = project_posts(
        posts.filter(text.is_in_word_list(col("lang"), stop_words_by_lang)), ["lang"]
    )
    is_stop_word = lit(False)
    for lang, stop_words in stop_words_by_lang.items():
        is_stop_word |= (col("lang") == lang) & text.is_in_word_list(
            col("word"), stop_words
        )
    occurrences = explode_terms(projected_posts, shared_rules, ["lang", "uid"]).filter(
        ~is_stop_word
    )
    counts = occurrences.groupBy("lang", "uid", "word").agg(count("*").alias("tf"))
    return select_top_terms(counts, shared_rules.size, ["lang", "uid"])
