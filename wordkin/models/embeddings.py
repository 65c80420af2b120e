"""Word embeddings learned from co-occurrence, and user embeddings aggregated from them.

The vectors come from reflective random indexing (Cohen et al., 2010): a post's vector is the sum of its word vectors,
and a word's vector is the sum of its post vectors. Each pass takes one join and two aggregations, with no
co-occurrence matrix and no model held on a single machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, log1p, struct, xxhash64

from wordkin.functions.vectors import sum_columns, to_sql_literals, l2_normalize, vector
from wordkin.operators import vocabulary
from wordkin.operators.partitioning import (
    lookup_join,
    hint_shuffle_join,
    num_tasks_for_items,
)
from wordkin.sources.scratch import materialize

DIMENSIONS = 48
# A word found in only one post links no posts. It gets just enough weight to embed a user who has no other words.
SINGLETON_WORD_WEIGHT = 0.01
# Each task shuffles a partial sum for every word or user it sees, so tasks are as large as memory allows.
VECTORS_PER_TASK = 3_000_000


def learn_word_vectors(
    pared_posts: DataFrame, rules: vocabulary.VocabularyRules, n_passes: int = 1
) -> DataFrame:
    """Return ``(word, rarity, vector)`` for every term. Vectors are L2-normalized."""
    posts = pared_posts.filter("uid IS NOT NULL").withColumn(
        "post", xxhash64("uid", "tweet", "udesc")
    )
    occurrences = materialize(
        vocabulary.explode_terms(
            posts.dropDuplicates(["post"]), rules, ["post"]
        ).distinct()
    )
    n_posts = occurrences.select("post").distinct().count()
    idf_sql = f"log1p({n_posts} / count) * if(count > 1, 1, {SINGLETON_WORD_WEIGHT}) AS rarity"
    words = materialize(
        occurrences.groupBy("word")
        .count()
        .selectExpr("word", idf_sql, "count AS n_rows")
    )
    n_tasks = num_tasks_for_items(
        occurrences.sparkSession, occurrences.count(), VECTORS_PER_TASK
    )
    # A word's initial vector is derived from its hash, so it is only generated in the task that sums the post.
    initial_vector = vector(DIMENSIONS, lambda i: f"float(getbit(bits, {i}) * 2 - 1)")

    def ensure_vectors(df: DataFrame) -> DataFrame:
        hashed = df.withColumn("bits", xxhash64("word"))
        return (
            df
            if "vector" in df.columns
            else hashed.withColumn("vector", initial_vector)
        )

    for _ in range(n_passes):
        by_post = (
            lookup_join(occurrences, words, ["word"])
            .repartition(n_tasks, "post")
            .groupBy("post")
        )
        post_terms = by_post.agg(
            collect_list(struct(*words.drop("n_rows").columns)).alias("terms")
        )
        terms = post_terms.selectExpr("post", "terms.word AS words", "inline(terms)")
        post_vectors = (
            ensure_vectors(terms).groupBy("post", "words").agg(_sum("rarity"))
        )
        by_word = post_vectors.selectExpr("explode(words) AS word", "vector").groupBy(
            "word"
        )
        word_sums = by_word.agg(_sum("1"), F.count("*").alias("count"))
        words = _centre_vectors(
            word_sums.selectExpr("word", "vector", idf_sql, "count AS n_rows")
        )
    return ensure_vectors(words).drop("n_rows")


def user_vectors(edges: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Return ``(uid, vector)``: the TF-IDF weighted sum of each user's word vectors, centred and L2-normalized."""
    weighted = (
        hint_shuffle_join(edges)
        .join(word_vectors, "word")
        .withColumn("weight", col("rarity") * log1p("tf"))
    )
    weighted = weighted.coalesce(
        num_tasks_for_items(edges.sparkSession, edges.count(), VECTORS_PER_TASK)
    )
    return materialize(_centre_vectors(weighted.groupBy("uid").agg(_sum("weight"))))


def _sum(weight: str) -> Column:
    return vector(DIMENSIONS, lambda i: f"float(sum(vector[{i}] * {weight}))").alias(
        "vector"
    )


def _centre_vectors(df: DataFrame) -> DataFrame:
    """Mean-centre and L2-normalize the vectors, since their shared component only reflects the most common words."""
    df = materialize(l2_normalize(df, "vector", DIMENSIONS))
    *sums, count = sum_columns(
        df, DIMENSIONS + 1, lambda i: f"vector[{i}]" if i < DIMENSIONS else "1"
    )
    mean = to_sql_literals(value / (count + 1) for value in sums)
    centred = df.withColumn(
        "vector", vector(DIMENSIONS, lambda i: f"vector[{i}] - {mean[i]}")
    )
    return l2_normalize(centred, "vector", DIMENSIONS)
