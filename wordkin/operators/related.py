"""Find related words by co-occurrence in user vocabularies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, explode, sort_array

from wordkin.matching.profiles import build_dictionary, n_users_sql
from wordkin.operators.grouping import top_per_group
from wordkin.operators.partitioning import (
    repartition_without_coalescing,
    num_tasks_for_items,
)
from wordkin.sources.scratch import materialize

USERS_PER_SLICE = 50_000
WORDS_PER_CHUNK = 128
PAIRS_PER_TASK = 2_500_000


def find_related_words(
    edges: DataFrame,
    k: int = 5,
    min_support: int = 3,
    users_per_slice: int = USERS_PER_SLICE,
) -> DataFrame:
    """Return each word's top ``k`` words by Jaccard similarity, among those sharing at least ``min_support`` users.

    Raw word pairs are never shuffled individually. For each word and user, that user's more frequent words are shuffled
    as one array, then counted locally. The most frequent words therefore receive the least data, and words with many
    users are salted into slices. The task count scales with the number of pairs to bound per-task aggregation state.
    """
    dictionary = build_dictionary(edges, min_users=min_support)
    vocabularies = edges.join(dictionary, "word").groupBy("uid")
    vocabularies = materialize(
        vocabularies.agg(sort_array(collect_list("code"), asc=False).alias("codes"))
    )
    n_pairs = vocabularies.selectExpr(
        "coalesce(sum(size(codes) * (size(codes) - 1L) DIV 2), 0)"
    ).first()[0]
    n_slices_sql = f"ceil({n_users_sql('code')} / {users_per_slice})"
    pair_counts = (
        pair_with_more_frequent_words(vocabularies)
        .selectExpr("code", f"pmod(xxhash64(uid), {n_slices_sql}) AS slice", "others")
        .repartition(
            num_tasks_for_items(edges.sparkSession, n_pairs, PAIRS_PER_TASK),
            "code",
            "slice",
        )
        .select("code", "slice", explode("others").alias("other"))
        .groupBy("code", "slice", "other")
        .count()
        .filter(f"count >= {min_support} OR {n_slices_sql} > 1")
        .groupBy("code", "other")
        .agg(F.sum("count").alias("n_both"))
        .filter(col("n_both") >= min_support)
    )
    both_directions_sql = "struct(word, other_word AS related_word), struct(other_word AS word, word AS related_word)"
    pairs = (
        pair_counts.join(dictionary, "code")
        .join(
            dictionary.selectExpr(
                "code AS other", "word AS other_word", "n_users AS n_others"
            ),
            "other",
        )
        .selectExpr(
            f"inline(array({both_directions_sql}))",
            "n_both",
            "n_both / (n_users + n_others - n_both) AS jaccard",
        )
    )
    return top_per_group(
        pairs, ["word"], [desc("jaccard"), "related_word"], k, rank="related_rank"
    )


def pair_with_more_frequent_words(vocabularies: DataFrame) -> DataFrame:
    """Pair each of a user's ``codes`` with the preceding ones, returning ``(uid, code, others)``.

    Long lists are split into chunks and distributed across tasks.
    """
    chunks = vocabularies.selectExpr(
        "*", f"explode(sequence(0, size(codes) - 1, {WORDS_PER_CHUNK})) AS first"
    )
    words = repartition_without_coalescing(chunks, "uid", "first").selectExpr(
        "*", f"posexplode(slice(codes, first + 1, {WORDS_PER_CHUNK}))"
    )
    return words.selectExpr(
        "uid", "col AS code", "slice(codes, 1, first + pos) AS others"
    )
