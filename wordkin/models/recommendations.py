"""Recommend words that are not in a user's vocabulary but that the user is likely to adopt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, desc, expr

from wordkin.matching.matches import select_top_seeds
from wordkin.matching.profiles import (
    Profiles,
    build_dictionary,
    build_profiles,
    n_users_sql,
)
from wordkin.operators.grouping import top_per_group
from wordkin.operators.partitioning import join_with_fixed_partitions
from wordkin.sources.scratch import materialize


def recommend_words(
    edges: DataFrame,
    n_words: int = 10,
    n_neighbours: int = 8,
    popularity_weight: float = 0.5,
) -> DataFrame:
    """Return ``(uid, word_rank, word)`` with the top ``n_words`` recommendations for each user.

    A word's score is the similarity-weighted fraction of the user's nearest neighbours who use it, plus
    ``popularity_weight`` times the fraction of all users who do.
    """
    dictionary = build_dictionary(edges, repeatable=True)
    profiles = build_profiles(edges, dictionary)
    popularity = f"{popularity_weight} * {n_users_sql('code')} / {max(profiles.users.count(), 1)}"
    order_by = [desc("score"), "code"]
    neighbour_words = _get_neighbour_candidates(profiles, n_neighbours).selectExpr(
        "id", "code", f"share + {popularity} AS score"
    )
    popular_words = _get_popular_candidates(profiles, dictionary, n_words).selectExpr(
        "id", "code", popularity
    )
    candidates = top_per_group(neighbour_words, ["id"], order_by, n_words).union(
        popular_words
    )
    scored = (
        candidates.repartition(profiles.expanding_tasks, "id")
        .groupBy("id", "code")
        .agg(F.max("score").alias("score"))
    )
    ranked = top_per_group(scored, ["id"], order_by, n_words, rank="word_rank")
    return (
        ranked.join(profiles.users, "id")
        .join(dictionary, "code")
        .select("uid", "word_rank", "word")
    )


def _get_neighbour_candidates(profiles: Profiles, n_neighbours: int) -> DataFrame:
    """Return ``(id, code, share)`` for words that a user lacks and at least two of their neighbours use.

    ``share`` is the weighted fraction of neighbours who use the word.
    """
    vocabularies = profiles.users.select("id", "codes")
    neighbours = (
        select_top_seeds(profiles, n_neighbours, champions=5)
        .selectExpr("id", "match_id", "overlap * overlap AS vote")
        .selectExpr("*", "sum(vote) OVER (PARTITION BY id) AS all_votes")
        .join(vocabularies.toDF("match_id", "match_codes"), "match_id")
    )
    return (
        join_with_fixed_partitions(
            neighbours, vocabularies, "id", profiles.expanding_tasks
        )
        .selectExpr(
            "id",
            "vote",
            "all_votes",
            "explode(array_except(match_codes, codes)) AS code",
        )
        .groupBy("id", "code")
        .agg(expr("sum(vote) / max(all_votes) AS share"), count("*").alias("n_voters"))
        .filter("n_voters > 1")
    )


def _get_popular_candidates(
    profiles: Profiles, dictionary: DataFrame, n_words: int
) -> DataFrame:
    """Return ``(id, code)`` for the ``n_words`` most popular words that each user lacks.

    The popularity ranking is limited to the largest vocabulary size plus ``n_words``, which is enough for any user.
    """
    max_vocab_size = profiles.users.selectExpr("coalesce(max(size(codes)), 0)").first()[
        0
    ]
    ranking = materialize(
        dictionary.orderBy(desc("n_users"), "word")
        .limit(max_vocab_size + n_words)
        .selectExpr("code", "row_number() OVER (ORDER BY n_users DESC, word) AS place")
    )
    unused_ranks_sql = (
        f"slice(array_except(sequence(1, size(held) + {n_words}), held), 1, {n_words})"
    )
    used_ranks = (
        profiles.words()
        .join(ranking, "code", "left")
        .groupBy("id")
        .agg(collect_list("place").alias("held"))
    )
    return used_ranks.selectExpr("id", f"explode({unused_ranks_sql}) AS place").join(
        ranking, "place"
    )
