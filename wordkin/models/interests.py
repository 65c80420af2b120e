"""User clustering and topic modelling over vocabularies.

MLlib's k-means and online LDA hold dense vectors over all words on one machine. Here the per-word vectors stay in a
distributed table, and the repeated aggregations over all edges are computed block by block.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    desc,
    explode,
    expr,
    posexplode,
    sort_array,
    struct,
)

from wordkin.functions.lists import SEPARATOR
from wordkin.functions.vectors import sum_columns, to_sql_literals, l1_normalize, vector
from wordkin.matching.profiles import COMMON_WORD_USERS
from wordkin.operators.grouping import top_per_group
from wordkin.operators.incidence import USER, WORD, Block, Incidence
from wordkin.operators.partitioning import (
    broadcast_if_small,
    hint_shuffle_join,
    repartition_across_cores,
)
from wordkin.sources.scratch import materialize

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROPAGATION_STEPS = 3
SHARPNESS = 8
EPSILON = 1e-9

# The fraction of users each restart spreads over the clusters, and the threshold at which a run counts as stalled.
FOREGROUND_SHARES = (0.4, 0.3, 0.2)
STALLED_SHARE = 0.93

# Pseudo-counts that keep every topic's probability above zero for every user and word.
USER_SMOOTHING = 0.1
WORD_SMOOTHING = 0.01


@dataclass(frozen=True)
class Clustering:
    """``assignments`` holds ``(uid, cluster_id, distance)``; ``means`` holds ``(word, means)``, one per cluster."""

    assignments: DataFrame
    means: DataFrame


@dataclass(frozen=True)
class TopicModel:
    """``mixtures`` holds ``(uid, topic_id, weight)`` and ``topics`` holds ``(topic_id, word, weight)``."""

    mixtures: DataFrame
    topics: DataFrame


def cluster_users(
    edges: DataFrame, k: int = 10, tolerance: float = 0.045
) -> Clustering:
    """Run k-means on unit-length vocabulary vectors until the fraction of users to reassign is at most ``tolerance``.

    With many users, standard k-means amplifies noise in the most common words until those alone define the clusters,
    splitting up users with shared interests. Users are therefore first reassigned on their other words only, which
    keeps the common words evenly distributed. Standard k-means is the fallback if no initialization converges.
    """
    incidence = Incidence.of(edges, COMMON_WORD_USERS)
    for initial_assignments in _generate_initial_assignments(incidence, k):
        step = _Step.measure(incidence, initial_assignments, k)
        prev_unsettled = 1.0
        while tolerance < step.unsettled < STALLED_SHARE * prev_unsettled:
            step, prev_unsettled = (
                _Step.measure(incidence, step.moved_to("by_interests"), k),
                step.unsettled,
            )
        if step.unsettled <= tolerance:
            break
    while step.unsettled > tolerance:
        step = _Step.measure(incidence, step.moved_to("by_all_words"), k)
    means = incidence.word_totals(step.contributions, k).join(
        hint_shuffle_join(incidence.words), "id"
    )
    return Clustering(
        step.users.select("uid", "cluster_id", "distance"),
        means.selectExpr("word", "vector AS means"),
    )


@dataclass(frozen=True)
class _Step:
    """The state of one k-means iteration.

    ``users`` holds each user's current and next cluster, ``contributions`` the ``vector`` that each user adds to the
    means of each of their words, and ``unsettled`` the fraction of users who are closer to another centroid.
    """

    users: DataFrame
    contributions: DataFrame
    unsettled: float

    @classmethod
    def measure(cls, incidence: Incidence, users: DataFrame, k: int) -> "_Step":
        def next_cluster_sql(offset: int) -> str:
            current = f"distances[{offset} + cluster_id]"
            candidates = f"slice(distances, {offset + 1}, {k})"
            nearest = f"int(array_position({candidates}, array_min({candidates})) - 1)"
            return f"if({current} > array_min({candidates}) + {EPSILON}, {nearest}, cluster_id)"

        def dot_sql(i: int) -> str:
            """Return SQL for a user's dot product with a centroid. Indices from ``k`` on exclude common words."""
            return (
                f"(vector[{i}] + {f'vector[{k + i}]' if i < k else 0}) / sqrt(n_words)"
            )

        sizes = [
            max(int(size), 1)
            for size in sum_columns(users, k, lambda i: f"cluster_id = {i}")
        ]
        contribution = vector(
            k, lambda i: f"if(cluster_id = {i}, 1 / sqrt(n_words), 0) / {sizes[i]}"
        )
        contributions = users.withColumn("vector", contribution)
        user_sums = materialize(
            incidence.reflect(contributions, k, _split_means_by_frequency, 2 * k)
        )
        # A centroid's squared norm is the average of its dot products with the users in its cluster.
        norms = sum_columns(
            user_sums,
            2 * k,
            lambda i: f"if(cluster_id = {i % k}, {dot_sql(i)}, 0) / {sizes[i % k]}",
        )
        norms = to_sql_literals(norm or float("inf") for norm in norms)
        distances = vector(
            2 * k, lambda i: f"greatest(1 - 2 * {dot_sql(i)} + {norms[i]}, 0)"
        )
        scored = user_sums.withColumn("distances", distances).selectExpr(
            *users.columns,
            "distances[cluster_id] distance",
            f"{next_cluster_sql(0)} by_all_words",
            f"{next_cluster_sql(k)} by_interests",
        )
        scored = materialize(scored)
        unsettled = scored.selectExpr(
            "coalesce(avg(int(by_all_words != cluster_id)), 0)"
        ).first()[0]
        return cls(scored, contributions, unsettled)

    def moved_to(self, cluster_col: str) -> DataFrame:
        return self.users.withColumn("cluster_id", col(cluster_col)).drop(
            "distance", "by_all_words", "by_interests"
        )


def _split_means_by_frequency(means: np.ndarray, common: bool) -> np.ndarray:
    return np.hstack([means * common, means * (not common)])


def _generate_initial_assignments(incidence: Incidence, k: int) -> Iterator[DataFrame]:
    """Yield initial assignments: balanced clusters, then ever smaller and more distinct ones plus one large cluster."""
    argmax_sql = "int(array_position(shares, array_max(shares)) - 1)"
    columns = incidence.users.columns
    balanced = _initialize_by_propagation(incidence, incidence.users, k).selectExpr(
        *columns, f"{argmax_sql} AS cluster_id"
    )
    yield balanced
    for share in FOREGROUND_SHARES:
        foreground_users = balanced.filter(col("cluster_id") < round(share * k)).select(
            columns
        )
        reassigned = _initialize_by_propagation(
            incidence, foreground_users, k
        ).selectExpr("id", f"{argmax_sql} AS small_id")
        yield materialize(
            balanced.join(reassigned, "id", "left").selectExpr(
                *columns, "ifnull(small_id, 0) AS cluster_id"
            )
        )


def assign_clusters(edges: DataFrame, means: DataFrame, k: int = 10) -> DataFrame:
    """Assign unseen users to the nearest of the saved ``means``, returning ``(uid, cluster_id, distance)``."""
    nearest = _compute_centroid_distances(
        materialize(_collect_vocabularies(edges)), means, k
    )
    return nearest.selectExpr(
        "uid", "nearest AS cluster_id", "distances[nearest] AS distance"
    )


def fit_topics(edges: DataFrame, k: int = 10, iterations: int = 4) -> TopicModel:
    """Fit a smoothed probabilistic latent semantic analysis (PLSA) model by expectation maximization."""
    incidence = Incidence.of(edges, COMMON_WORD_USERS)
    users = _initialize_by_propagation(incidence, incidence.users, k)
    users = users.withColumn(
        "vector", vector(k, lambda i: f"0.8 * shares[{i}] + 0.2 / {k}")
    )
    topics = _compute_topic_word_probabilities(
        materialize(incidence.word_totals(users, k)), k
    )
    for _ in range(iterations):
        counts = materialize(incidence.sweep(_sum_responsibilities, k, users, topics))
        mixtures = l1_normalize(
            _smooth_counts(counts, USER, USER_SMOOTHING, k), "vector", k
        )
        users = incidence.users.join(hint_shuffle_join(mixtures), "id")
        topics = _compute_topic_word_probabilities(counts, k)
    topics = incidence.words.join(hint_shuffle_join(topics), "id")
    return TopicModel(
        users.select("uid", posexplode("vector").alias("topic_id", "weight")),
        topics.select("word", posexplode("vector").alias("topic_id", "weight")),
    )


def top_words(topics: DataFrame, n_words: int = 10) -> DataFrame:
    """Return ``(topic_id, top_words)`` with the words ordered by descending weight."""
    ranked = top_per_group(
        topics, ["topic_id"], [desc("weight"), "word"], n_words, rank="position"
    )
    ordered = sort_array(collect_list(struct("position", "word")))["word"]
    return ranked.groupBy("topic_id").agg(
        array_join(ordered, SEPARATOR).alias("top_words")
    )


def _collect_vocabularies(edges: DataFrame) -> DataFrame:
    return edges.groupBy("uid").agg(collect_list("word").alias("words"))


def _initialize_by_propagation(
    incidence: Incidence, users: DataFrame, k: int
) -> DataFrame:
    """Add soft group memberships as ``shares``, seeded by hash and refined by label propagation over shared words.

    Without propagation both models would stall, because a user's own rare words keep them in their initial group.
    """
    users = users.withColumn(
        "shares", vector(k, lambda i: f"double(pmod(xxhash64(uid), {k}) = {i})")
    )
    for _ in range(PROPAGATION_STEPS):
        sizes = to_sql_literals(
            size + 1 for size in sum_columns(users, k, lambda i: f"shares[{i}]")
        )
        user_vectors = users.selectExpr("*", "array_append(shares, 1D) AS vector")
        user_sums = incidence.reflect(
            user_vectors, k + 1, _normalize_by_other_users, k + 1
        )
        self_weight = f"nullif(vector[{k}], 0)"
        votes = vector(
            k,
            lambda i: f"(abs(vector[{i}] - {self_weight} * shares[{i}]) + {EPSILON}) / {sizes[i]}",
        )
        new_shares = vector(
            k,
            lambda i: f"coalesce(pow(votes[{i}] / array_max(votes), {SHARPNESS}), shares[{i}])",
        )
        updated = (
            user_sums.withColumn("votes", votes)
            .withColumn("shares", new_shares)
            .select(users.columns)
        )
        users = materialize(l1_normalize(updated, "shares", k))
    return users


def _normalize_by_other_users(totals: np.ndarray, _common: bool) -> np.ndarray:
    """Scale each word's summed shares by ``1 / (n_users - 1)`` and append that weight. Single-user words give 0."""
    n_others = totals[:, -1:] - 1
    weight = np.divide(1, n_others, out=np.zeros_like(n_others), where=n_others > 0)
    return np.hstack([totals[:, :-1] * weight, weight])


def _explode_user_vectors(users: DataFrame) -> DataFrame:
    """Return one row per user and word. ``value`` is the word's entry in the user's unit-length vector."""
    return (
        repartition_across_cores(users, "uid")
        .selectExpr("*", "1 / sqrt(size(words)) AS value")
        .withColumn("word", explode("words"))
    )


def _compute_centroid_distances(
    users: DataFrame, means: DataFrame, k: int
) -> DataFrame:
    """Return ``(uid, distances, nearest)`` using squared distances. The distance to an empty cluster is infinite."""
    norms = to_sql_literals(
        norm or float("inf")
        for norm in sum_columns(means, k, lambda i: f"means[{i}] * means[{i}]")
    )
    squared_distances = vector(
        k,
        lambda i: f"greatest(1 - 2 * coalesce(sum(value * means[{i}]), 0) + {norms[i]}, 0)",
    )
    joined = _explode_user_vectors(users).join(
        broadcast_if_small(means), "word", "left"
    )
    distances = joined.groupBy("uid").agg(squared_distances.alias("distances"))
    return distances.withColumn(
        "nearest", expr("int(array_position(distances, array_min(distances)) - 1)")
    )


def _sum_responsibilities(block: Block) -> dict[int, np.ndarray]:
    """Compute each edge's topic responsibilities (the E-step) and sum them per user and per word."""

    def iter_joint_probs() -> Iterator[np.ndarray]:
        pairs = zip(block.user_vectors.T, block.word_vectors.T)
        return (shares[block.user] * topic[block.word] for shares, topic in pairs)

    total = sum(iter_joint_probs())
    return {
        USER: block.per_user(p / total for p in iter_joint_probs()),
        WORD: block.per_word(p / total for p in iter_joint_probs()),
    }


def _smooth_counts(counts: DataFrame, side: int, smoothing: float, k: int) -> DataFrame:
    smoothed = vector(k, lambda i: f"vector[{i}] + {smoothing}")
    return counts.filter(col("side") == side).select("id", smoothed.alias("vector"))


def _compute_topic_word_probabilities(counts: DataFrame, k: int) -> DataFrame:
    """Return ``(id, vector)`` with each word's probability per topic, from materialized responsibility sums."""
    words = _smooth_counts(counts, WORD, WORD_SMOOTHING, k)
    totals = to_sql_literals(sum_columns(words, k, lambda i: f"vector[{i}]"))
    return words.withColumn("vector", vector(k, lambda i: f"vector[{i}] / {totals[i]}"))
