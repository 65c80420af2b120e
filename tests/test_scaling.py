"""Test the shuffle volume and parallelism of expensive stages. All users, words and posts are synthetic."""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import RULES, to_multiset, make_df
from wordkin.matching import matches, search
from wordkin.matching.profiles import build_dictionary, build_profiles
from wordkin.models import embeddings, interests, neighbours, recommendations
from wordkin.operators import related
from wordkin.sources.scratch import materialize

N_USERS, N_WORDS = 1500, 60
N_EDGES = N_USERS * N_WORDS


@dataclass
class ExecutionMetrics:
    shuffled_bytes: int = 0
    most_tasks: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics for the stages run inside the block, populated from Spark's status store on exit."""
    sc = spark.sparkContext
    metrics = ExecutionMetrics()
    job_group = f"measured-{random.random()}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in (
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ):
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.most_tasks = max(metrics.most_tasks, stage.numCompleteTasks())


@pytest.fixture(scope="module")
def edges(spark) -> DataFrame:
    """Build edges for ten communities. Each user has five words from a shared pool; the rest are community-specific."""
    rng, rows = random.Random(21), []
    for user in range(N_USERS):
        rows += [(str(user), f"everyday{n}") for n in rng.sample(range(20), 5)]
        rows += [
            (str(user), f"circle{user % 10}word{n}")
            for n in rng.sample(range(400), N_WORDS - 5)
        ]
    return materialize(make_df(spark, rows, "uid STRING, word STRING").coalesce(3))


def test_clustering_avoids_per_edge_vector_shuffle(spark, edges):
    with measured(spark) as metrics:
        assert interests.cluster_users(edges).assignments.count() == N_USERS
    assert 0 < metrics.shuffled_bytes < 100 * N_EDGES


def test_topic_model_avoids_per_edge_vector_shuffle_without_broadcast(
    spark, edges, settings, monkeypatch
):
    settings(autoBroadcastJoinThreshold="-1")
    monkeypatch.setattr("wordkin.operators.partitioning.MAX_BROADCAST_BYTES", 0)
    with measured(spark) as metrics:
        assert interests.fit_topics(edges).mixtures.count() == 10 * N_USERS
    assert 0 < metrics.shuffled_bytes < 250 * N_EDGES


def test_weighted_search_prunes_candidates_sharing_only_low_weight_word(spark):
    word_structs = "struct('light' AS word, 1 AS weight), struct(concat('heavy', id % 10) AS word, 9 AS weight)"
    query_edges = spark.range(30).selectExpr(
        "string(id) AS uid", f"inline(array({word_structs}))"
    )
    other_edges = spark.range(100, 500).selectExpr(
        "string(id)", "concat('heavy', id % 10)", "1"
    )
    profiles = matches.prepare_profiles(query_edges.union(other_edges))
    thresholds = profiles.users.selectExpr("id", "leader", "9L AS floor")
    assert (
        search._generate_candidates(profiles, profiles, thresholds).count()
        < 30 * 29 / 4
    )
    assert search.find_links(profiles, profiles, thresholds).count() == 30 * 2


@pytest.fixture
def small_tasks(monkeypatch) -> int:
    """Reduce the postings expanded per task and return the expected task count, which exceeds the shuffle partition count."""
    monkeypatch.setattr(
        "wordkin.matching.profiles.POSTINGS_TO_EXPAND", N_EDGES // 29, raising=False
    )
    return 30


def test_candidate_partitions_scale_with_edge_count(edges, small_tasks):
    profiles = matches.prepare_profiles(edges)
    thresholds = profiles.users.selectExpr("id", "leader", "15L AS floor")
    assert (
        search._generate_candidates(
            profiles, profiles, thresholds
        ).rdd.getNumPartitions()
        == small_tasks
    )


def test_recommendation_candidate_partitions_scale_with_edge_count(edges, small_tasks):
    assert (
        recommendations._get_neighbour_candidates(
            matches.prepare_profiles(edges), 8
        ).rdd.getNumPartitions()
        == small_tasks
    )


def test_word_embeddings_avoid_per_token_vector_shuffle(spark, edges, settings):
    user_words = materialize(
        edges.groupBy("uid").agg({"word": "collect_list"}).toDF("uid", "words")
    )
    posts = user_words.selectExpr(
        "uid", "array_join(words, ' ') AS tweet", "string(NULL) AS udesc"
    )
    settings(
        autoBroadcastJoinThreshold="-1",
        shuffle_partitions="32",
        adaptive_coalescePartitions_enabled="false",
    )
    with measured(spark) as metrics:
        assert len(embeddings.learn_word_vectors(posts, RULES).collect()) == 4020
    assert 0 < metrics.shuffled_bytes < 100 * N_EDGES


def test_nearest_neighbour_shuffle_scales_linearly_with_user_count(spark, settings):
    settings(execution_arrow_maxRecordsPerBatch="200")
    bytes_per_user = []
    for n_users in (600, 6000):
        points = np.random.default_rng(9).standard_normal((n_users, 16), np.float32)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        rows = [(str(uid), point) for uid, point in enumerate(points.tolist())]
        vectors = materialize(
            make_df(spark, rows, "uid STRING, vector ARRAY<FLOAT>").coalesce(3)
        )
        with measured(spark) as metrics:
            actual = neighbours.find_nearest_users(
                vectors, 3, users_per_block=50
            ).collect()
        third_best = np.partition(points @ points.T, -4)[:, -4]
        assert (
            sum(row.similarity >= third_best[int(row.uid)] - 1e-6 for row in actual)
            >= 0.93 * 3 * n_users
        )
        bytes_per_user.append(metrics.shuffled_bytes / n_users)
    assert 0 < bytes_per_user[1] < 1.2 * bytes_per_user[0]


def test_approximate_match_tasks_scale_with_edge_count(spark, edges, small_tasks):
    with measured(spark) as metrics:
        assert len(matches.find_approximate_matches(edges).collect()) == N_USERS
    assert metrics.most_tasks == small_tasks


def test_scoring_avoids_per_pair_vocabulary_shuffle(spark, edges, settings):
    profiles = matches.prepare_profiles(edges)
    ids = profiles.users.select("id")
    pairs = materialize(
        ids.crossJoin(ids.toDF("match_id")).filter(
            "pmod(xxhash64(id, match_id), 30) = 0"
        )
    )
    settings(shuffle_partitions="100")
    with measured(spark) as metrics:
        search._score_pairs(pairs, profiles, profiles).selectExpr(
            "sum(score)"
        ).collect()
    assert 0 < metrics.shuffled_bytes < 100 * pairs.count()


def test_related_word_tasks_scale_with_pair_count(spark, edges, monkeypatch):
    expected = to_multiset(related.find_related_words(edges))
    monkeypatch.setattr(
        related, "PAIRS_PER_TASK", N_EDGES * (N_WORDS - 1) // 2 // 30, raising=False
    )
    with measured(spark) as metrics:
        assert to_multiset(related.find_related_words(edges)) == expected
    assert metrics.most_tasks == 30


def test_incremental_update_avoids_per_pair_vocabulary_shuffle(spark, edges, settings):
    empty_matches = make_df(spark, [], "uid STRING, match_uid STRING, overlap BIGINT")
    changed_users = materialize(edges.select("uid").distinct())
    settings(shuffle_partitions="32")
    with measured(spark) as metrics:
        assert (
            len(
                matches.update_best_matches(
                    edges, empty_matches, changed_users
                ).collect()
            )
            == N_USERS
        )
    assert 0 < metrics.shuffled_bytes < 400 * N_EDGES


@pytest.fixture
def small_sorts(monkeypatch) -> int:
    """Reduce the postings sorted per task and return the expected number of sort tasks."""
    monkeypatch.setattr(
        "wordkin.matching.profiles.POSTINGS_TO_SORT", N_EDGES // 20, raising=False
    )
    return 20


def test_tail_and_ranking_sort_partitions_scale_with_edge_count(edges, small_sorts):
    profiles = matches.prepare_profiles(edges)
    thresholds = profiles.users.selectExpr("id", "leader", "15L AS floor")
    assert (
        search._with_thresholds(profiles, thresholds).tails().rdd.getNumPartitions()
        == small_sorts
    )
    ranked_matches = matches._rank_partners(
        search.find_links(profiles, profiles, thresholds), profiles, profiles, 10
    )
    assert ranked_matches.rdd.getNumPartitions() == small_sorts


def test_profile_word_partitions_scale_with_edge_count(edges, small_sorts):
    assert matches.prepare_profiles(edges).words().rdd.getNumPartitions() == small_sorts


def test_dictionary_over_broadcast_limit_avoids_full_edge_shuffle(
    spark, edges, settings, monkeypatch
):
    rare_edges = spark.range(4000).selectExpr(
        f"string(id % {N_USERS})", "concat('rare', id DIV 2)"
    )
    all_edges = materialize(edges.union(rare_edges))
    dictionary = build_dictionary(all_edges)
    columns = ["uid", "to_json(codes)", "n_common"]
    expected = to_multiset(
        build_profiles(all_edges, dictionary).users.selectExpr(columns)
    )
    settings(
        autoBroadcastJoinThreshold="-1", adaptive_coalescePartitions_enabled="false"
    )
    monkeypatch.setattr("wordkin.operators.partitioning.MAX_BROADCAST_BYTES", 400_000)
    with measured(spark) as metrics:
        users = build_profiles(all_edges, dictionary).users
    assert to_multiset(users.selectExpr(columns)) == expected
    assert 0 < metrics.shuffled_bytes < 30 * N_EDGES


def test_query_words_over_broadcast_limit_avoid_extra_index_shuffle(
    spark, edges, monkeypatch
):
    all_profiles = matches.prepare_profiles(edges)
    shuffled_bytes = []
    results = []
    assert all_profiles.postings.count() == N_EDGES
    for max_bytes in (1 << 20, 0):
        monkeypatch.setattr(
            "wordkin.operators.partitioning.MAX_BROADCAST_BYTES", max_bytes
        )
        query_profiles = all_profiles.subset(
            all_profiles.users.filter("int(uid) % 3 = 0").select("uid")
        )
        with measured(spark) as metrics:
            results.append(
                to_multiset(matches.top_matches(query_profiles, 1, all_profiles))
            )
        shuffled_bytes.append(metrics.shuffled_bytes)
    assert results[0] == results[1]
    assert 0 < shuffled_bytes[1] < 1.1 * shuffled_bytes[0]
