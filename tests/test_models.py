import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.support import to_multiset, make_edges_df, make_df, read_rows
from wordkin import tables
from wordkin.models import embeddings, interests, neighbours, recommendations
from wordkin.plans import matches_sql, vocabularies_sql
from wordkin.plans.vocabularies import approx_word_audience
from wordkin.sources.scratch import materialize


@pytest.fixture(scope="module")
def lift(duck):
    """Return a function that computes the fraction of users grouped with their best match, minus the random baseline."""
    best_matches = dict(
        duck.sql(
            f"SELECT uid, match_uid FROM ({matches_sql.TOP_MATCHES}) WHERE match_rank = 1"
        ).fetchall()
    )

    def compute_lift(group_by_uid: dict) -> float:
        baseline = sum(
            (n / len(group_by_uid)) ** 2
            for n in Counter(group_by_uid.values()).values()
        )
        return (
            sum(
                group_by_uid[uid] == group_by_uid[match_uid]
                for uid, match_uid in best_matches.items()
            )
            / len(group_by_uid)
            - baseline
        )

    return compute_lift


def test_clustering_converges_and_groups_best_matches_at_10x_scale(
    spark, samples, tmp_path
):
    rows = read_rows(samples / "sf0.1", "stored_user_vocab")
    user_words = [
        (n, word)
        for n, row in enumerate(rows)
        for word in sorted(set((row["words"] or "").split("|")) - {""})
    ]
    sample = pd.DataFrame(user_words, columns=["uid", "word"])
    rng = np.random.default_rng(16)
    # Each replica has its own communities and rare words. Common words are shared, and randomly reassigned within each replica.
    is_common = sample.groupby("word")["uid"].transform("size") >= 64
    replicas = []
    for replica_id in range(10):
        replicas.append(
            pd.DataFrame(
                {
                    "uid": sample["uid"] + replica_id * len(rows),
                    "word": sample["word"] + f"-{replica_id}",
                }
            )
        )
        replicas[-1].loc[is_common, "word"] = rng.permutation(sample["word"][is_common])
    edges = pd.concat(replicas).drop_duplicates()
    edges.to_parquet(tmp_path / "edges", index=False)
    clustering = interests.cluster_users(spark.read.parquet(str(tmp_path / "edges")))
    labels = clustering.assignments.toArrow().sort_by("uid")["cluster_id"].to_numpy()

    user_ids, word_ids = (
        pd.factorize(edges[column], sort=True)[0] for column in ("uid", "word")
    )
    weights = np.bincount(user_ids)[user_ids] ** -0.5
    cluster_sizes = np.bincount(labels)
    centroids = [
        np.bincount(word_ids, weights * (labels[user_ids] == i)) / size
        for i, size in enumerate(cluster_sizes)
    ]
    distances = np.array(
        [
            centroid @ centroid
            - 2 * np.bincount(user_ids, weights * centroid[word_ids])
            for centroid in centroids
        ]
    )
    assert len(labels) > 20_000
    assert np.mean(np.choose(labels, distances) <= distances.min(axis=0) + 1e-6) >= 0.95

    def find_best_match(query_id: int) -> int:
        return np.bincount(
            user_ids[
                np.isin(word_ids, word_ids[user_ids == query_id])
                & (user_ids != query_id)
            ],
            minlength=1,
        ).argmax()

    in_same_cluster = [
        labels[query_id] == labels[find_best_match(query_id)]
        for query_id in range(0, len(labels), 50)
    ]
    assert np.mean(in_same_cluster) - ((cluster_sizes / len(labels)) ** 2).sum() >= 0.2


def test_recommends_remaining_words_for_nearly_complete_vocabularies(spark):
    user_vocabs = {"all": set("abcdef"), "most": set("abcde"), "loner": {"z"}}
    recommended = defaultdict(set)
    for row in recommendations.recommend_words(
        make_edges_df(spark, user_vocabs), n_words=3
    ).collect():
        recommended[row.uid].add(row.word)
    assert recommended == {"all": {"z"}, "most": {"f", "z"}, "loner": set("abc")}


def test_nearest_neighbour_recall_with_20k_users_and_duplicate_vectors(spark):
    rng = np.random.default_rng(15)
    centres = rng.normal(size=(2000, embeddings.DIMENSIONS))
    vectors = np.repeat(centres, 10, axis=0) + rng.normal(
        scale=0.8, size=(20_000, embeddings.DIMENSIONS)
    )
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 3000, axis=0)])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = make_df(
        spark,
        [(str(n), vector) for n, vector in enumerate(vectors)],
        "uid STRING, vector ARRAY<FLOAT>",
    )
    actual = (
        neighbours.find_nearest_users(materialize(vectors_df), 3)
        .toArrow()
        .to_pandas()
        .astype({"uid": int})
    )
    assert len(actual) == 3 * len(vectors)
    eval_sample = actual[(actual["uid"] < 20_000) & (actual["uid"] % 20 == 0)]
    third_best = np.partition(vectors[:20_000:20] @ vectors.T, -4, axis=1)[:, -4]
    assert (
        np.mean(
            eval_sample["similarity"] >= third_best[eval_sample["uid"] // 20] - 1e-6
        )
        >= 0.9
    )


def test_word_audience_estimates(spark, data_dir, duck):
    exact = duck.sql(
        f"""
        SELECT word, coalesce(strftime(month, '%Y-%m'), 'all'), sum(tf), count(DISTINCT uid)
        FROM {vocabularies_sql.MONTHLY_COUNTS} GROUP BY GROUPING SETS ((word, month), (word))"""
    )
    user_counts = {row[:3]: row[3] for row in exact.fetchall()}
    actual = approx_word_audience(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(user_counts)
    assert all(
        abs(row.n_users - user_counts[row[:3]]) <= 0.05 * user_counts[row[:3]]
        for row in actual
    )
