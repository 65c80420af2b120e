import math

import numpy as np
import pytest

from tests.llm.support import expected_component_ids
from tests.support import to_multiset, make_df
from wordkin.llm import embedding_dedup, lattice, queries

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(1).uniform(-3, 3, (2000, 8))
    nearest = lattice.nearest_points(points)
    assert lattice.NEIGHBOR_OFFSETS.shape == (240, 8) and np.all(
        (lattice.NEIGHBOR_OFFSETS**2).sum(axis=1) == 2
    )
    assert np.all(nearest.sum(axis=1) % 2 == 0) and np.all(
        (nearest - nearest[:, :1]) % 1 == 0
    )
    assert np.all((points - nearest) @ lattice.NEIGHBOR_OFFSETS.T <= 1 + 1e-12)


@pytest.mark.parametrize(
    "n_vectors, n_blocks", [(0, 4), (10**7, 4), (10**8, 5), (10**10, 6), (10**11, 7)]
)
def test_pairs_at_threshold_collide_at_any_scale_and_multiprobe_improves_recall(
    n_vectors, n_blocks
):
    lsh = lattice.LatticeHash.for_vectors(n_vectors)
    assert lsh.blocks == n_blocks
    rng = np.random.default_rng(2)
    first, noise = l2_normalize(rng.normal(size=(2, 1500, 32)))
    second = 0.98 * first + math.sqrt(1 - 0.98**2) * l2_normalize(
        noise - first * (first * noise).sum(axis=1, keepdims=True)
    )
    a, b = (lsh.cells(vectors, 0.98) for vectors in (first, second))
    collisions = (a == b[:, :, :1]).any(axis=2) | (b == a[:, :, :1]).any(axis=2)
    assert collisions.any(axis=1).mean() >= 0.998
    assert collisions.mean() > 2 * (a[:, :, 0] == b[:, :, 0]).mean()
    assert not (a[1:] == a[:-1, :, :1]).any()


def test_hash_sized_for_more_vectors_has_fewer_random_collisions():
    vectors = l2_normalize(np.random.default_rng(4).normal(size=(10_000, 24)))

    def count_collisions(lsh: lattice.LatticeHash) -> int:
        cells = lsh.cells(vectors, 0.98)
        return np.isin(cells[:, :, 1:], cells[:, :, 0]).sum()

    assert count_collisions(lattice.LatticeHash()) > 10 * count_collisions(
        lattice.LatticeHash.for_vectors(10**10)
    )


def test_dense_cluster_chain_and_duplicates_match_brute_force(spark, no_broadcasts):
    rng = np.random.default_rng(3)
    cluster = l2_normalize(rng.normal(size=24)) + rng.normal(
        scale=0.028, size=(120, 24)
    )
    chain = np.pad(
        [[math.cos(0.15 * n), math.sin(0.15 * n)] for n in range(12)], ((0, 0), (0, 22))
    )
    vectors = np.concatenate(
        [
            cluster,
            chain,
            cluster[:1].repeat(40, axis=0),
            7 * cluster[:9],
            rng.normal(size=(60, 24)),
        ]
    )
    labels = np.array([0] * 110 + [1] * 22 + [0] * (len(vectors) - 132))
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    components = expected_component_ids(ids, zip(*np.nonzero(adjacency)))

    embeddings = make_df(spark, zip(ids, vectors, labels), SCHEMA).repartition(3)
    actual = embedding_dedup.find_near_duplicates(
        embeddings, hashing=lattice.LatticeHash(tables=20), tile_side=16
    )
    assert to_multiset(actual) == to_multiset(
        (i, n - 1, c, i == c) for i, n, c in zip(ids, adjacency.sum(axis=1), components)
    )


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 0)]
    expected_unmatched = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (31, [1.0, 2.0], 0),
        (31, [1.0, 2.0], 0),
        (30, [1e-300, 2e-300], 0),
        (None, [1e300, 2e300], 0),
    ]
    expected_matched = [
        (31, 3, 30, False),
        (31, 3, 30, False),
        (30, 3, 30, True),
        (None, 3, 30, False),
    ]
    embeddings = make_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS node", "3 AS kept"
    )
    assert to_multiset(embedding_dedup.find_near_duplicates(embeddings)) == to_multiset(
        expected_unmatched + expected_matched
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_dedup.find_near_duplicates(make_df(spark, [], SCHEMA)).isEmpty()


def test_query_returns_every_vector(spark, corpus_dir):
    actual = queries.embedding_groups(spark, corpus_dir)
    assert actual.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert to_multiset(actual.select("vec_id")) == to_multiset(
        queries.read_table(spark, corpus_dir, "embeddings").select("vec_id")
    )
