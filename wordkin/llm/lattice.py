"""Locality-sensitive hashing on the E8 lattice, the densest sphere packing in eight dimensions."""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

VECTOR_BATCH_SIZE = 128

# With the default hash, each vector has about one random collision per this many unrelated vectors. Each extra block
# reduces collisions by a factor of at least COLLISION_REDUCTION_PER_BLOCK, and needs TABLE_GROWTH_PER_BLOCK times as
# many tables to maintain recall.
VECTORS_PER_COLLISION = 2_000_000
COLLISION_REDUCTION_PER_BLOCK = 40
TABLE_GROWTH_PER_BLOCK = 1.55


def shortest_vectors() -> np.ndarray:
    """Return the 240 offsets from a lattice point to the neighbors whose Voronoi cells share a face with its own."""
    integer_offsets = [
        offset for offset in product((-1, 0, 1), repeat=8) if offset.count(0) == 6
    ]
    half_integer_offsets = [
        offset for offset in product((-0.5, 0.5), repeat=8) if sum(offset) % 2 == 0
    ]
    return np.array(integer_offsets + half_integer_offsets)


NEIGHBOR_OFFSETS = shortest_vectors()


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each row. See Conway and Sloane, "Fast quantizing and decoding" (1982)."""
    integer_points = _nearest_with_even_sum(points)
    half_integer_points = _nearest_with_even_sum(points - 0.5) + 0.5
    is_integer_nearest = ((points - integer_points) ** 2).sum(axis=1) <= (
        (points - half_integer_points) ** 2
    ).sum(axis=1)
    return np.where(is_integer_nearest[:, None], integer_points, half_integer_points)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_cols = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.where(
        points[odd_rows, max_error_cols] >= rounded[odd_rows, max_error_cols], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH in which each table randomly projects a unit vector into ``blocks`` copies of E8.

    The nearest lattice points define the vector's home cell. It also probes the neighboring cells across its
    ``probes`` closest faces. Projections are scaled so that two vectors exactly at the cosine threshold differ by
    ``noise`` per coordinate, regardless of threshold and dimension. With the defaults, such a pair collides in half of
    the tables and has a false negative rate of about 1 in 5,000; the rate is far lower for more similar pairs. In 64
    dimensions, one in two million unrelated pairs collides.
    """

    tables: int = 12
    blocks: int = 4
    probes: int = 4
    noise: float = 0.09
    seed: int = 8

    @classmethod
    def for_vectors(cls, n_vectors: int) -> "LatticeHash":
        """Return a hash sized for ``n_vectors`` that matches the default recall and keeps random collisions low.

        A collision costs about as much as a table, so a block is added once collisions per vector outnumber tables.
        """
        hashing = cls()
        collisions_per_table = n_vectors / (VECTORS_PER_COLLISION * cls.tables)
        while collisions_per_table > 1:
            hashing = cls(
                tables=math.ceil(hashing.tables * TABLE_GROWTH_PER_BLOCK),
                blocks=hashing.blocks + 1,
            )
            collisions_per_table /= COLLISION_REDUCTION_PER_BLOCK
        return hashing

    def cells(self, unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return cell keys of shape (vectors, tables, 1 + probes): the home cell first, then the probed cells."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.blocks, 8)
        scale = self.noise / max(math.sqrt(2 - 2 * min_cosine), 1e-4)
        projection = scale * rng.standard_normal(
            (unit_vectors.shape[1], math.prod(shape))
        )
        shift = rng.uniform(0, 2, math.prod(shape))
        # Keys are linear in the lattice points, so a neighboring cell's key differs by a precomputed delta.
        coefficients = rng.integers(-(1 << 63), 1 << 63, shape)
        key_deltas = (coefficients @ (2 * NEIGHBOR_OFFSETS).astype(np.int64).T).reshape(
            self.tables, -1
        )

        keys = np.empty((len(unit_vectors), self.tables, 1 + self.probes), np.int64)
        for start in range(0, len(keys), VECTOR_BATCH_SIZE):
            rows = slice(start, start + VECTOR_BATCH_SIZE)
            projected = (unit_vectors[rows] @ projection + shift).reshape(-1, 8)
            centers = nearest_points(projected)
            keys[rows] = (
                (2 * centers).astype(np.int64).reshape(-1, *shape) * coefficients
            ).sum(axis=(2, 3))[:, :, None]
            face_scores = ((projected - centers) @ NEIGHBOR_OFFSETS.T).reshape(
                -1, *key_deltas.shape
            )
            for probe in range(1, 1 + self.probes):
                nearest_faces = face_scores.argmax(axis=2)
                keys[rows, :, probe] += key_deltas[
                    np.arange(self.tables), nearest_faces
                ]
                np.put_along_axis(
                    face_scores, nearest_faces[:, :, None], -np.inf, axis=2
                )
        return keys
