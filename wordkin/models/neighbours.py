"""Approximate nearest-neighbour search by cosine similarity. Recall is measured, so it holds for any number of users.

Users are sorted by a random-hyperplane LSH signature and compared within blocks of that ordering. Block size depends
on the number of users, regardless of skew. New orderings are tried until the target recall is reached on a sample of
users whose exact neighbours are known from a full scan.
"""

import itertools
import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, lit, xxhash64

from wordkin.operators.grouping import top_per_group
from wordkin.sources.scratch import materialize

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_RECALL = 0.95
RECALL_SAMPLE_USERS = 500
USERS_PER_BLOCK = 2048
# More blocks per ordering require more orderings, and each ordering shuffles every vector.
BLOCKS_PER_ORDER = 12
MAX_USERS_PER_BLOCK = 32_768
COSINES_PER_BATCH = 1 << 22
BLOCKS_PER_TASK = 8
ORDERS_PER_PASS = 6
HYPERPLANES = 48
TOLERANCE = 1e-6
PAIR_SCHEMA = "uid STRING, match_uid STRING, similarity DOUBLE"


def find_nearest_users(
    vectors: DataFrame,
    k: int,
    min_recall: float = MIN_RECALL,
    users_per_block: int = USERS_PER_BLOCK,
) -> DataFrame:
    """Return ``(uid, match_uid, similarity, match_rank)`` for each user's ``k`` approximate nearest neighbours.

    ``vectors`` must hold materialized ``(uid, vector)`` rows with norm 1 or 0. About ``min_recall`` of the pairs are
    among the true ``k`` nearest, including ties. Blocks grow beyond ``users_per_block`` to limit their number.
    """
    n_users = vectors.count()
    users_per_block = max(
        users_per_block, min(n_users // BLOCKS_PER_ORDER, MAX_USERS_PER_BLOCK)
    )
    n_tasks = math.ceil(
        (n_users + 1) * ORDERS_PER_PASS / (users_per_block * BLOCKS_PER_TASK)
    )
    recall_sample = _build_recall_sample(vectors, k, users_per_block)
    top_k = vectors.sparkSession.createDataFrame([], PAIR_SCHEMA).limit(0)
    for seed in itertools.count():
        candidates = _sort_by_random_projections(vectors, seed, n_tasks).mapInPandas(
            lambda batches: (
                _find_nearest_in_block(block, block, k)
                for block in _iter_blocks(batches, users_per_block)
            ),
            PAIR_SCHEMA,
        )
        pairs = (
            top_k.select(candidates.columns)
            .union(candidates)
            .groupBy("uid", "match_uid")
        )
        top_k = materialize(
            _select_top_k(pairs.agg(F.max("similarity").alias("similarity")), k)
        )
        if _estimate_recall(top_k, recall_sample) >= min_recall:
            return top_k


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        pairs, ["uid"], [desc("similarity"), "match_uid"], k, rank="match_rank"
    )


def _build_recall_sample(vectors: DataFrame, k: int, users_per_block: int) -> DataFrame:
    """Return ``(uid, bar, n_true)``: the minimum similarity and count of each sampled user's exact neighbours."""
    sampled = (
        vectors.orderBy(xxhash64("uid"))
        .limit(RECALL_SAMPLE_USERS)
        .toArrow()
        .to_pandas()
    )
    pairs = vectors.withColumn("order", lit(0)).mapInPandas(
        lambda batches: (
            _find_nearest_in_block(sampled, block, k)
            for block in _iter_blocks(batches, users_per_block)
        ),
        PAIR_SCHEMA,
    )
    ground_truth = _select_top_k(pairs, k).groupBy("uid")
    return materialize(
        ground_truth.agg(F.min("similarity").alias("bar"), count("*").alias("n_true"))
    )


def _estimate_recall(top_k: DataFrame, recall_sample: DataFrame) -> float:
    by_user = top_k.join(broadcast(recall_sample), "uid").groupBy("uid", "n_true")
    hits = by_user.agg(
        count_if(col("similarity") >= col("bar") - TOLERANCE).alias("n_found")
    )
    return hits.selectExpr("coalesce(sum(n_found) / sum(n_true), 1)").first()[0]


def _sort_by_random_projections(
    vectors: DataFrame, seed: int, n_tasks: int
) -> DataFrame:
    """Emit each user once per random ordering, sorted by LSH signature so similar users tend to be adjacent."""

    def add_signatures(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = np.stack(batch["vector"])
            for order in range(ORDERS_PER_PASS):
                planes = np.random.default_rng([seed, order]).standard_normal(
                    (matrix.shape[1], HYPERPLANES)
                )
                yield batch.assign(
                    order=order,
                    place=(matrix @ planes > 0) @ (1 << np.arange(HYPERPLANES)),
                )

    schema = "uid STRING, vector ARRAY<FLOAT>, order BIGINT, place BIGINT"
    hashed = vectors.select("uid", "vector").mapInPandas(add_signatures, schema)
    sort_keys = ["order", "place", "uid"]
    return hashed.repartitionByRange(n_tasks, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def _iter_blocks(
    batches: Iterable[pd.DataFrame], block_size: int
) -> Iterator[pd.DataFrame]:
    """Yield evenly sized blocks of at most ``block_size`` consecutive rows from the same ordering."""
    for batch in _coalesce_batches(batches, 4 * block_size):
        for _, rows in batch.groupby("order"):
            for positions in np.array_split(
                np.arange(len(rows)), math.ceil(len(rows) / block_size)
            ):
                yield rows.iloc[positions]


def _coalesce_batches(
    batches: Iterable[pd.DataFrame], min_rows: int
) -> Iterator[pd.DataFrame]:
    """Concatenate consecutive batches until they hold at least ``min_rows``. The last batch may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pd.concat(buffer, ignore_index=True)
            buffer = []
    if buffer:
        yield pd.concat(buffer, ignore_index=True)


def _find_nearest_in_block(
    queries: pd.DataFrame, block: pd.DataFrame, k: int
) -> pd.DataFrame:
    block = block.sort_values("uid")
    query_uids = queries["uid"].to_numpy()
    block_uids = block["uid"].to_numpy()
    query_vectors, block_vectors = (
        np.stack(side["vector"]).astype(float) for side in (queries, block)
    )
    matches = []
    for rows in np.array_split(
        np.arange(len(query_vectors)),
        math.ceil(len(query_vectors) * len(block_vectors) / COSINES_PER_BATCH),
    ):
        similarity = query_vectors[rows] @ block_vectors.T
        row_idx = np.arange(len(rows))
        # Take one extra neighbour, since a query may match itself.
        for _ in range(min(k + 1, len(block))):
            best_idx = similarity.argmax(1)
            matches.append(
                (
                    query_uids[rows],
                    block_uids[best_idx],
                    similarity[row_idx, best_idx].clip(-1, 1),
                )
            )
            similarity[row_idx, best_idx] = -np.inf
    pairs = pd.DataFrame(
        dict(
            zip(("uid", "match_uid", "similarity"), map(np.concatenate, zip(*matches)))
        )
    )
    return pairs[pairs["uid"] != pairs["match_uid"]]
