"""Vector aggregation over user-word edges, for models that aggregate repeatedly.

A join would shuffle one vector per edge. Instead, edges are partitioned into blocks of a few million, and a user's
vector is shuffled once to each block containing any of their words. Uncommon words are partitioned by word, so a block
can compute a word's total and use it locally. The edges of common words are partitioned by user to avoid skew.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, collect_list, count

from wordkin.functions.vectors import sum_columns, vector
from wordkin.operators.partitioning import lookup_join
from wordkin.sources.scratch import materialize

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keep blocks large: each extra block replicates most user vectors, and aggregating a block only takes seconds.
EDGES_PER_BLOCK = 8_000_000
MIN_BLOCKS = 4

EDGES, USER, WORD = range(3)
SUMS_SCHEMA = "side INT, id BIGINT, vector ARRAY<DOUBLE>"


@dataclass(frozen=True)
class Block:
    """A block of edges: edge ``i`` links row ``user[i]`` of ``user_vectors`` to row ``word[i]`` of ``word_vectors``."""

    user: np.ndarray
    word: np.ndarray
    user_vectors: np.ndarray
    word_vectors: np.ndarray | None
    common: bool

    def per_user(self, columns: Iterable[np.ndarray]) -> np.ndarray:
        """Sum columns of per-edge values into one row per user."""
        return np.column_stack([np.bincount(self.user, column) for column in columns])

    def per_word(self, columns: Iterable[np.ndarray]) -> np.ndarray:
        return np.column_stack([np.bincount(self.word, column) for column in columns])

    def word_totals(self) -> np.ndarray:
        return self.per_word(column[self.user] for column in self.user_vectors.T)


@dataclass(frozen=True)
class Incidence:
    """A block-partitioned user-word incidence matrix.

    ``users`` holds ``(uid, id, n_words, blocks)``, ``words`` holds ``(word, id)`` with a negative ``id`` for a common
    word, and ``pieces`` holds ``(block, id, words)``: the ids of a user's words in one block. The first ``n_blocks``
    blocks hold the uncommon words, and the next ``n_blocks`` hold the common ones.
    """

    users: DataFrame
    words: DataFrame
    pieces: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, edges: DataFrame, common_threshold: int) -> "Incidence":
        """Partition ``(uid, word)`` edges into blocks.

        Words with more than ``common_threshold`` users are treated as common. ``edges`` is read twice.
        """
        id_sql = "monotonically_increasing_id() + 1"
        counts = edges.groupBy("word").agg(count("*").alias("n_rows"))
        words = materialize(
            counts.selectExpr(
                "*", f"if(n_rows > {common_threshold}, -1, 1) * ({id_sql}) AS id"
            )
        )
        n_edges = max(
            sum_columns(
                words, 2, lambda is_common: f"if(int(id < 0) = {is_common}, n_rows, 0)"
            )
        )
        n_blocks = max(MIN_BLOCKS, math.ceil(n_edges / EDGES_PER_BLOCK))
        user_words = (
            lookup_join(edges, words, ["word"])
            .groupBy("uid")
            .agg(collect_list("id").alias("words"))
        )
        block_sql = (
            f"int(if(word > 0, word % {n_blocks}, {n_blocks} + id % {n_blocks}))"
        )
        words_by_block_sql = (
            "transform(blocks, block -> filter(words, (word, i) -> homes[i] = block))"
        )
        users = materialize(
            user_words.selectExpr("*", f"{id_sql} AS id")
            .selectExpr("*", f"transform(words, word -> {block_sql}) AS homes")
            .selectExpr(
                "*", "size(words) AS n_words", "array_distinct(homes) AS blocks"
            )
            .selectExpr("* EXCEPT (words, homes)", f"{words_by_block_sql} AS words")
        )
        adjacency_lists = users.selectExpr(
            "id", "inline(arrays_zip(blocks, words)) AS (block, words)"
        )
        return cls(users.drop("words"), words.drop("n_rows"), adjacency_lists, n_blocks)

    def sweep(
        self,
        aggregate_fn: Callable[[Block], dict[int, np.ndarray]],
        dim: int,
        users: DataFrame,
        words: DataFrame | None,
    ) -> DataFrame:
        """Apply ``aggregate_fn`` to each block and sum its ``USER`` and ``WORD`` outputs into ``(side, id, vector)``.

        ``users`` holds ``(id, blocks, vector)``; edges of any other users are skipped. ``words`` holds ``(id, vector)``
        for either all of those users' words or all of the common ones.
        """
        # Unused arrays are empty, not null: Arrow takes quadratic time to write a run of null arrays.
        n_blocks = self.n_blocks
        payload_cols = ["id", "array() AS words", "vector"]
        inputs = self.pieces.selectExpr(
            "block", "id", "words", "array() AS vector", f"{EDGES} AS side"
        )
        inputs = inputs.union(
            users.selectExpr("explode(blocks)", *payload_cols, f"{USER}")
        )
        if words is not None:
            blocks_sql = f"if(id > 0, array(int(id % {n_blocks})), sequence({n_blocks}, {2 * n_blocks - 1}))"
            inputs = inputs.union(
                words.selectExpr(f"explode({blocks_sql})", *payload_cols, f"{WORD}")
            )
        partitioned = inputs.repartitionById(2 * n_blocks, "block")
        partial_sums = partitioned.mapInArrow(
            lambda batches: _compute_block_sums(batches, aggregate_fn), SUMS_SCHEMA
        )
        # Each block emits an id only once, so map-side aggregation would only waste memory.
        by_id = partial_sums.repartition("side", "id").groupBy("side", "id")
        return by_id.agg(vector(dim, lambda i: f"sum(vector[{i}])").alias("vector"))

    def word_totals(self, users: DataFrame, dim: int) -> DataFrame:
        """Return the sum of each word's user vectors as ``(side, id, vector)``."""
        return self.sweep(lambda block: {WORD: block.word_totals()}, dim, users, None)

    def reflect(
        self,
        users: DataFrame,
        dim: int,
        message_fn: Callable[[np.ndarray, bool], np.ndarray],
        message_dim: int,
    ) -> DataFrame:
        """Propagate vectors to words and back, replacing each user's ``vector`` with the sum of their words' messages.

        ``message_fn`` takes rows of ``word_totals`` and a flag for whether those words are common, and returns one
        message of length ``message_dim`` per word.
        """

        def aggregate_messages(block: Block) -> dict[int, np.ndarray]:
            messages = message_fn(
                block.word_vectors if block.common else block.word_totals(),
                block.common,
            )
            return {
                USER: block.per_user(
                    column[block.word] for column in np.ascontiguousarray(messages.T)
                )
            }

        common_incidence = replace(
            self, pieces=self.pieces.filter(col("block") >= self.n_blocks)
        )
        common_word_users = users.withColumn(
            "blocks", array(array_max("blocks"))
        ).filter(f"blocks[0] >= {self.n_blocks}")
        user_sums = self.sweep(
            aggregate_messages,
            message_dim,
            users,
            common_incidence.word_totals(common_word_users, dim),
        )
        return users.drop("vector").join(user_sums.drop("side").hint("merge"), "id")


def _compute_block_sums(
    batches: Iterable[pa.RecordBatch],
    aggregate_fn: Callable[[Block], dict[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    inputs = pa.Table.from_batches(batches)
    adjacency_lists, users, words = (
        inputs.filter(pc.field("side") == side) for side in (EDGES, USER, WORD)
    )
    adjacency_lists = adjacency_lists.filter(
        pc.is_in(adjacency_lists["id"], users["id"])
    )
    if not len(adjacency_lists):
        return
    encoded_words = (
        pc.list_flatten(adjacency_lists["words"]).combine_chunks().dictionary_encode()
    )
    ids = {USER: adjacency_lists["id"].combine_chunks(), WORD: encoded_words.dictionary}
    block = Block(
        user=np.repeat(
            np.arange(len(adjacency_lists)),
            pc.list_value_length(adjacency_lists["words"]).to_numpy(),
        ),
        word=encoded_words.indices.to_numpy().astype(np.intp),
        user_vectors=_look_up_vectors(ids[USER], users),
        word_vectors=_look_up_vectors(ids[WORD], words) if len(words) else None,
        common=ids[WORD][0].as_py() < 0,
    )
    for side, sums in aggregate_fn(block).items():
        vectors = pa.ListArray.from_arrays(
            np.arange(0, sums.size + 1, sums.shape[1], dtype=np.int32), sums.ravel()
        )
        output = pa.table(
            {
                "side": np.full(len(sums), side, np.int32),
                "id": ids[side],
                "vector": vectors,
            }
        )
        yield from output.to_batches(max_chunksize=1 << 15)


def _look_up_vectors(ids: pa.Array, table: pa.Table) -> np.ndarray:
    matrix = pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
    return np.asfortranarray(matrix[pc.index_in(ids, table["id"]).to_numpy()])
