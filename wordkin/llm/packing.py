"""Pack tokenized documents into a small number of training sequences with an island-model genetic algorithm.

Only documents longer than one sequence are split, and their full-length pieces need no packing. Shorter pieces are
ranked by length and distributed round-robin into pools of bounded size, so each pool has the same length distribution
as the corpus and packs about as efficiently. Several islands, one row each, evolve packings for every pool. Between
epochs, a shuffle migrates each island's best packings to the next island. Only lengths and bin assignments are
shuffled during evolution.

Random choices are seeded by pool, island and epoch, so task retries are deterministic. Null text is treated as empty
and still gets its end id. Every row is packed, including duplicates and rows with a null id. Pieces of equal length are
interchangeable: which one fills a given slot depends on the input order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    first,
    flatten,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wordkin.llm import documents, ragged, tasks
from wordkin.llm.bin_packing import Island
from wordkin.llm.tokenizing import Tokenizer
from wordkin.operators.partitioning import (
    repartition_without_coalescing,
    hint_shuffle_join,
)
from wordkin.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 1024
PIECES_PER_RANK_GROUP = 512


@dataclass(frozen=True)
class EvolutionConfig:
    """Each pool of about ``pool_size`` pieces has ``islands`` populations, which exchange ``elites`` between epochs."""

    pool_size: int = 4096
    islands: int = 3
    population: int = 4
    elites: int = 1
    epochs: int = 3
    generations: int = 16
    seed: int = 10


def split_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into ``(doc_id, piece, start, length, ids)`` rows.

    Only piece 0 can be shorter than ``capacity``. ``start`` is the piece's token offset within the document, and
    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    shared_tokenizer = tasks.share(docs.sparkSession, tokenizer)

    def split_batch(batch: pa.RecordBatch) -> tuple:
        ids, bounds = shared_tokenizer.value.encode(batch["text"], end_id)
        n_pieces = -(-np.diff(bounds) // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_indices = ragged.concat_ranges(0, n_pieces)
        ends = (
            np.diff(bounds)[doc_indices]
            - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        pieces = ragged.to_binary(ids, ragged.lengths_to_bounds(lengths))
        return (
            batch["doc_id"].take(doc_indices),
            piece_indices,
            ends - lengths,
            lengths,
            pieces,
        )

    return tasks.map_chunks(
        documents.texts(docs),
        split_batch,
        "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY",
    )


def pack(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every input row, replacing any existing columns with those names.

    Pieces in a sequence are contiguous from offset 0. Both columns are null if ``length`` is null or outside
    ``[1, capacity]``.
    """
    length = col("length").cast("long").alias("length")
    item_id = monotonically_increasing_id().alias("item")
    items = materialize(pieces.select(struct("*").alias("row"), length, item_id))
    is_short = coalesce(col("length").between(1, capacity - 1), lit(False))
    pools = _build_pools(
        items.filter(is_short).select("item", "length"), config.pool_size
    )

    bin_window = Window.partitionBy("pool", "bin").orderBy("item")
    assignments = pools.join(_select_best_packings(pools, capacity, config), "pool")
    assignments = assignments.selectExpr(
        "pool", "inline(arrays_zip(items, lengths, bins)) AS (item, length, bin)"
    ).select(
        "item",
        first("item").over(bin_window).alias("sequence_id"),
        (F.sum("length").over(bin_window) - col("length")).alias("offset"),
    )
    is_full = col("length") == capacity
    full_piece_cols = {
        "sequence_id": when(is_full, col("item")),
        "offset": when(is_full, 0),
    }
    packed = items.filter(is_short).join(hint_shuffle_join(assignments), "item")
    packed = packed.unionByName(items.filter(~is_short).withColumns(full_piece_cols))
    row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return packed.select(row.alias("row")).select("row.*")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, ids, doc_ids, offsets)``: training ids and piece start offsets."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _build_pools(items: DataFrame, pool_size: int) -> DataFrame:
    """Assign items to pools and return ``(pool, items, lengths)``, with each pool sorted by descending length.

    To avoid skew on common lengths, pieces of the same length are ranked in many small salted groups, each starting at
    its expected rank. Ranks can therefore overlap slightly, which is acceptable for round-robin assignment.
    """
    # Safe to collect: there is one row per distinct length, so fewer rows than the sequence capacity.
    histogram = items.groupBy("length").count().toArrow().sort_by("length")
    bounds = ragged.lengths_to_bounds(histogram["count"].to_numpy())
    histogram = histogram.append_column("n_shorter", pa.array(bounds[:-1]))
    n_pools = max(-(-int(bounds[-1]) // pool_size), 1)

    n_groups = ceil(col("count") / PIECES_PER_RANK_GROUP)
    salted = items.join(
        broadcast(items.sparkSession.createDataFrame(histogram)), "length"
    )
    salted = salted.withColumn("group", pmod(xxhash64("item"), n_groups))
    first_rank = col("n_shorter") + floor(col("group") * (col("count") / n_groups))
    rank = first_rank + row_number().over(
        Window.partitionBy("length", "group").orderBy("item")
    )
    members = sort_array(collect_list(struct("length", "item")), asc=False).alias(
        "members"
    )
    pools = salted.withColumn("pool", rank % n_pools).groupBy("pool").agg(members)
    return materialize(
        pools.selectExpr("pool", "members.item AS items", "members.length AS lengths")
    )


def _select_best_packings(
    pools: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run the genetic algorithm and return ``(pool, bins)``, the lowest-cost packing across each pool's islands."""
    islands = pools.selectExpr(
        "pool",
        f"explode(sequence(0, {config.islands - 1})) AS island",
        "lengths",
        "CAST(array() AS ARRAY<ARRAY<INT>>) AS population",
    )
    islands = _evolve_islands(
        repartition_without_coalescing(islands, "pool", "island"), 0, capacity, config
    )
    for epoch in range(1, config.epochs):
        islands = _evolve_islands(
            _migrate_elites(islands, config), epoch, capacity, config
        )
    best = F.min(struct("cost", col("population")[0].alias("bins")))
    return islands.groupBy("pool").agg(best["bins"].alias("bins"))


def _migrate_elites(islands: DataFrame, config: EvolutionConfig) -> DataFrame:
    """Copy each island's elites to the next island in the ring. Every island also keeps its own population."""
    next_island = ((col("island") + 1) % config.islands).alias("island")
    migrants = struct(
        next_island, F.slice("population", 1, config.elites).alias("population")
    )
    populations = islands.select(
        "pool", "lengths", inline(array(struct("island", "population"), migrants))
    )
    merged_population = sort_array(flatten(collect_list("population"))).alias(
        "population"
    )
    return (
        repartition_without_coalescing(populations, "pool", "island")
        .groupBy("pool", "island")
        .agg(first("lengths").alias("lengths"), merged_population)
    )


def _evolve_islands(
    islands: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    def evolve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            pool_id, island_id, lengths = (
                row["pool"].as_py(),
                row["island"].as_py(),
                row["lengths"].values.to_numpy(),
            )
            island = Island(
                lengths,
                capacity,
                np.random.default_rng([config.seed, pool_id, island_id, epoch]),
            )
            parents = [packing.values.to_numpy() for packing in row["population"]]
            population = island.evolve(parents, config.population, config.generations)
            packings = [packing.astype(np.int32) for packing in population]
            yield [
                [value]
                for value in (
                    pool_id,
                    island_id,
                    lengths,
                    packings,
                    island.cost(population[0]),
                )
            ]

    schema = "pool LONG, island INT, lengths ARRAY<LONG>, population ARRAY<ARRAY<INT>>, cost DOUBLE"
    return tasks.map_partitions(islands, evolve_partition, schema)
