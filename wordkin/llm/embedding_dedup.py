"""Find near-duplicate embeddings with locality-sensitive hashing (LSH) on the E8 lattice.

1. Identical vectors are deduplicated first, so any number of exact copies costs the same as one vector.
2. In each hash table, a vector is assigned to a home cell and probes a few neighboring cells. This step shuffles only
   keys. Embeddings are shuffled only to the cells where they collide with another vector.
3. Large cells are split into tiles of bounded size, and each tile verifies cosine similarity in double precision.
4. A pair is counted in the first table where it collides, which each tile can determine locally. Tiles therefore emit
   only counts and a spanning forest, and the list of pairs is never shuffled.

The search is randomized: see ``LatticeHash`` for the false negative rate. Pairs below the threshold are never linked.
Counting the links among m near-duplicates takes m**2 dot products, distributed evenly across the cluster.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wordkin.llm import ragged, tasks
from wordkin.llm.components import to_star_edges, with_component_ids
from wordkin.llm.lattice import LatticeHash
from wordkin.operators.partitioning import (
    repartition_without_coalescing,
    lookup_join,
    salted_join,
)
from wordkin.sources.scratch import materialize

MIN_COSINE_SIMILARITY = 0.98
TILE_SIZE = 256


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE_SIMILARITY,
    hashing: LatticeHash | None = None,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each row of ``(vec_id, embedding, label)``.

    Two vectors are linked if they have the same label and dimension and a cosine similarity of at least
    ``min_cosine``. ``n_links`` counts the other directly linked rows, including exact duplicates. ``component_id`` is
    the smallest id in the connected component, and rows with that id are marked ``kept``. It is null only if every id
    in the component is null. A row has no links if its label is null, or if its vector is null, empty, all zeros or
    contains a null, NaN or infinity.

    The default ``hashing`` is sized for the most frequent label. With fixed parameters, random collisions would grow
    quadratically.
    """
    hashing = hashing or LatticeHash.for_vectors(_max_label_count(embeddings))
    is_valid = expr(
        "label IS NOT NULL AND exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    digest = when(
        is_valid, expr("struct(xxhash64(label, embedding), xxhash64(embedding, label))")
    ).alias("digest")
    rows = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"), digest, "label", "embedding"
    )

    nodes = rows.filter("digest IS NOT NULL").groupBy("digest", "label", "embedding")
    nodes = nodes.agg(F.min("vec_id").alias("first_id"), count("*").alias("n_rows"))
    nodes = nodes.withColumn(
        "cells", _assign_lsh_cells(col("embedding"), hashing, min_cosine)
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    matches = materialize(
        _verify_candidates(_build_tiles(nodes, hashing, tile_side), hashing, min_cosine)
    )
    degrees = matches.groupBy("node").agg(F.sum("n_linked").alias("n_linked"))
    link_counts = nodes.join(degrees, "node", "left").selectExpr(
        "node",
        "digest",
        "first_id",
        "n_rows",
        "n_rows - 1 + coalesce(n_linked, 0) AS n_links",
    )
    components = with_component_ids(
        link_counts, matches.selectExpr("node AS src", "anchor AS dst")
    )

    ids = materialize(rows.select("vec_id", "digest"))
    valid_rows = salted_join(ids.filter("digest IS NOT NULL"), components, ["digest"])
    invalid_rows = ids.filter("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return (
        valid_rows.select(*invalid_rows.columns)
        .union(invalid_rows)
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _max_label_count(embeddings: DataFrame) -> int:
    return (
        embeddings.filter("label IS NOT NULL")
        .groupBy("label")
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _assign_lsh_cells(
    embedding: Column, hashing: LatticeHash, min_cosine: float
) -> Column:
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        keys = np.empty((len(vectors), hashing.tables, 1 + hashing.probes), np.int64)
        for dim in np.unique(dims):
            matrix = vectors.filter(dims == dim).flatten().to_numpy().reshape(-1, dim)
            keys[dims == dim] = hashing.cells(_l2_normalize(matrix), min_cosine)
        return ragged.to_lists(keys.ravel(), np.arange(len(keys) + 1) * keys[0].size)

    return tasks.map_column(embedding, hash_vectors, "array<long>")


def _build_tiles(nodes: DataFrame, hashing: LatticeHash, tile_side: int) -> DataFrame:
    """Return one ``(hash_table, members)`` row per tile.

    A tile pairs a block of the vectors indexed in a cell (``host``) with a block of the vectors that query it
    (``guest``), either as their home cell or as a probe. Each member includes its cell keys for the current hash table
    and all earlier ones.
    """
    keys_per_table = 1 + hashing.probes
    assignments = nodes.selectExpr(
        "node", "label", "posexplode(cells) AS (slot, key)"
    ).selectExpr(
        "node",
        "xxhash64(label, key) AS cell",
        f"slot div {keys_per_table} AS hash_table",
        f"slot % {keys_per_table} = 0 AS home",
    )
    cell_sizes = assignments.groupBy("cell").agg(
        count("*").alias("n_rows"), count_if("home").alias("n_residents")
    )
    collisions = lookup_join(
        assignments,
        materialize(cell_sizes.filter("n_rows > 1 AND n_residents > 0")),
        ["cell"],
    )

    n_indexed_blocks, n_query_blocks = (
        ceil(col(size_col) / tile_side) for size_col in ("n_residents", "n_rows")
    )
    indexed_block, query_block = (
        pmod(xxhash64("node"), n) for n in (n_indexed_blocks, n_query_blocks)
    )
    query_tiles = transform(
        sequence(lit(0), n_indexed_blocks - 1), lambda block: array(block, query_block)
    )
    indexed_tiles = transform(
        sequence(lit(0), n_query_blocks - 1), lambda block: array(indexed_block, block)
    )
    tiles = when(col("home"), array_union(query_tiles, indexed_tiles)).otherwise(
        query_tiles
    )
    is_indexed = col("home") & (col("tile")[0] == indexed_block)
    is_query = col("tile")[1] == query_block
    tiled = collisions.withColumn("tile", explode(tiles))
    tiled = tiled.select(
        "node",
        "cell",
        "hash_table",
        "tile",
        is_indexed.alias("host"),
        is_query.alias("guest"),
    )

    enriched = tiled.join(
        nodes.select("node", "label", "n_rows", "embedding", "cells"), "node"
    )
    enriched = enriched.withColumn(
        "cells", expr(f"slice(cells, 1, int(hash_table + 1) * {keys_per_table})")
    )
    member = struct("node", "n_rows", "host", "guest", "embedding", "cells")
    grouped = repartition_without_coalescing(enriched, "cell", "tile").groupBy(
        "cell", "tile", "hash_table", "label", size("embedding")
    )
    return grouped.agg(sort_array(collect_list(member)).alias("members")).select(
        "hash_table", "members"
    )


def _verify_candidates(
    tiles: DataFrame, hashing: LatticeHash, min_cosine: float
) -> DataFrame:
    """Return ``(node, n_linked, anchor)``: each node's linked row count and component root per batch of tiles."""

    def verify_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        members = batch["members"].flatten()
        tile_sizes = batch["members"].value_lengths().to_numpy()
        tables = np.repeat(batch["hash_table"].to_numpy(), tile_sizes)
        similar_pairs = _find_similar_pairs(
            members, ragged.lengths_to_bounds(tile_sizes), min_cosine
        )
        indexed, queries = _deduplicate_pairs(
            *similar_pairs, members, tables, 1 + hashing.probes
        )

        nodes, node_indices = np.unique(
            members.field("node").to_numpy(), return_inverse=True
        )
        n_rows = members.field("n_rows").to_numpy()
        src = node_indices[indexed]
        dst = node_indices[queries]
        n_linked = np.bincount(src, n_rows[queries], len(nodes)) + np.bincount(
            dst, n_rows[indexed], len(nodes)
        )
        root_nodes, (leaves, roots) = nodes.copy(), to_star_edges(src, dst)
        root_nodes[leaves] = nodes[roots]
        return (
            nodes[n_linked > 0],
            n_linked[n_linked > 0].astype(np.int64),
            root_nodes[n_linked > 0],
        )

    return tasks.map_chunks(
        tiles, verify_batch, "node LONG, n_linked LONG, anchor LONG"
    )


def _find_similar_pairs(
    members: pa.StructArray, bounds: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return a 2 x n array of (indexed, query) positions for the pairs in each tile that reach ``min_cosine``."""
    values, starts = ragged.from_lists(members.field("embedding"))
    is_indexed, is_query = (
        members.field(role).to_numpy(zero_copy_only=False) for role in ("host", "guest")
    )
    pairs = []
    for start, stop in pairwise(bounds):
        vectors = _l2_normalize(
            values[starts[start] : starts[stop]].reshape(stop - start, -1)
        )
        indexed = np.flatnonzero(is_indexed[start:stop])
        queries = np.flatnonzero(is_query[start:stop])
        matches = np.nonzero(vectors[indexed] @ vectors[queries].T >= min_cosine)
        pairs.append(start + np.array([indexed[matches[0]], queries[matches[1]]]))
    return np.concatenate(pairs, axis=1)


def _deduplicate_pairs(
    indexed: np.ndarray,
    queries: np.ndarray,
    members: pa.StructArray,
    tables: np.ndarray,
    keys_per_table: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that already collided in an earlier hash table.

    If a pair collides in both directions, keep the direction where the indexed vector has the smaller node id.
    """
    node_ids, (keys, starts) = members.field("node").to_numpy(), ragged.from_lists(
        members.field("cells")
    )

    def probes_home_cell(
        sources: np.ndarray, targets: np.ndarray, table: np.ndarray
    ) -> np.ndarray:
        cells = keys[
            starts[:-1] + table * keys_per_table + np.arange(keys_per_table)[:, None]
        ]
        home_cells = cells[0][targets]
        return np.logical_or.reduce([probed[sources] == home_cells for probed in cells])

    for table in range(tables.max()):
        clamped_tables = np.minimum(table, tables)
        collided_earlier = (tables > table)[indexed] & (
            probes_home_cell(queries, indexed, clamped_tables)
            | probes_home_cell(indexed, queries, clamped_tables)
        )
        indexed = indexed[~collided_earlier]
        queries = queries[~collided_earlier]
    is_canonical = (node_ids[indexed] < node_ids[queries]) | ~probes_home_cell(
        indexed, queries, tables
    )
    return indexed[is_canonical], queries[is_canonical]
