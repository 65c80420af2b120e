"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

1. Deduplicate the fingerprints, so any number of exact copies costs the same as one document.
2. Split the distinct fingerprints into bounded-size shards, such that any two within the radius share a shard.
3. Build a BK-tree per shard and join the trees to blocks of probes, using a broadcast join if they are small enough.
4. Group the matching pairs into connected components.

The search finds every match. Null text is treated as empty, and a text with no words has fingerprint 0, which is
matched like any other. Every row gets a result, including duplicates. A component id is null only if all ids in the
component are null.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, size, sort_array

from wordkin.llm import bk_trees, documents, ragged, tasks
from wordkin.llm.components import to_star_edges, with_component_ids
from wordkin.operators.partitioning import (
    broadcast_if_small,
    repartition_without_coalescing,
    lookup_join,
    salted_join,
)
from wordkin.sources.scratch import materialize

HASH_SEED = 42
SHINGLE_WORDS = 3
RADIUS = 2
SHARD_SIZE = 1024
PROBES_PER_BLOCK = 256


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a signed long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with too few words forms a single shingle.
    """

    def hash_text(data: bytes | None) -> int:
        words = (data or b"").lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]

    def hash_batch(texts: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(hash_text, texts.cast(pa.large_binary()).to_pylist()), np.int64
        )

    return tasks.map_column(text, hash_batch, "long").alias("fingerprint")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, labelling each connected component by its smallest id.

    Fingerprints match if their Hamming distance is at most ``radius``. ``shard_size`` does not affect the result.
    """
    fingerprints = docs.select(
        documents.doc_id(), fingerprint(documents.text(), shingle_words)
    )
    return group_fingerprints(fingerprints, radius, shard_size)


def deduplicate(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates, preserving all columns.

    Duplicate rows are kept once. Distinct texts that share a group's smallest id are all kept.
    """
    key = documents.row_key()
    fingerprints = docs.select(
        key, documents.doc_id(), fingerprint(documents.text(), shingle_words)
    )
    grouped = group_fingerprints(fingerprints, radius).groupBy(
        "key", expr("doc_id <=> component_id AS is_first")
    )
    duplicate_keys = materialize(
        grouped.agg(count("*").alias("n_rows")).filter("NOT is_first OR n_rows > 1")
    )
    keyed_docs = documents.keyed(docs, key)
    unique_docs = lookup_join(keyed_docs, duplicate_keys, ["key"], "left_anti").select(
        "row.*"
    )
    if (repeated_canonical_keys := duplicate_keys.filter(col("is_first"))).isEmpty():
        return unique_docs
    return unique_docs.union(
        lookup_join(keyed_docs, repeated_canonical_keys, ["key"])
        .dropDuplicates(["key"])
        .select("row.*")
    )


def group_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Add ``component_id`` to a DataFrame with ``doc_id`` and non-null ``fingerprint`` columns."""
    if not 0 <= radius < shard_size.bit_length():
        raise ValueError(
            "the radius must not be negative, and a shard must hold at least 2**radius fingerprints"
        )
    fingerprints = materialize(fingerprints)
    nodes = fingerprints.groupBy(col("fingerprint").alias("node"))
    nodes = materialize(
        nodes.agg(F.min("doc_id").alias("first_id"), count("*").alias("n_rows"))
    )
    edges = _search_trees(
        _build_trees(_build_shards(nodes.select("node"), radius, shard_size)), radius
    )
    components = with_component_ids(nodes, edges).withColumnRenamed(
        "node", "fingerprint"
    )
    return salted_join(fingerprints, components, ["fingerprint"]).select(
        *fingerprints.columns, "component_id"
    )


def _build_shards(nodes: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Return ``(mask, bits, members)`` shards of 2 to ``shard_size`` fingerprints whose masked value is ``bits``.

    If the unmasked bits are split into ``radius + 1`` parts, two fingerprints within the radius must agree on at least
    one (pigeonhole principle). An oversized shard is therefore resharded once per part. This terminates because the
    number of unmasked bits bounds the shard size.
    """
    pending, masks, completed = nodes.withColumn("mask", lit(0).cast("long")), [0], []
    while masks:
        mask_map_sql = ", ".join(
            f"{mask}L, array({', '.join(f'{m}L' for m in _refine_mask(mask, radius + 1))})"
            for mask in masks
        )
        assigned = pending.selectExpr(
            "node", f"explode(map({mask_map_sql})[mask]) AS mask"
        )
        assigned = assigned.withColumn("bits", expr("node & mask"))
        sizes = assigned.groupBy("mask", "bits").agg(count("*").alias("n_rows"))
        oversized = materialize(sizes.filter(col("n_rows") > shard_size))
        if masks := oversized.select(collect_set("mask")).first()[0]:
            assigned = materialize(
                lookup_join(assigned, oversized, ["mask", "bits"], "left")
            )
            pending = assigned.filter("n_rows IS NOT NULL")
            assigned = assigned.filter("n_rows IS NULL")
        completed.append(assigned.select("mask", "bits", "node"))
    shards = reduce(DataFrame.union, completed).groupBy("mask", "bits")
    return shards.agg(sort_array(collect_set("node")).alias("members")).filter(
        size("members") > 1
    )


def _refine_mask(mask: int, n_parts: int) -> list[int]:
    """Split the unmasked bits into ``n_parts`` parts and return ``mask`` extended by each, as signed longs."""
    unmasked_bits = [
        bit
        for bit in (*(1 << shift for shift in range(63)), -1 << 63)
        if not mask & bit
    ]
    return [mask + sum(unmasked_bits[part::n_parts]) for part in range(n_parts)]


def _build_trees(shards: DataFrame) -> DataFrame:
    def build(chunk: pa.RecordBatch) -> tuple:
        members, bounds = ragged.from_lists(chunk["members"])
        values, edges = bk_trees.build(members, bounds)
        return (
            chunk["mask"],
            chunk["bits"],
            ragged.to_lists(values, bounds),
            ragged.to_lists(edges, bounds),
        )

    return materialize(
        tasks.map_chunks(
            shards, build, "mask LONG, bits LONG, members ARRAY<LONG>, edges ARRAY<INT>"
        )
    )


def _search_trees(trees: DataFrame, radius: int) -> DataFrame:
    """Return ``(src, dst)`` edges with the same connected components as all of a tree's pairs within the radius."""

    def search(chunks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in chunks:
            (values, bounds), (edges, _) = ragged.from_lists(
                chunk["members"]
            ), ragged.from_lists(chunk["edges"])
            probes, probe_bounds = ragged.from_lists(chunk["probes"])
            for src, dst in bk_trees.search(
                values, edges, bounds, probes, ragged.row_indices(probe_bounds), radius
            ):
                yield to_star_edges(src[src > dst], dst[src > dst])

    blocks = f"transform(sequence(1, size(members), {PROBES_PER_BLOCK}), i -> slice(members, i, {PROBES_PER_BLOCK}))"
    probes = repartition_without_coalescing(
        trees.selectExpr("mask", "bits", f"posexplode({blocks}) AS (block, probes)"),
        "mask",
        "bits",
        "block",
    )
    return tasks.map_partitions(
        probes.join(broadcast_if_small(trees), ["mask", "bits"]),
        search,
        "src LONG, dst LONG",
    )
