import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    expected_component_ids,
)
from tests.support import to_multiset, make_df
from wordkin.llm import bk_trees, queries, simhash


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def expected_groups(ids: list, fingerprints: list[int], radius: int = 2) -> list[tuple]:
    pairs = itertools.combinations(enumerate(fingerprints), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= radius]
    return list(zip(ids, fingerprints, expected_component_ids(ids, edges)))


def collect_unsigned_fingerprints(df) -> list[tuple]:
    return [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in df.collect()
    ]


def test_query_matches_brute_force(spark, corpus_dir, sample_rows):
    expected = expected_groups(
        [row[0] for row in sample_rows],
        [reference_simhash(row[1]) for row in sample_rows],
    )
    assert to_multiset(queries.simhash_groups(spark, corpus_dir)) == to_multiset(
        (i, f"{f:016x}", c) for i, f, c in expected
    )


def test_edge_case_rows_match_brute_force(spark):
    expected = expected_groups(
        [row[0] for row in EDGE_CASE_ROWS],
        [reference_simhash(row[1]) for row in EDGE_CASE_ROWS],
    )
    assert to_multiset(
        collect_unsigned_fingerprints(
            simhash.near_duplicates(documents(spark, EDGE_CASE_ROWS))
        )
    ) == to_multiset(expected)


def test_splitting_oversized_shards_preserves_connected_components(
    spark, no_broadcasts
):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(3, 5)))
        for _ in range(500)
    ]
    chain = [2**length - 1 for length in range(0, 65, 2)]
    fingerprints = cluster + chain + [centre] * 200
    ids = rng.sample(range(10_000), len(fingerprints))
    signed_rows = [(i, f - (f >> 63 << 64)) for i, f in zip(ids, fingerprints)]
    actual = simhash.group_fingerprints(
        make_df(spark, signed_rows, "doc_id BIGINT, fingerprint BIGINT"), shard_size=16
    )
    assert to_multiset(collect_unsigned_fingerprints(actual)) == to_multiset(
        expected_groups(ids, fingerprints)
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_returns_exactly_the_values_within_radius(radius):
    rng = np.random.default_rng(2)
    shards = [np.unique(rng.integers(-300, 300, size)) for size in (1, 200, 7)]
    bounds = np.cumsum([0, *map(len, shards)])
    probes = rng.integers(-300, 300, 90)
    values, edges = bk_trees.build(np.concatenate(shards), bounds)
    actual = bk_trees.search(values, edges, bounds, probes, np.arange(90) % 3, radius)
    expected = [
        (p, v)
        for i, p in enumerate(probes)
        for v in shards[i % 3]
        if (int(p ^ v) % 2**64).bit_count() <= radius
    ]
    assert to_multiset(pair for hits in actual for pair in zip(*hits)) == to_multiset(
        expected
    )


def test_bk_tree_children_are_keyed_by_distance_to_parent():
    values, edges = bk_trees.build(
        np.array([0b0000, 0b0111, 0b0001, 0b0010]), np.array([0, 4])
    )
    assert values.tolist() == [0b0000, 0b0001, 0b0111, 0b0010]
    assert [divmod(edge, bk_trees.FAN_OUT) for edge in edges[1:]] == [
        (0, 1),
        (0, 3),
        (1, 2),
    ]


def test_deduplicate_keeps_one_row_per_group(spark):
    text = generate_text(3, 4000)
    rows = [
        (5, text),
        (5, text),
        (7, text + " more"),
        (6, text.title()),
        (8, generate_text(4)),
        (9, None),
        (None, ""),
    ]
    docs = documents(spark, rows)
    deduplicated = simhash.deduplicate(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset([(5,), (8,), (9,)])


def test_empty_input_returns_no_rows(spark):
    assert simhash.deduplicate(documents(spark, [])).isEmpty()
