import itertools
import zlib
from collections import defaultdict

import numpy as np

from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.llm.test_tokens import reference_token_ids, load_reference_tokenizer
from tests.support import to_multiset, make_df
from wordkin.llm import packing, queries
from wordkin.llm.bin_packing import UNASSIGNED, Island
from wordkin.llm.tokenizing import Tokenizer


def count_sequences(pieces, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for offsets, lengths in (zip(*sorted(sequence)) for sequence in sequences.values()):
        assert (
            list(offsets) == [0, *itertools.accumulate(lengths[:-1])]
            and sum(lengths) <= capacity
        )
    return len(sequences)


def test_query_matches_reference_pieces_and_packs_efficiently(
    spark, corpus_dir, sample_rows, tokenizer_dir
):
    reference = load_reference_tokenizer(tokenizer_dir / "byte_bpe_50k.json")
    expected = []
    for doc_id, text in sample_rows:
        ids = np.array([*reference_token_ids(reference, text), 2], "<u4")
        bounds = itertools.pairwise([0, *range(len(ids), 0, -1024)[::-1]])
        expected += [
            (doc_id, n, a, b - a, zlib.crc32(ids[a:b]))
            for n, (a, b) in enumerate(bounds)
        ]
    actual = queries.packed_pieces(spark, corpus_dir).collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(expected)
    assert (
        count_sequences(actual, 1024)
        <= 1.005 * sum(row.length for row in actual) / 1024
    )


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, tokenizer_dir):
    reference = load_reference_tokenizer(tokenizer_dir / "byte_bpe_50k.json")
    pieces = packing.split_into_pieces(
        documents(spark, EDGE_CASE_ROWS),
        Tokenizer(reference.to_str()),
        end_id=2,
        capacity=64,
    )
    sequences = packing.build_sequences(packing.pack(pieces, 64)).collect()
    packed_ids = np.concatenate([np.frombuffer(row.ids, "<u4") for row in sequences])
    assert sorted(packed_ids) == sorted(
        i
        for _, text in EDGE_CASE_ROWS
        for i in [*reference_token_ids(reference, text), 2]
    )
    assert all(len(row.ids) <= 4 * 64 and row.offsets[0] == 0 for row in sequences)


def test_multi_pool_packing_is_close_to_single_pool_with_skewed_lengths(spark):
    lengths = [
        *np.random.default_rng(1).integers(1, 70, 2000).tolist(),
        *[37] * 1000,
        100,
        100,
    ]
    df = make_df(
        spark, enumerate([*lengths, None, 0, 101]), "item BIGINT, length INT"
    ).selectExpr("*", "-1 AS offset")
    actual = packing.pack(
        df.repartition(3), 100, packing.EvolutionConfig(pool_size=500)
    ).collect()
    assert sorted(row.item for row in actual) == list(range(len(lengths) + 3))
    assert {row.length for row in actual if row.sequence_id is None} == {None, 0, 101}
    n_single_pool_bins = (
        Island(np.sort(lengths)[::-1], 100, np.random.default_rng(1))
        .evolve([], 4, 48)[0]
        .max()
        + 1
    )
    assert (
        count_sequences([row for row in actual if row.sequence_id is not None], 100)
        <= 1.005 * n_single_pool_bins
    )


def test_evolution_outperforms_initial_population_and_best_fit_decreasing():
    rng = np.random.default_rng(2)
    island = Island(np.sort(rng.integers(200, 600, 400))[::-1], 1024, rng)
    initial_population = island.founders(4)
    best = island.evolve(initial_population, 4, 200)[0]
    assert np.bincount(best, island.lengths).max() <= 1024 and np.bincount(best).all()
    assert island.cost(best) < min(map(island.cost, initial_population))
    assert best.max() < island.best_fit(np.full(400, UNASSIGNED)).max()


def test_crossover_injects_whole_bins_and_reinserts_displaced_items():
    island = Island(np.array([6, 5, 4, 3]), 10, np.random.default_rng(3))
    child = island.crossover(host=np.array([0, 1, 1, 0]), donor=np.array([0, 1, 0, 2]))
    assert child[0] == child[2] != child[1] == child[3]


def test_empty_input_returns_no_rows(spark):
    assert queries.build_packing_plan(documents(spark, [])).isEmpty()
