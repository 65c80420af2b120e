import base64
import hashlib
import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import tokenizers

from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_multiset, make_df
from wordkin.llm import byte_bpe, huffman, queries, token_files
from wordkin.llm.tokenizing import Tokenizer
from wordkin.llm.words import WordCache

TEXT_FRAGMENTS = [
    *" \n\t\xa0\u2003\x85\x1c.,'!@-1é\u0301ΣΑ語\U0001f600\x00",
    " ",
    "  ",
    "'s",
    "'LL",
    "word",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = [
    "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 40))
    for seed in range(1500)
]


def load_reference_tokenizer(path) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(tokenizer: tokenizers.Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ranks_file(tokenizer_dir):
    return tokenizer_dir / "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def vocabulary(ranks_file) -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary.from_ranks_file(ranks_file)


@pytest.fixture(scope="module")
def by_ranks(ranks_file) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks_file.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test",
        pat_str=byte_bpe.PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.mark.parametrize(
    "name, prefix_space",
    [("byte_bpe_50k", False), ("word_bpe_49k", False), ("byte_bpe_50k", True)],
)
def test_per_word_tokenization_matches_reference_on_full_texts(
    tokenizer_dir, name, prefix_space
):
    reference = load_reference_tokenizer(tokenizer_dir / f"{name}.json")
    if prefix_space:
        reference.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
            add_prefix_space=True
        )
    tokenizer = Tokenizer(reference.to_str())
    assert tokenizer._splits_words != prefix_space
    for texts in (EDGE_CASE_TEXTS[:800], EDGE_CASE_TEXTS, [""]):
        ids, bounds = tokenizer.encode(pa.array(texts))
        assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == [
            reference_token_ids(reference, text) for text in texts
        ]


def test_word_cache_returns_correct_results_after_eviction():
    cache = WordCache(max_bytes=300)
    for start in range(0, 60, 5):
        words = pa.array(map(str, range(start, start + 9)), pa.large_string())
        assert (
            cache.look_up(words, lambda misses: misses).to_pylist()
            == words.cast(pa.large_binary()).to_pylist()
        )
        assert len(cache.words) <= 16


def test_round_trip_query_matches_tiktoken(spark, corpus_dir, sample_rows, by_ranks):
    def build_expected_report(text: str) -> tuple:
        ids = by_ranks.encode_ordinary(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )

    assert to_multiset(queries.byte_bpe_round_trip(spark, corpus_dir)) == to_multiset(
        (i, *build_expected_report(text)) for i, text in sample_rows
    )


def test_ids_and_offsets_match_tiktoken_on_edge_case_texts(spark, vocabulary, by_ranks):
    def build_expected_encoding(text: str) -> tuple:
        ids = by_ranks.encode_ordinary(text)
        byte_to_char = [
            i for i, character in enumerate(text) for _ in character.encode()
        ]
        bounds = [0, *itertools.accumulate(map(len, by_ranks.decode_tokens_bytes(ids)))]
        return (
            tuple(ids),
            tuple(byte_to_char[b] for b in bounds[:-1]),
            tuple(byte_to_char[b - 1] + 1 for b in bounds[1:]),
        )

    rows = [*enumerate(EDGE_CASE_TEXTS), *EDGE_CASE_ROWS]
    encoded = byte_bpe.encode(documents(spark, rows), vocabulary)
    actual = ((i, *map(tuple, arrays)) for i, *arrays in encoded.collect())
    assert to_multiset(actual) == to_multiset(
        (i, *build_expected_encoding(text or "")) for i, text in rows
    )
    assert to_multiset(byte_bpe.decode(encoded, vocabulary)) == to_multiset(
        (i, b"", text or "", b"") for i, text in rows
    )


def test_decode_returns_partial_utf8_bytes_separately(spark, vocabulary, by_ranks):
    ids = [
        by_ranks.encode_single_token(bytes([byte])) for byte in "a\U0001f600b".encode()
    ]
    rows = [
        (1, ids[:3]),
        (2, ids[3:]),
        (3, None),
        (4, [ids[0], None, -1, 10**10, ids[1], ids[0]]),
    ]
    actual = byte_bpe.decode(
        make_df(spark, rows, "doc_id BIGINT, ids ARRAY<BIGINT>"), vocabulary
    )
    expected_complete = [(3, b"", "", b""), (4, b"", "a" + "\ufffd" * 4 + "a", b"")]
    assert to_multiset(actual) == to_multiset(
        [(1, b"", "a", b"\xf0\x9f"), (2, b"\x98\x80", "b", b""), *expected_complete]
    )
    assert byte_bpe.round_trip(documents(spark, []), vocabulary).isEmpty()


@pytest.mark.parametrize("max_bits", [3, 4, 6])
def test_huffman_code_lengths_are_optimal_within_max_bits(max_bits):
    counts = np.array([21, 1, 8, 1, 55, 3, 2])
    candidates = itertools.combinations_with_replacement(
        range(1, max_bits + 1), len(counts)
    )
    min_cost = min(
        np.dot(candidate, np.sort(counts)[::-1])
        for candidate in candidates
        if sum(2.0**-n for n in candidate) <= 1
    )
    lengths = huffman.compute_code_lengths(counts, max_bits)
    assert (lengths @ counts, sum(2.0**-lengths)) == (
        min_cost,
        1,
    ) and lengths.max() <= max_bits
    with pytest.raises(ValueError, match="max_bits"):
        huffman.compute_code_lengths(counts, 2)


def test_huffman_codes_are_canonical():
    code = huffman.HuffmanCode(np.array([5, 6, 7, 9]), np.array([3, 1, 3, 2]))
    bits, checkpoints = code.encode(np.array([6, 9, 5, 7]), block_ids=2)
    assert (bits, checkpoints.tolist()) == (bytes([0b0_10_110_11, 0b1_0000000]), [0, 3])


@pytest.mark.parametrize("n_symbols", [1, 2, 3000])
def test_range_decoding_does_not_depend_on_preceding_blocks(n_symbols):
    ids = np.random.default_rng(6).zipf(1.3, 20_000) % n_symbols
    symbols, counts = np.unique(ids, return_counts=True)
    code = huffman.HuffmanCode(symbols, huffman.compute_code_lengths(counts, 12))
    bits, checkpoints = code.encode(ids, 64)
    for start, stop in [(0, len(ids)), (63, 65), (640, 704), (19_999, 20_000)]:
        n_prefix_bytes = checkpoints[start // 64] // 8
        masked_bits = bytes(int(n_prefix_bytes)) + bits[n_prefix_bytes:]
        assert np.array_equal(
            code.decode(masked_bits, checkpoints, 64, start, stop), ids[start:stop]
        )


def test_token_file_query_matches_reference_tokenizer(
    spark, corpus_dir, sample_rows, tokenizer_dir
):
    reference = load_reference_tokenizer(tokenizer_dir / "word_bpe_49k.json")
    start = 0
    expected = []
    for doc_id, text in sorted(sample_rows):
        ids = np.array([*reference_token_ids(reference, text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_multiset(queries.huffman_token_files(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_edge_case_rows_round_trip_in_order_across_multiple_files(
    spark, tokenizer_dir, tmp_path
):
    reference = load_reference_tokenizer(tokenizer_dir / "word_bpe_49k.json")
    path = str(tmp_path / "tokens")
    rows = EDGE_CASE_ROWS + [(i, generate_text(i)) for i in range(200, 0, -1)]
    token_files.write(
        documents(spark, rows),
        path,
        Tokenizer(reference.to_str()),
        end_id=70_000,
        file_ids=40_000,
    )
    actual = sorted(token_files.read(spark, path).collect(), key=lambda row: row.start)
    stored_tokens = (
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    )
    assert to_multiset(stored_tokens) == to_multiset(
        (i, *reference_token_ids(reference, text), 70_000) for i, text in rows
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *itertools.accumulate(row.n_tokens for row in actual[:-1]),
    ]
    file_sizes = [
        file.stat().st_size for file in tmp_path.glob("tokens/frames/*.parquet")
    ]
    assert len(file_sizes) > 2 and sum(file_sizes) < 1.5 * sum(
        row.n_tokens for row in actual
    )
    assert to_multiset(token_files.read(spark, path, range(50, 53))) == to_multiset(
        row for row in actual if row.doc_id in (50, 51, 52)
    )


def test_empty_input_writes_empty_token_files(spark, tokenizer_dir, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_dir / "word_bpe_49k.json")
    token_files.write(
        documents(spark, []), str(tmp_path / "tokens"), tokenizer, end_id=1
    )
    assert token_files.read(spark, str(tmp_path / "tokens")).isEmpty()
