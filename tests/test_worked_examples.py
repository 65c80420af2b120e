"""Test reports and lookups on a small synthetic dataset against hand-computed results."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, to_multiset, make_edges_df, post
from wordkin.operators.indexes import build_paged_inverted_index
from wordkin.sources.corpus import TABLES

JULY = 1436000000000
AUGUST = 1439000000000
OCTOBER = 1444000000000
POST_ENTITIES = {
    "hashtags": [{"text": "Tea"}, {"text": "tea"}, {"text": ""}, None],
    "urls": [{"expanded_url": "http://A"}],
}

ROWS = {
    "posts": [
        post("1", "1", "the green tea pot x", "ana", time=JULY, entities=POST_ENTITIES),
        post(
            "2",
            "1",
            "green tea rt cake",
            "ana",
            time=AUGUST,
            in_reply_to_screen_name="bo",
        ),
        post("3", "1", "cake", "ana", time=OCTOBER),
        post(
            "4",
            "2",
            "tea cake",
            "bo",
            time=JULY,
            entities={"user_mentions": [{"screen_name": "ANA"}]},
        ),
        post("5", "10", "pot", "cy", time=JULY),
        post(
            "6",
            "10",
            "el the",
            "cy",
            lang="es",
            entities={"hashtags": [{"text": "TEA"}]},
        ),
        post("7", None, "nobody", "di"),
    ],
    "stop_words": [("the", "en"), ("el", "es")],
    "tagged_sentences": [
        (1, ["green", "pot", "pot"], ["JJ", "VB", "NN"], False),
        (2, ["tea"], ["DET"], True),
    ],
    "post_lines": [
        ("day.json", json.dumps(post("8", uid, "hi", name)))
        for uid, name in [("1", "ana"), ("1", "Ann"), ("9", "ana")]
    ],
    "vocab_lines": [
        ("day.json", line) for line in ("ana,tea", "ana,\\N", "bo,cake", "\\N,pot")
    ],
    "stored_user_vocab": [
        *[
            ("1", "tea|pot|cake||tea"),
            ("2", "cake|tea|all"),
            ("3", "pot|tea|all"),
            ("4", None),
        ],
        *((f"crowd{n}", "all") for n in range(49)),
    ],
    "stored_vocab_user": [("tea", "2|10|1|2"), ("pot", "10||2|3"), ("none", None)],
    "lookup_requests": [
        (1, None, "word", None, None, ["pot", "tea", None, "tea"]),
        (2, None, "word", None, None, ["tea", "tea"]),
        (3, None, "word", None, None, ["tea", "Pot", "none"]),
        (4, None, "pair", "1", "2", None),
        (5, None, "pair", "1", "1", None),
        (6, None, "pair", "4", "1", None),
        (7, None, "pair", "1", "unknown", None),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("tiny")
    for name, rows in ROWS.items():
        pq.write_table(
            make_arrow_table(rows, TABLES[name]), directory / f"{name}.parquet"
        )
    return str(directory)


def test_paged_index_assigns_pages_by_uid_md5_prefix(spark):
    # The MD5 digests of "a", "b" and "c" start with 0cc175b9, 92eb5ffe and 4a8a08f0.
    edges = make_edges_df(spark, {"a": {"tea", "pot"}, "b": {"tea"}, "c": {"tea"}})
    expected = [("pot", 0, 1, "a", 1), ("tea", 0, 2, "b|c", 2), ("tea", 1, 2, "a", 1)]
    assert to_multiset(build_paged_inverted_index(edges, page_size=2)) == to_multiset(
        expected
    )
