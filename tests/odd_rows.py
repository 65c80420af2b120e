"""Synthetic edge-case rows added to the input tables. Some are intentionally malformed."""

import json
from datetime import datetime

from tests.support import SAMPLE_LINES, SAMPLE_POSTS, post

NOON = datetime(2015, 10, 2, 12)

POSTS = [
    *SAMPLE_POSTS,
    *SAMPLE_POSTS[:2],
    {},
    post(None, None, "nobody wrote this"),
    post("110", "07", "", "a,b"),
    post("110", "7", None, "\\N", "only a description"),
    post(
        "111",
        "7",
        "cannot've gonna_go I'D:5,6....---x\ty\x00z\x7fq İ",
        "\\N",
        "HTTP://kept http://gone",
    ),
    post(
        "112",
        "8",
        " ".join(f"long{n % 150}" for n in range(4000)),
        "line\nbreak",
        time=2**63 - 1,
    ),
    post("113", "8", "too late", time=2**63),
    post(
        "114",
        "9",
        "signed",
        time="+5",
        entities={"hashtags": [None, {"text": ""}, {"text": "ÉTÉ Sun"}]},
    ),
    post("115", "9", "a \U0001f600", "tie"),
    post("116", "9", "a ～", "tie"),
]

LINES = [
    *SAMPLE_LINES,
    *map(json.dumps, POSTS[len(SAMPLE_POSTS) :]),
    "",
    " \t ",
    f"[{SAMPLE_LINES[0]}]",
    SAMPLE_LINES[0] + SAMPLE_LINES[1],
    SAMPLE_LINES[0] + " and more",
    '{"id":"5","id_str":120,"lang":"en","text":true,"user":"nobody","entities":{"urls":7}}',
    '{"delete":{"status":{"id_str":101}}}',
    '{"delete":{"status":{"id_str":"103"}}}',
]

VOCAB_LINES = [
    "ana,coffee|spark",
    "ana,tea||tea",
    "bo,tea,extra",
    "cy",
    "di,\\N",
    "\\N,tea",
    '"zed,tea',
    "ed,",
    "",
]

TABLES = {
    "posts": POSTS,
    "post_lines": [("odd.json", line) for line in LINES],
    "feed_messages": [
        *(
            (i, NOON, (179.9, -179.9, 180.0)[i % 3], 10.0, line)
            for i, line in enumerate(LINES)
        ),
        (100, NOON, float("nan"), 0.0, SAMPLE_LINES[0]),
        (
            101,
            datetime(2015, 10, 2, 6),
            0.0,
            None,
            json.dumps(post("130", "10", "six hours ago"), indent=2),
        ),
        (102, NOON, 0.0, 0.0, None),
    ],
    "vocab_lines": [("odd.json", line) for line in VOCAB_LINES],
    "stored_user_vocab": [
        ("1", "tea|tea||Tea"),
        ("2", "tea|Tea"),
        ("10", "Tea|tea"),
        ("3", None),
        ("07", "|"),
    ],
    "stored_vocab_user": [("tea", "2|10||2|ghost"), ("Tea", None), ("coffee", "")],
    "lookup_requests": [
        (1, NOON, "user", "1", None, None),
        (2, NOON, "user", "7", None, None),
        (3, NOON, "user", "3", None, None),
        (4, NOON, "user", "10", None, None),
        (5, NOON.replace(microsecond=1), "user", "10", None, None),
        (6, NOON, "word", None, None, ["tea", None, "tea", "Tea"]),
        (7, NOON, "word", None, None, []),
        (8, NOON, "pair", "1", "1", None),
        (9, NOON, "pair", "1", "3", None),
        (10, NOON, "match", "1", None, None),
        (11, NOON, "User", "1", None, None),
    ],
    "tagged_sentences": [
        (1, [], [], False),
        (2, ["coffee", None, "hike", "joy"], ["JJ", "NN", None], False),
        (3, ["coffee"], ["NN", "NN"], False),
        (4, ["coffee", None, "hike", "joy"], None, True),
    ],
}
