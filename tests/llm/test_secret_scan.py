"""Tests for secret detection and redaction. All credentials are fake."""

import hashlib
import random
import re

from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import to_multiset
from wordkin.llm import queries, secret_scan

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_ID = "AKIA" + "EXAMPLE0" * 2
RANDOM_KEY = "madeUpKey0123456789madeUpKey"
HEX = "0123456789abcdef" * 2


def expected_strong_spans(text: str | None) -> list[tuple]:
    text = text or ""
    spans = [
        (m.start(), m.end(), "assign")
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        (*m.span(), "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[0])


def test_query_matches_reference_regexes(spark, corpus_dir, sample_rows):
    def build_expected_report(text: str) -> tuple:
        spans = expected_strong_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = (
            sum(span[2] == kind for span in spans) for kind in secret_scan.STRONG_KINDS
        )
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    assert to_multiset(queries.secret_spans(spark, corpus_dir)) == to_multiset(
        (i, *build_expected_report(text)) for i, text in sample_rows
    )


def test_detects_strong_spans_in_random_edge_case_and_long_texts(spark):
    rng = random.Random(5)
    fragments = [
        "token",
        "API_key",
        "PassWd",
        "abc",
        "AKIA",
        "A1" * 4,
        "f0" * 6,
        *"=: \"'\U0001f600\n",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=60))) for i in range(400)
    ] + EDGE_CASE_ROWS
    rows += [
        (401, "token: token: abcdefg"),
        (402, "f" * 300_000),
        (403, f"é {HEX} " * 20_000),
    ]
    rows += [(404, "to\N{KELVIN SIGN}en=abcdef")]
    actual = secret_scan.scan(documents(spark, rows)).collect()
    strong_spans = (
        (i, *(tuple(s) for s in spans if s.kind in secret_scan.STRONG_KINDS))
        for i, spans in actual
    )
    assert to_multiset(strong_spans) == to_multiset(
        (i, *expected_strong_spans(text)) for i, text in rows
    )


def test_weak_spans_are_reported_only_near_a_complementary_span(spark, no_broadcasts):
    expected = {
        RANDOM_KEY: [],
        f"{ACCESS_ID} {RANDOM_KEY}": ["access", "secret"],
        "db_user=ana\npwd=x1\nhost: db.example": ["identifier", "secret", "endpoint"],
        "user=ana host=db.example": [],
        f"pwd=x1 {RANDOM_KEY}": [],
        "user=ana\n \npwd=x1": [],
        "[one]\nuser=ana\n[two]\npwd=x1": [],
        "user=ana" + " " * 200 + "pwd=x1": ["identifier", "secret"],
        "user=ana" + " " * 201 + "pwd=x1": [],
        f"https://files.example/{RANDOM_KEY}": [],
        f"{HEX * 40} at https://api.example/v1": ["hex", "endpoint"],
        "login: bo password=abcdef!rest": ["identifier", "assign", "secret"],
        "postgres://ana:x1@db.example:5432/shop": ["identifier", "secret", "endpoint"],
        "redis://:x1@cache.example": ["secret", "endpoint"],
        f"https://ana:{HEX}@git.example": ["identifier", "hex", "endpoint"],
        "ssh://ana@git.example:22/x https://web.example:8080/to/bo@mail.example ftp://ana:@files.example": [],
    }
    rows = [*enumerate(expected), (2, "user=ana"), (1, f"{ACCESS_ID} {RANDOM_KEY}")]
    actual = secret_scan.scan(documents(spark, rows)).collect()
    assert to_multiset(
        (i, *(s.kind for s in spans)) for i, spans in actual
    ) == to_multiset((i, *expected.get(t, [])) for i, t in rows)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected_texts = {
        f'\U0001f600 token = "{HEX}" é': '\U0001f600 [REDACTED]" é',
        "user=ana; pwd=x1": "[REDACTED]; [REDACTED]",
        "amqp://ana@mail.example:\U0001f600:p@ss@queue.example/a@b ok": "amqp://[REDACTED]:[REDACTED]@[REDACTED] ok",
        f"{'é' * 700}\n{HEX} " * 300: f"{'é' * 700}\n[REDACTED] " * 300,
    }
    rows = [*enumerate(expected_texts), *EDGE_CASE_ROWS]
    docs = documents(spark, rows)
    redacted = secret_scan.redact(docs)
    assert redacted.dtypes == docs.dtypes
    assert to_multiset(redacted.select("doc_id", "text")) == to_multiset(
        (i, expected_texts.get(text, text)) for i, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert secret_scan.scan(documents(spark, [])).isEmpty()
