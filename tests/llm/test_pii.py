"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import to_multiset
from wordkin.llm import pii, queries


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


ENTITY_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_entities(text: str | None) -> list[tuple]:
    candidates = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in ENTITY_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (*match.span(), kind)
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


def test_query_matches_reference_regexes_without_extra_entities(
    spark, corpus_dir, sample_rows
):
    def build_expected_report(text: str) -> tuple:
        spans = expected_entities(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        counts = (sum(span[2] == kind for span in spans) for kind in ENTITY_RULES)
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    rows = queries.personal_data_spans(spark, corpus_dir).collect()
    actual = ((*row[:6], row.spans.partition(",term:")[0]) for row in rows)
    assert to_multiset(actual) == to_multiset(
        (i, *build_expected_report(text)) for i, text in sample_rows
    )


def test_detects_entities_in_random_edge_case_and_long_texts(spark):
    rng = random.Random(9)
    fragments = [
        "a",
        "_",
        "@b",
        ".c",
        ".",
        ".0255",
        "256.",
        "1.",
        "4111 1111",
        "-1111",
        "+1 ",
        "(55)",
        " ",
        "\U0001f600",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=50))) for i in range(400)
    ] + EDGE_CASE_ROWS
    rows += [
        (401, "a@b.c_d@e.f"),
        (402, "4111-1111-1111-1111 x " + "0" * 30 + "1.2.3.4"),
        (403, "a@b" + ".c" * 50_000),
    ]
    pathological_rows = [(404, "1" * 300_000 + " @"), (405, "1 " * 100_000)]
    actual = pii.scan(documents(spark, rows + pathological_rows)).collect()
    entities = (
        (i, *(tuple(s[:3]) for s in spans if s.kind != "term")) for i, spans in actual
    )
    assert to_multiset(entities) == to_multiset(
        [*((i, *expected_entities(text)) for i, text in rows), (404,), (405,)]
    )


@pytest.mark.parametrize(
    "everywhere, bystander", [(False, "Zyxville again"), (True, "[REMOVED] again")]
)
def test_quasi_identifiers_are_generalised_or_removed(
    spark, no_broadcasts, everywhere, bystander
):
    expected_texts = {
        f"the Harbourmaster of Zyxville, n{i}: Ana@mail.example": "" for i in range(9)
    }
    expected_texts = {
        text: f"the har* of [REMOVED], n{i}: [EMAIL]"
        for i, text in enumerate(expected_texts)
    }
    expected_texts |= {
        "Zyxville again": bystander,
        "copies prove nothing +1 555 010 0199": "copies prove nothing [PHONE]",
    }
    texts = [*expected_texts, *["copies prove nothing +1 555 010 0199"] * 4, None]
    rows = list(enumerate(texts + [f"the harvest of year {i}" for i in range(80)]))
    docs = documents(spark, rows)
    sanitised = pii.sanitise(docs, pii.Policy(everywhere=everywhere))
    assert sanitised.dtypes == docs.dtypes
    assert to_multiset(sanitised.select("doc_id", "text")) == to_multiset(
        (i, expected_texts.get(text, text)) for i, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert pii.scan(documents(spark, [])).isEmpty()
