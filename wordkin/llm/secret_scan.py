"""Finding and redacting credentials, including those that come in several parts, in native expressions only.

Some spans are secrets beyond doubt and are always reported. Others are weak on their own: a user name, a short or
random-looking value, an address. They are reported only when an interval join finds a complementary part close by in
the same scope: a secret for an identifier or an endpoint, and one of those for a secret. A scope ends at a blank line,
a ``[section]`` header or a ``---`` rule. A URL that holds a login counts as its three parts: user, password and host.

A null or empty text has no spans. Every row is scanned by itself, also a repeated one or one with a null or reused id.
Spans of different kinds may overlap, and those with the same start follow the order of ``KINDS``.
"""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    expr,
    first,
    flatten,
    floor,
    inline,
    length,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from wordkin.llm import documents, spans
from wordkin.llm.expressions import let, prefix_scan
from wordkin.llm.spans import Detector
from wordkin.operators.partitioning import lookup_join, hint_shuffle_join
from wordkin.sources.scratch import materialize

MAX_GAP = 200
REDACTION_PLACEHOLDER = "[REDACTED]"

ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
SECRET_NAME_PATTERN = r"password|passwd|secret|token|api_?key"
WEAK_SECRET_NAME_PATTERN = (
    r"pass(?:word|wd|phrase)?|pwd|pin|secret|token|(?:api|access|secret)?key|auth"
)
IDENTIFIER_NAME_PATTERN = (
    r"user(?:_?name|_?id)?|login|uid|(?:client|app|account|access_?key)_?(?:s?id|name)"
)
ENDPOINT_NAME_PATTERN = r"host(?:name)?|server|endpoint"
URL_PATTERN = r"""(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]*+://[^\s"'<>]++"""
# The password ends at the last @ before the path.
URL_CREDENTIALS_PATTERN = r"\A[^/]++//([^:/?#]*+):([^/?#]+)@([^/?#@]\S*+)"


def _make_assignment_detector(kind: str, name: str) -> Detector:
    return Detector(
        kind,
        rf"""(?i)(?<![a-z])(?:{name}){ASSIGNMENT_PATTERN}[^\s"',;]++""",
        clues=":=",
    )


def _has_long_value(assignment: Column) -> Column:
    return assignment.rlike(r"""^[^:=]++[:=]\x20*+["']?+.{6}""")


def _has_mixed_case_and_digit(value: Column) -> Column:
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")


STRONG_DETECTORS = (
    Detector(
        "assign",
        rf"(?i)(?:{SECRET_NAME_PATTERN}){ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]++",
        _has_long_value,
        clues=":=",
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}+", clues=["AKIA"]),
    Detector("hex", r"[0-9a-f]{24,}+"),
)
WEAK_DETECTORS = (
    _make_assignment_detector("identifier", IDENTIFIER_NAME_PATTERN),
    _make_assignment_detector("secret", WEAK_SECRET_NAME_PATTERN),
    Detector(
        "secret",
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+=*+",
        _has_mixed_case_and_digit,
        clues="0123456789",
    ),
    _make_assignment_detector("endpoint", ENDPOINT_NAME_PATTERN),
)
URL_DETECTOR = Detector("endpoint", URL_PATTERN, clues=["://"])
SCOPE_END_DETECTOR = Detector("scope_end", r"\n(?=[\x20\t\r]*+\n|\[|---)")

STRONG_KINDS = tuple(detector.kind for detector in STRONG_DETECTORS)
KINDS = (*STRONG_KINDS, "identifier", "secret", "endpoint")
SECRET_KINDS = ("assign", "hex", "secret")


def scan(docs: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """``(doc_id, spans)`` for each row, by start. Parts link if at most ``max_gap`` characters lie between them."""
    return _select_reportable_spans(_extract_candidate_spans(docs), max_gap).select(
        "key.doc_id", "spans"
    )


def redact(
    docs: DataFrame, max_gap: int = MAX_GAP, placeholder: str = REDACTION_PLACEHOLDER
) -> DataFrame:
    """All rows and columns, with ``placeholder`` for what ``scan`` reports. Other texts stay as they are, even null."""
    reported = _select_reportable_spans(
        _extract_candidate_spans(docs).filter(size("parts") > 0), max_gap
    ).filter(size("spans") > 0)
    findings = reported.groupBy("key").agg(
        first("spans").alias("spans"), count("*").alias("n_rows")
    )
    return documents.replace_spans(
        docs, documents.row_key(), materialize(findings), lambda _: lit(placeholder)
    )


def _is_weak(part: Column) -> Column:
    return ~part["kind"].isin(*STRONG_KINDS)


def _extract_url_spans(address: Column) -> Column:
    """The span of a URL, or those of its user, password and host if it has the form ``scheme://user:password@host``."""
    parts, end = [], address["end"]
    for group, kind in ((3, "endpoint"), (2, "secret"), (1, "identifier")):
        value = regexp_extract(address["value"], URL_CREDENTIALS_PATTERN, group)
        parts.append(spans.make_span_ending_at(end, kind, value))
        end = end - length(value) - 1
    present = F.filter(array(*parts), lambda part: part["value"] != "")
    return when(address["value"].rlike(URL_CREDENTIALS_PATTERN), present).otherwise(
        array(address)
    )


def _extract_candidate_spans(docs: DataFrame) -> DataFrame:
    """``(key, parts)``: all firm spans and the weak ones that lie within no other, each with its scope's number."""

    def numbered(ordered: Column) -> Column:
        scopes = prefix_scan(
            transform(
                ordered, lambda s: (s["kind"] == SCOPE_END_DETECTOR.kind).cast("int")
            ),
            operator.add,
        )
        scoped = zip_with(
            ordered,
            scopes,
            lambda span, scope: spans.select_span_fields(span, scope=scope),
        )
        return F.filter(scoped, lambda span: span["kind"] != SCOPE_END_DETECTOR.kind)

    def of_text(text: Column) -> Column:
        def with_scopes(found: Column) -> Column:
            ends = when(
                exists(found, _is_weak), SCOPE_END_DETECTOR.find(text)
            ).otherwise(array())
            return let(sort_array(concat(found, ends)), numbered)

        addresses = flatten(transform(URL_DETECTOR.find(text), _extract_url_spans))
        return let(
            spans.drop_nested_spans(
                concat(
                    spans.find_all(text, STRONG_DETECTORS + WEAK_DETECTORS), addresses
                ),
                STRONG_KINDS,
            ),
            with_scopes,
        )

    return materialize(
        docs.select(documents.row_key(), let(documents.text(), of_text).alias("parts"))
    )


def _find_paired_weak_spans(parts: DataFrame, max_gap: int) -> DataFrame:
    """``(key, n_rows, linked)``: the weak parts that have a complementary part within reach.

    The join is keyed on stretches of the text as well, so a part meets only its neighbours, however long the scope.
    """
    doubtful = parts.filter(exists("parts", _is_weak) & (size("parts") > 1))
    distinct = doubtful.groupBy("key").agg(
        first("parts").alias("parts"), count("*").alias("n_rows")
    )
    each = distinct.select("key", "n_rows", inline("parts"))
    each = each.withColumn("is_secret", col("kind").isin(*SECRET_KINDS))

    def in_stretches(rows: DataFrame, *positions: Column) -> DataFrame:
        stretches = array_distinct(
            array(*(floor(position / (max_gap + 1)) for position in positions))
        )
        return rows.withColumn("stretch", explode(stretches))

    start, end = col("start"), col("end")
    weak = in_stretches(
        each.filter(~col("kind").isin(*STRONG_KINDS)), start, end
    ).alias("weak")
    other = in_stretches(each, start - max_gap, start, end, end + max_gap).alias(
        "other"
    )
    completes = expr(
        "weak.key = other.key AND weak.scope = other.scope AND weak.stretch = other.stretch "
        "AND weak.is_secret != other.is_secret "
        f"AND greatest(weak.start - other.end, other.start - weak.end) BETWEEN 0 AND {max_gap}"
    )
    confirmed = weak.join(hint_shuffle_join(other), completes, "left_semi").groupBy(
        "key", "n_rows"
    )
    return materialize(
        confirmed.agg(collect_set(struct("start", "end", "kind")).alias("linked"))
    )


def _select_reportable_spans(parts: DataFrame, max_gap: int) -> DataFrame:
    firm = transform(
        F.filter("parts", lambda part: ~_is_weak(part)),
        lambda part: spans.select_span_fields(part),
    )
    found = concat(firm, coalesce("linked", array()))
    ordered = spans.sort_spans_by(
        found,
        lambda span: (span["start"], array_position(lit(list(KINDS)), span["kind"])),
    )
    return lookup_join(
        parts, _find_paired_weak_spans(parts, max_gap), ["key"], "left"
    ).select("key", ordered.alias("spans"))
