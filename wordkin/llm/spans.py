"""Finding and rewriting spans of text in native expressions.

A span is a struct of ``start``, ``end`` and ``kind``. Positions count code points from 0, and the end is exclusive.
The cost of everything here is close to linear in the length of the text, however many spans it has.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    concat,
    concat_ws,
    floor,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from wordkin.llm.expressions import let, prefix_scan

PAGE_CHARS = 512


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost matches of ``pattern`` that do not overlap, and keeps those whose text passes ``accepts``.

    If there are ``clues``, every match holds one of them, and a text that holds none is not searched.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None
    clues: Sequence[str] = ()

    def find(self, text: Column) -> Column:
        """The spans in order, each with its text in the further field ``value``."""
        if self.clues:
            text = when(
                reduce(operator.or_, map(text.contains, self.clues)), text
            ).otherwise("")

        def span(value: Column, end: Column) -> Column:
            return make_span_ending_at(end, self.kind, value)

        def locate(values: Column) -> Column:
            gaps = F.slice(split(text, self.pattern), 1, size(values))
            ends = prefix_scan(
                zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
                operator.add,
            )
            return when(size(values) > 0, zip_with(values, ends, span)).otherwise(
                array()
            )

        found = let(regexp_extract_all(text, lit(self.pattern), 0), locate)
        return (
            F.filter(found, lambda match: self.accepts(match["value"]))
            if self.accepts
            else found
        )


def make_span_ending_at(end: Column, kind: str, value: Column) -> Column:
    """The span whose text is ``value``, which it keeps in a further field."""
    start = end - length(value)
    return struct(
        start.alias("start"),
        end.alias("end"),
        lit(kind).alias("kind"),
        value.alias("value"),
    )


def find_all(text: Column, detectors: Sequence[Detector]) -> Column:
    """The spans of each detector in turn."""
    return concat(*(detector.find(text) for detector in detectors))


def select_span_fields(span: Column, **more: Column) -> Column:
    """A span without any further field but the given ones."""
    own = {name: span[name] for name in ("start", "end", "kind")}
    return struct(*(value.alias(name) for name, value in (own | more).items()))


def sort_spans_by(spans: Column, key: Callable[[Column], Sequence[Column]]) -> Column:
    return sort_array(
        transform(spans, lambda span: struct(struct(*key(span)), span.alias("span")))
    )["span"]


def drop_nested_spans(spans: Column, firm_kinds: Sequence[str]) -> Column:
    """The spans by start, without those that lie within another one, unless they are of the ``firm_kinds``."""

    def is_firm(span: Column) -> Column:
        return span["kind"].isin(*firm_kinds)

    def sweep(ordered: Column) -> Column:
        return let(
            _running_max_end(ordered),
            lambda reach: F.filter(
                ordered, lambda s, i: is_firm(s) | (s["end"] > reach[i])
            ),
        )

    return let(
        sort_spans_by(
            spans, lambda span: (span["start"], -span["end"], ~is_firm(span))
        ),
        sweep,
    )


def rewrite(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """The text with each span replaced. Spans that overlap are replaced together, by the first one's replacement."""

    def splice(pages: Column, ordered: Column, reach: Column) -> Column:
        # Finding a position in a string takes a scan from its start, so cut from short pages instead.
        def between(start: Column, end: Column) -> Column:
            first, last = (
                floor(position / PAGE_CHARS).cast("int") for position in (start, end)
            )
            covering = array_join(F.slice(pages, first + 1, last - first + 1), "")
            return covering.substr(start % PAGE_CHARS + 1, end - start)

        def up_to(span: Column, i: Column) -> Column:
            return when(
                span["start"] >= reach[i],
                concat(between(reach[i], span["start"]), replacement(span)),
            )

        return concat(
            array_join(transform(ordered, up_to), ""),
            between(array_max(reach), length(text)),
        )

    def with_pages(pages: Column) -> Column:
        longest_first = sort_spans_by(spans, lambda span: (span["start"], -span["end"]))
        return let(
            longest_first,
            lambda ordered: let(
                _running_max_end(ordered), lambda reach: splice(pages, ordered, reach)
            ),
        )

    paged = regexp_extract_all(text, lit(f"(?s).{{1,{PAGE_CHARS}}}+"), 0)
    return when(size(spans) > 0, let(paged, with_pages)).otherwise(text)


def format_spans(spans: Column) -> Column:
    """``kind:start:end`` for each span, joined by commas."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def _running_max_end(ordered: Column) -> Column:
    """At position ``i``, the greatest end among the first ``i`` spans."""
    return prefix_scan(concat(array(lit(0)), ordered["end"]), greatest)
