"""Finding and sanitising personal data and the words that give it away, in native expressions only.

E-mail addresses, IP addresses, card numbers and phone numbers are the protected entities. Removing one does little if
the words around it identify it. So, after Sanchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization" (2016), the corpus is asked how much each term t tells about each entity c:

    disclosure = PMI(c; t) / IC(c),  where  PMI = log(p(c, t) / (p(c) p(t)))  and  IC = -log p(c)

That is 1 if the term occurs only with the entity and 0 if the two are independent. A term that discloses too much is
generalised to its first letters, or removed if even those disclose too much. Probabilities are shares of all rows.

A null or empty text has no spans. Equal texts get equal results whatever their ids, and repeated rows each get theirs.
A disclosure right at the threshold counts. An entity that is in every row tells nothing and has no revealing terms.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    forall,
    inline,
    isnull,
    length,
    lit,
    log,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha1,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from wordkin.llm import documents, spans
from wordkin.llm.expressions import fields, let
from wordkin.llm.spans import Detector
from wordkin.operators.partitioning import lookup_join, salted_join
from wordkin.sources.scratch import materialize

# The lookbehinds and possessive loops change no match. They keep a very long run from taking quadratic time or from
# overflowing the stack.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, "[.]"), lambda part: part.try_cast("int") <= 255)


def _is_valid_card(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (1 + place % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    return length(_extract_digits(value)).between(16, 19) & (
        aggregate(terms, lit(0), lambda a, b: a + b) % 10 == 0
    )


def _is_valid_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


ENTITY_DETECTORS = (
    Detector("email", EMAIL_PATTERN, clues="@"),
    Detector("ip", IP_PATTERN, _is_valid_ipv4),
    Detector("card", CARD_PATTERN, _is_valid_card),
    Detector("phone", PHONE_PATTERN, _is_valid_phone, clues="+"),
)
TERM_DETECTOR = Detector("term", r"[\p{L}\p{M}\p{N}]+")

ENTITY_KINDS = tuple(detector.kind for detector in ENTITY_DETECTORS)
KINDS = (*ENTITY_KINDS, TERM_DETECTOR.kind)
REDACTION_PLACEHOLDER = "[REMOVED]"


@dataclass(frozen=True)
class Policy:
    """A term reveals an entity if its disclosure is at least ``max_disclosure`` and chance does not explain that.

    For that, they must share ``min_texts`` different texts, and so many that the odds of it are under one in the number
    of rows. A generalised term keeps ``stem_chars`` characters. Revealing terms are treated in the documents that
    mention the entity or, with ``everywhere``, in all documents.
    """

    max_disclosure: float = 0.9
    min_texts: int = 3
    stem_chars: int = 3
    everywhere: bool = False


def scan(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """``(doc_id, spans)`` for each row, in the order of ``KINDS``, then by start. Each span has a ``replacement``."""
    scanned = _detect_entities(docs, policy)
    ids = scanned.select("doc_id", "digest")
    found = lookup_join(
        ids.filter("digest IS NOT NULL"),
        _find_redaction_spans(docs, scanned, policy),
        ["digest"],
    )
    return found.select("doc_id", "spans").union(
        ids.filter("digest IS NULL").select("doc_id", array())
    )


def sanitise(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """All rows and columns, with the spans of ``scan`` replaced. Other texts stay as they are, even null."""
    findings = _find_redaction_spans(
        docs, _detect_entities(docs, policy), policy
    ).withColumnRenamed("digest", "key")
    return documents.replace_spans(
        docs,
        _digest(documents.text()).alias("key"),
        findings,
        lambda span: span["replacement"],
    )


def _digest(text: Column) -> Column:
    return unhex(sha1(text))


def _mask_term(term: Column, policy: Policy) -> Column:
    return concat(substring(term, 1, policy.stem_chars), lit("*"))


def _detect_entities(docs: DataFrame, policy: Policy) -> DataFrame:
    """``(doc_id, entities, text, digest)``, where the last two are null unless the text may need treatment."""

    def describe(text: Column, entities: Column) -> Column:
        kept = when((size(entities) > 0) | lit(policy.everywhere), text)
        return struct(
            entities.alias("entities"),
            kept.alias("text"),
            _digest(kept).alias("digest"),
        )

    found = let(
        documents.text(),
        lambda text: let(
            spans.find_all(text, ENTITY_DETECTORS), lambda own: describe(text, own)
        ),
    )
    return materialize(docs.select(documents.doc_id(), fields(found)))


def _extract_entity_mentions(texts: DataFrame, policy: Policy) -> DataFrame:
    """``(digest, entity, n_with_entity)`` for the entities that are in enough texts to have revealing terms.

    Entities that occur in exactly the same texts have the same statistics and become one, numbered by a hash of those
    texts. So a directory of thousands of addresses is not paired with each of its words thousands of times.
    """

    def spelling(span: Column) -> Column:
        value = when(
            span["kind"].isin("card", "phone"), _extract_digits(span["value"])
        ).otherwise(lower(span["value"]))
        return _digest(concat(span["kind"], value))

    named = texts.select(
        "digest", "n_copies", explode(array_distinct(transform("entities", spelling)))
    )
    named = named.withColumnRenamed("col", "spelling")
    entities = named.groupBy("spelling").agg(
        count("*").alias("n_rows"),
        F.sum("n_copies").alias("n_with_entity"),
        bit_xor(xxhash64("digest")).alias("entity"),
    )
    recurring = materialize(entities.filter(col("n_rows") >= policy.min_texts))
    mentions = lookup_join(named, recurring, ["spelling"])
    return materialize(mentions.select("digest", "entity", "n_with_entity").distinct())


def _find_revealing_terms(
    docs: DataFrame, mentioning: DataFrame, n_docs: int, policy: Policy
) -> DataFrame:
    """``(term, entity, replacement, n_rows)`` for the terms that disclose too much of an entity."""

    def with_stems(terms: Column) -> Column:
        return concat(
            terms,
            array_distinct(transform(terms, lambda term: _mask_term(term, policy))),
        )

    # One count serves both purposes: the rows without an entity stand for the corpus as a whole.
    corpus = docs.select(documents.text(), lit(1).alias("n_copies"))
    terms = array_distinct(
        regexp_extract_all(lower("text"), lit(TERM_DETECTOR.pattern), 0)
    )
    uses = corpus.unionByName(mentioning, allowMissingColumns=True)
    uses = uses.withColumn("term", explode(let(terms, with_stems)))
    counts = uses.groupBy("entity", "n_with_entity", "term").agg(
        F.sum("n_copies").alias("n"), count("*").alias("n_texts")
    )
    counts = materialize(counts.filter(col("n_texts") >= policy.min_texts))

    alone = counts.groupBy("term").agg(
        F.max(when(isnull("entity"), col("n"))).alias("n_with_term"),
        count("entity").alias("n_rows"),
    )
    information = log(n_docs / col("n_with_entity"))
    mutual = information + log(col("n") / col("n_with_term"))
    is_revealing = (mutual >= policy.max_disclosure * information) & (
        col("n_texts") * mutual > log(lit(n_docs))
    )
    pairs = salted_join(
        counts.filter("entity IS NOT NULL"),
        materialize(alone.filter("n_rows > 0")),
        ["term"],
    )
    risky = materialize(
        pairs.filter(is_revealing).select(
            "term", "entity", col("n_with_term").alias("n_rows")
        )
    )

    is_stem = col("term").endswith("*")
    stems = risky.filter(is_stem).select(
        col("term").alias("stem"), "entity", lit(REDACTION_PLACEHOLDER).alias("removal")
    )
    words = risky.filter(~is_stem).withColumn("stem", _mask_term(col("term"), policy))
    judged = words.join(stems, ["stem", "entity"], "left")
    return materialize(
        judged.select(
            "term", "entity", coalesce("removal", "stem").alias("replacement"), "n_rows"
        )
    )


def _find_redaction_spans(
    docs: DataFrame, scanned: DataFrame, policy: Policy
) -> DataFrame:
    """``(digest, n_rows, spans)`` for each distinct text that may need treatment."""
    firsts = (first(column).alias(column) for column in ("text", "entities"))
    texts = (
        scanned.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(*firsts, count("*").alias("n_copies"))
    )
    texts = materialize(texts)
    mentions = _extract_entity_mentions(texts, policy)
    mentioning = texts.join(mentions, "digest").select(
        "text", "n_copies", "entity", "n_with_entity"
    )
    revealing = _find_revealing_terms(docs, mentioning, scanned.count(), policy)

    words = texts.select("digest", inline(TERM_DETECTOR.find(col("text")))).withColumn(
        "term", lower("value")
    )
    hits = lookup_join(words, revealing, ["term"])
    if not policy.everywhere:
        hits = hits.join(mentions, ["digest", "entity"], "left_semi")
    strictest = max_by(
        "replacement", col("replacement") == REDACTION_PLACEHOLDER
    ).alias("replacement")
    hits = hits.groupBy("digest", "start", "end", "kind").agg(strictest)
    terms = hits.groupBy("digest").agg(
        collect_list(struct("start", "end", "kind", "replacement")).alias("terms")
    )

    def masked(span: Column) -> Column:
        return spans.select_span_fields(
            span, replacement=concat(lit("["), upper(span["kind"]), lit("]"))
        )

    entities = transform("entities", masked)
    outside = spans.drop_nested_spans(
        concat(entities, coalesce("terms", array())), ENTITY_KINDS
    )
    found = concat(
        entities, F.filter(outside, lambda span: span["kind"] == TERM_DETECTOR.kind)
    ).alias("spans")
    return materialize(
        texts.join(terms, "digest", "left").select(
            "digest", col("n_copies").alias("n_rows"), found
        )
    )
