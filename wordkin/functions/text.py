"""Text cleaning and tokenization as native column expressions.

``words`` chains the steps in the order they are defined here. Each step operates on the whole string, which keeps the
chain within whole-stage codegen; the text is split into an array only at the end.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    translate,
    try_url_decode,
)

# Social media stop words that are removed in every language.
CUSTOM_STOP_WORDS = (
    "ll",
    "let",
    "followback",
    "follow",
    "yay",
    "http",
    "retweet",
    "rt",
)

# Prefix of a shortened t.co URL after punctuation is stripped.
SHORT_URL_PREFIX = "tco"

MIN_TERM_LENGTH = 2

# Patterns for URLs and Penn Treebank-style token boundaries.
LEADING_URL_PATTERN = r"^https?://[^ ]+"
URL_PATTERN = r"(?i)https?://[^\x01-\x20]*"
SEPARATOR_PATTERN = r"""[\x01-\x1F;@#$%&?!()\[\]{}<>"]|\.\.\.|--|[:,](?![0-9])"""
CLITIC_PATTERN = r"(n't|'(?:ll|re|ve|s|m|d))\b"
CONTRACTION_PATTERN = r"\b(?=(?:cannot|gonna|wanna|gotta|gimme|lemme)\b)(...)"


def combine_text(description: Column, text: Column) -> Column:
    """Join description and text with a space. A null description keeps the space, so the text never starts the string."""
    return concat(coalesce(description, lit("")), lit(" "), text)


def strip_non_ascii(text: Column) -> Column:
    return regexp_replace(text, r"[^\x01-\x7E]", "")


def strip_leading_link(text: Column) -> Column:
    return regexp_replace(text, LEADING_URL_PATTERN, "")


def strip_all_links(text: Column) -> Column:
    return regexp_replace(text, URL_PATTERN, "")


def separate_words(text: Column) -> Column:
    """Lowercase ASCII text and insert a space at every token boundary: ``Don't,go`` becomes ``do n't go``."""
    spaced = regexp_replace(lower(text), SEPARATOR_PATTERN, " ")
    return regexp_replace(
        regexp_replace(spaced, CLITIC_PATTERN, " $1"), CONTRACTION_PATTERN, "$1 "
    )


def strip_punctuation(text: Column) -> Column:
    """Remove punctuation remaining inside tokens: ``e-mail`` becomes ``email``."""
    return regexp_replace(text, r"\p{Punct}", "")


def split_on_spaces(text: Column) -> Column:
    return array_remove(split(text, " "), "")


def words(description: Column, text: Column, all_links: bool = False) -> Column:
    """Tokenize a post's description and text, in that order, into lowercase words.

    Only a URL at the start of the description is removed, unless ``all_links`` is set.
    """
    strip_links = strip_all_links if all_links else strip_leading_link
    cleaned = strip_links(strip_non_ascii(combine_text(description, text)))
    return split_on_spaces(strip_punctuation(separate_words(cleaned)))


def is_in_word_list(word: Column, word_list: Collection[str]) -> Column:
    return word.isin(sorted(word_list)) if word_list else lit(False)


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words, preserving the order and duplicates of the remaining tokens."""
    return F.filter(tokens, lambda word: ~is_in_word_list(word, stop_words))


def is_short_url_token(word: Column) -> Column:
    return word.startswith(SHORT_URL_PREFIX)


def is_too_short(word: Column) -> Column:
    return octet_length(word) < MIN_TERM_LENGTH


def ngrams(terms: Column, max_n: int) -> Column:
    """Return the unigrams, followed by all space-joined n-grams for n from 2 to ``max_n``."""

    def build_ngrams(n: int) -> Column:
        start_terms = F.slice(terms, 1, greatest(size(terms) - n + 1, lit(0)))
        return transform(
            start_terms,
            lambda _, i: concat_ws(" ", *(terms[i + offset] for offset in range(n))),
        )

    return concat(terms, *(build_ngrams(n) for n in range(2, max_n + 1)))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def percent_decode(path: Column) -> Column:
    """Decode ``%XX`` escapes in a path, preserving plus signs. A path with invalid escapes is returned unchanged."""
    return coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
