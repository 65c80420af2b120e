"""A part-of-speech tagger: a trigram hidden Markov model with suffix backoff for unseen words.

Training consists of two aggregations. Word and suffix counts stay in a table that is joined to the tokens; only the
tag trigrams, whose number depends on the tag set alone, are serialized with the decoding tasks.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from wordkin.models.word_classes import DEFAULT_TAG, explode_labelled_tokens
from wordkin.operators.partitioning import hint_shuffle_join, splittable

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TAGS = 100
MAX_SUFFIX_LENGTH = 3
WHOLE_WORD_LEVEL = MAX_SUFFIX_LENGTH + 1
SENTENCE_BOUNDARY = "<edge>"

# Smoothing pseudo-counts: the weight given to the lower-order estimate for each kind of count.
SUFFIX_PRIOR = 6.0
WORD_PRIOR = 0.7
BIGRAM_PRIOR = 2.0
TRIGRAM_PRIOR = 20.0


@dataclass(frozen=True)
class Tagger:
    """``evidence`` holds ``(level, cue, tag, n)`` for suffixes and words, ``trigrams`` ``(tag1, tag2, tag3, n)``."""

    evidence: DataFrame
    trigrams: DataFrame


def train_tagger(sentences: DataFrame) -> Tagger:
    """Train on ``(tokens, tags)`` rows. Suffix counts include each word once, as unseen words resemble rare ones."""
    counts = (
        explode_labelled_tokens(sentences)
        .groupBy("token", "tag")
        .agg(count("*").alias("n"))
    )
    features = _with_suffix_features(
        counts.selectExpr("*", "n / sum(n) OVER (PARTITION BY token) AS share")
    )
    evidence = features.groupBy("level", "cue", "tag").agg(
        expr(f"sum(if(level = {WHOLE_WORD_LEVEL}, n, share)) AS n")
    )

    boundary = f"array('{SENTENCE_BOUNDARY}')"
    labels = "transform(tokens, (token, i) -> if(token IS NULL, NULL, get(tags, i)))"
    trigrams = (
        sentences.selectExpr(
            f"concat({boundary}, {boundary}, {labels}, {boundary}) AS path"
        )
        .selectExpr("path", "explode(sequence(2, size(path) - 1)) AS i")
        .selectExpr("path[i - 2] AS tag1", "path[i - 1] AS tag2", "path[i] AS tag3")
        .dropna()
    )
    return Tagger(
        evidence, trigrams.groupBy(trigrams.columns).agg(count("*").alias("n"))
    )


def tag_sentences(tagger: Tagger, sentences: DataFrame) -> DataFrame:
    """Return ``(sentence_id, token_no, token, tag)`` for each token of the ``(sentence_id, tokens)`` rows."""
    tokens = (
        sentences.selectExpr("sentence_id", "posexplode(tokens) AS (pos, token)")
        .where("token IS NOT NULL")
        .selectExpr("sentence_id", "pos + 1 AS token_no", "token")
    )
    tags = sorted(
        row.tag
        for row in tagger.evidence.where("level = 0")
        .select("tag")
        .limit(MAX_TAGS + 1)
        .collect()
    )
    if len(tags) > MAX_TAGS:
        raise ValueError(f"the training sentences use over {MAX_TAGS} different tags")
    if not tags:
        return tokens.withColumn("tag", lit(DEFAULT_TAG))
    transitions, prior = _estimate_transitions(tagger.trigrams, tags)

    @pandas_udf("ARRAY<STRING>")
    def decode(tag_probs: pd.Series) -> pd.Series:
        decoded = pd.Series(index=tag_probs.index, dtype=object)
        for _, length_group in tag_probs.groupby(tag_probs.map(len)):
            likelihoods = (
                np.stack(length_group).reshape(len(length_group), -1, len(tags)) / prior
            )
            predicted_tags = np.array(tags, dtype=object)[
                _decode_tags(likelihoods, transitions)
            ]
            decoded.update(pd.Series(list(predicted_tags), index=length_group.index))
        return decoded

    return (
        hint_shuffle_join(tokens)
        .join(
            splittable(
                _estimate_tag_probabilities(
                    tagger.evidence, tokens.select("token").distinct(), tags
                )
            ),
            "token",
        )
        .groupBy("sentence_id")
        .agg(
            sort_array(collect_list(struct("token_no", "token", "belief"))).alias(
                "words"
            )
        )
        .withColumn("tag", decode(flatten("words.belief")))
        .selectExpr(
            "sentence_id", "inline(arrays_zip(words.token_no, words.token, tag))"
        )
    )


def compute_accuracy(predictions: DataFrame, sentences: DataFrame) -> DataFrame:
    """Compare predictions with the labels of ``sentences`` and return a single ``(n_tokens, accuracy)`` row."""
    labels = sentences.selectExpr(
        "sentence_id", "posexplode(tags) AS (pos, label)"
    ).dropna()
    joined = predictions.join(
        labels.selectExpr("*", "pos + 1 AS token_no"), ["sentence_id", "token_no"]
    )
    return joined.selectExpr(
        "count(*) AS n_tokens", "avg(double(tag = label)) AS accuracy"
    )


def _with_suffix_features(tokens: DataFrame) -> DataFrame:
    suffixes = ", ".join(
        f"right(token, {length})" for length in range(MAX_SUFFIX_LENGTH + 1)
    )
    return tokens.selectExpr(
        "*", f"posexplode(array({suffixes}, token)) AS (level, cue)"
    )


def _estimate_tag_probabilities(
    evidence: DataFrame, tokens: DataFrame, tags: list[str]
) -> DataFrame:
    """Return ``(token, belief)``: tag probabilities, interpolated from the shortest suffix up to the whole word."""
    counts = array(
        *(F.sum(when(col("tag") == tag, col("n")).otherwise(0)) for tag in tags)
    )
    features = evidence.groupBy("level", "cue").agg(
        counts.alias("counts"), F.sum("n").alias("n")
    )
    features = features.selectExpr(
        "*",
        f"double(if(level = {WHOLE_WORD_LEVEL}, {WORD_PRIOR}, {SUFFIX_PRIOR})) AS prior",
    )
    tag_probs_sql = f"""aggregate(
        sort_array(collect_list(struct(level, counts, n, prior))),
        array_repeat(1 / {len(tags)}, {len(tags)}),
        (coarser, cue) -> zip_with(cue.counts, coarser, (n, p) -> (n + cue.prior * p) / (cue.n + cue.prior)))"""
    matched = _with_suffix_features(tokens).join(splittable(features), ["level", "cue"])
    return matched.groupBy("token").agg(expr(tag_probs_sql).alias("belief"))


def _estimate_transitions(
    trigrams: DataFrame, tags: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return smoothed trigram transition and unigram tag probabilities. The sentence boundary has the last index."""
    tag_index = {tag: i for i, tag in enumerate([*tags, SENTENCE_BOUNDARY])}
    counts = np.zeros((len(tags) + 1,) * 3)
    for *trigram, n in trigrams.select("tag1", "tag2", "tag3", "n").collect():
        counts[tuple(tag_index[tag] for tag in trigram)] = n
    unigram_probs = (counts.sum((0, 1)) + 1) / (counts.sum() + len(counts))
    bigram_probs = (counts.sum(0) + BIGRAM_PRIOR * unigram_probs) / (
        counts.sum((0, 2))[:, None] + BIGRAM_PRIOR
    )
    return (counts + TRIGRAM_PRIOR * bigram_probs) / (
        counts.sum(2, keepdims=True) + TRIGRAM_PRIOR
    ), unigram_probs[:-1]


def _decode_tags(likelihoods: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Run forward-backward decoding on ``(sentence, position, tag)`` likelihoods. A state is the last two tags."""
    n_sentences, length, _ = likelihoods.shape
    emissions = np.pad(likelihoods, ((0, 0), (0, 0), (0, 1)))[:, :, None, :]

    def normalize(states: np.ndarray) -> np.ndarray:
        return states / states.sum((1, 2), keepdims=True)

    forward = [np.zeros((n_sentences, *transitions.shape[:2]))]
    forward[0][:, -1, -1] = 1
    for position in range(length):
        forward.append(
            normalize(
                np.einsum("sab,abc->sbc", forward[-1], transitions)
                * emissions[:, position]
            )
        )

    best_tags = np.empty((n_sentences, length), dtype=int)
    backward = transitions[None, :, :, -1]
    for position in reversed(range(length)):
        best_tags[:, position] = (
            normalize(forward[position + 1] * backward)
            .sum(1)
            .astype(np.float32)
            .argmax(1)
        )
        backward = normalize(
            np.einsum("abc,sbc->sab", transitions, backward * emissions[:, position])
        )
    return best_tags
