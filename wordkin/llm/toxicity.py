"""Toxicity scoring that is robust to leetspeak, spacing and repetition.

Texts are normalized by ``deobfuscation`` before both training and scoring. A few words can make a long text toxic, so
the classifier uses a noisy-OR rather than an average: each distinct word and its stems have a learned probability of
making the text toxic. Non-toxic words contribute nothing, so text length neither inflates nor dilutes the score.

Scores depend only on the text, so duplicate rows and null ids are scored normally. Null or empty text gets the base
rate of toxic texts with no known toxic word. A model trained without toxic examples always scores 0.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wordkin.llm import deobfuscation, documents, ragged
from wordkin.llm.char_model import is_letter
from wordkin.llm.deobfuscation import Deobfuscator, SpellingModel
from wordkin.llm.tasks import iter_chunks, map_column, share
from wordkin.llm.training import draw_sample, fit_on_sample
from wordkin.llm.words import mix_bits, split_words, substring_hashes

STEM_SIZES = (4, 5, 6, 7, 8)
NEGLIGIBLE_RATE = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and sample limits for training.

    A term must occur in at least ``min_texts`` toxic texts. ``prior`` is a pseudocount of non-toxic texts per term.
    The sample is limited to ``max_documents`` untruncated texts and ``max_bytes`` in total.
    """

    min_texts: int = 2
    prior: float = 4.0
    iterations: int = 60
    max_documents: int = 12_000
    max_bytes: int = 48 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model where ``P(non-toxic) = exp(-base_rate - sum(term rates))``. ``terms`` holds sorted hashes."""

    spelling: SpellingModel
    terms: np.ndarray
    rates: np.ndarray
    base_rate: np.ndarray


def fit(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the spelling model on all documents, and term rates on a sample of those with a ``(doc_id, label)`` row."""
    spelling = deobfuscation.fit(docs)
    deobfuscated_text = deobfuscation.deobfuscate_text(docs.sparkSession, spelling)
    sample = draw_sample(docs, labels, training.max_documents).select(
        "doc_id", "target", deobfuscated_text
    )
    params = fit_on_sample(
        sample, partial(_learn_rates, training=training), training.max_bytes
    )
    return ToxicityModel(spelling, **params)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` per row, where the score is the probability of toxicity. Requires no shuffle."""
    models_bc = share(docs.sparkSession, (Deobfuscator(model.spelling), model))

    def score_batch(texts: pa.Array) -> np.ndarray:
        deobfuscator, classifier = models_bc.value
        rows, terms = _extract_term_hashes(deobfuscator(texts), classifier.terms)
        return -np.expm1(
            -classifier.base_rate
            - np.bincount(
                rows,
                classifier.rates[np.searchsorted(classifier.terms, terms)],
                len(texts),
            )
        )

    return docs.select(
        documents.doc_id(),
        map_column(documents.text(), score_batch, "double").alias("score"),
    )


def _extract_term_hashes(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of row indices and term hashes. A word's terms are its letter runs and their stems."""
    words = split_words(texts)
    code_points, bounds = ragged.code_points(words.distinct)
    letter_mask = is_letter(code_points)
    continues_run = np.zeros(len(code_points) + 1, bool)
    continues_run[1:-1] = letter_mask[:-1] & letter_mask[1:]
    continues_run[bounds] = False
    starts = np.flatnonzero(letter_mask & ~continues_run[:-1])
    run_lengths = np.flatnonzero(letter_mask & ~continues_run[1:]) + 1 - starts

    sizes = np.column_stack(
        [run_lengths, *(np.full(len(run_lengths), size) for size in STEM_SIZES)]
    )
    runs, variants = np.nonzero(sizes <= run_lengths[:, None])
    terms = mix_bits(
        substring_hashes(code_points, starts[runs], sizes[runs, variants])
    ) + (variants == 0)
    term_word_ids = (np.searchsorted(bounds, starts, side="right") - 1)[runs]
    if vocabulary is not None:
        in_vocabulary = pc.is_in(terms, value_set=pa.array(vocabulary)).to_numpy(
            zero_copy_only=False
        )
        terms = terms[in_vocabulary]
        term_word_ids = term_word_ids[in_vocabulary]

    n_terms = np.bincount(term_word_ids, minlength=len(words.distinct))
    positions = np.flatnonzero(n_terms[words.index])
    row_word_keys = np.sort(
        (np.searchsorted(words.bounds, positions, side="right") - 1) * len(n_terms)
        + words.index[positions]
    )
    rows, word_ids = np.divmod(
        row_word_keys[np.diff(row_word_keys, prepend=-1) > 0], len(n_terms)
    )
    return (
        np.repeat(rows, n_terms[word_ids]),
        terms[
            ragged.concat_ranges(
                ragged.lengths_to_bounds(n_terms)[word_ids], n_terms[word_ids]
            )
        ],
    )


def _learn_rates(
    texts: pa.Array, targets: np.ndarray, training: TrainingConfig
) -> dict[str, np.ndarray]:
    """Fit rates by expectation-maximization, attributing each toxic text to its terms in proportion to their rates."""
    toxic = texts.filter(targets >= 0.5).unique()
    non_toxic = texts.filter(targets < 0.5).unique()
    rows = [np.empty(0, np.int32)]
    terms = [np.empty(0, np.uint64)]
    row_offset = 0
    for chunk in iter_chunks(toxic):
        chunk_rows, chunk_terms = _extract_term_hashes(chunk)
        rows.append((row_offset + chunk_rows).astype(np.int32))
        terms.append(chunk_terms)
        row_offset += len(chunk)
    occurrences = pa.table(
        {"row": pa.chunked_array(rows), "term": pa.chunked_array(terms)}
    )
    support = occurrences.group_by("term", use_threads=False).aggregate(
        [("row", "count_distinct")]
    )
    candidates = np.sort(
        support["term"].to_numpy()[
            support["row_count_distinct"].to_numpy() >= training.min_texts
        ]
    )
    occurrences = occurrences.filter(
        pc.is_in(occurrences["term"], value_set=pa.array(candidates))
    )
    rows = occurrences["row"].to_numpy()
    terms = np.searchsorted(candidates, occurrences["term"].to_numpy())

    exposure = np.bincount(terms, minlength=len(candidates)) + float(training.prior)
    for chunk in iter_chunks(non_toxic):
        exposure += np.bincount(
            np.searchsorted(candidates, _extract_term_hashes(chunk, candidates)[1]),
            minlength=len(candidates),
        )

    rates = np.full(len(candidates), 0.01)
    base_rate = 0.01
    for _ in range(training.iterations):
        inverse_probs = -1 / np.expm1(
            -base_rate - np.bincount(rows, rates[terms], len(toxic))
        )
        rates *= np.bincount(terms, inverse_probs[rows], len(rates)) / exposure
        # Rare terms can explain any text, so smooth the base rate with a pseudocount of one unexplained toxic text.
        base_rate = (base_rate * inverse_probs.sum() + min(len(toxic), 1)) / (
            len(toxic) + len(non_toxic) + training.prior
        )
    above_threshold = rates > NEGLIGIBLE_RATE
    return {
        "terms": candidates[above_threshold],
        "rates": rates[above_threshold],
        "base_rate": np.float64(base_rate),
    }
