import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, uses_python_udf
from tests.support import to_multiset, make_df
from wordkin.llm import quality_classifier, quality_rules, queries

LABELS_SCHEMA = "doc_id BIGINT, label INT"


def expected_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    base_counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return *base_counts, n_repeat, len(words) < 10 or 100 * n_repeat > 20 * len(words)


def generate_text_with_symbols(seed: int) -> str:
    return generate_text(seed).replace(" ", " <b> ")


def test_query_matches_reference_counts_and_keeps_high_quality_documents(
    spark, corpus_dir, sample_rows, labels
):
    actual = queries.quality_verdicts(spark, corpus_dir).collect()
    assert to_multiset(row[:7] for row in actual) == to_multiset(
        (doc_id, *expected_counts(text)) for doc_id, text in sample_rows
    )
    passed_base_rules = [
        row for row in actual if row.doc_id in labels and not row.base_failed
    ]
    outcomes = [(labels[row.doc_id]["quality"], row.kept) for row in passed_base_rules]
    assert all(is_kept for is_high_quality, is_kept in outcomes if is_high_quality)
    assert outcomes.count((0, False)) >= 9 * outcomes.count((0, True))


def test_rules_handle_edge_case_rows_and_overlapping_ngrams(spark):
    rows = [*EDGE_CASE_ROWS, (1, "a " * 6), (2, "a b c d e x a b c d e f\tb c d e f")]
    rows += [(3, "x\r\nx\n \n \nx\nx\r\n\xa0\n\xa0")]
    actual = (
        quality_rules.assess(documents(spark, rows))
        .drop("n_lines", "n_capitals")
        .collect()
    )
    assert to_multiset(row[:7] for row in actual) == to_multiset(
        (doc_id, *expected_counts(text)) for doc_id, text in rows
    )
    assert all(row.kept != row.base_failed for row in actual)
    assert not uses_python_udf(
        documents(spark, rows).select(quality_rules.measure(col("text")))
    )


def test_outlier_thresholds_are_per_source_with_language_fallback_for_small_groups(
    spark, no_broadcasts
):
    rows = [(i, generate_text(i), "en", None) for i in range(60)] + [
        (100 + i, generate_text_with_symbols(i), "xx", "web") for i in range(60)
    ]
    candidates = [
        (200, "en", None),
        (201, "xx", "web"),
        (202, "en", "tiny"),
        (203, "xx", "tiny"),
        (100, "en", None),
    ]
    docs = documents(
        spark,
        rows
        + [
            (i, generate_text_with_symbols(0), lang, source)
            for i, lang, source in candidates
        ],
    )
    filtered = quality_rules.keep_good(docs)
    assert filtered.dtypes == docs.dtypes
    assert to_multiset(filtered.select("doc_id")) == to_multiset(
        [*(row[:1] for row in rows), (201,), (203,)]
    )


def test_outlier_thresholds_use_sketches_from_previous_run(spark):
    previous_sketches = quality_rules.build_sketches(
        documents(spark, [(i, generate_text(i), "en", "web") for i in range(60)])
    )
    new_docs = documents(spark, [(1, generate_text_with_symbols(1), "en", "web")])
    assert quality_rules.assess(
        new_docs, earlier=previous_sketches
    ).first().outliers == ["symbol_share"]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_rules_return_no_rows_for_empty_input_or_null_text(spark, rows):
    assert quality_rules.keep_good(documents(spark, rows)).isEmpty()


def test_classifier_is_accurate_on_held_out_documents(
    spark, corpus_dir, sample_rows, labels
):
    actual = queries.quality_scores(spark, corpus_dir).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (i, zlib.crc32(b"%d" % i) % 5 == 0) for i, _ in sample_rows
    )
    correct = [
        row.predicted == labels[row.doc_id]["quality"]
        for row in actual
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) >= 0.97 * len(correct)


def test_training_excludes_held_out_labels(spark, corpus_dir, labels):
    for fold in (queries.QUALITY_FOLD, queries.TOXICITY_FOLD):
        train_ids = [
            i for i in labels if zlib.crc32(b"%d" % i) % fold.modulus != fold.remainder
        ]
        assert to_multiset(fold.training_labels(spark, corpus_dir)) == to_multiset(
            (i, labels[i][fold.column]) for i in train_ids
        )


def test_subwords_generalise_to_unseen_words_and_edge_case_rows_are_scored(spark):
    rows = [
        (i, generate_text(i).replace(" ", "zzq ") if i % 2 else generate_text(i))
        for i in range(40)
    ]
    label_rows = [(i, 1 - i % 2) for i in range(40)] + [
        (0, 1),
        (None, 1),
        (2, None),
        (3, 7),
        (555, 0),
        (901, 0),
        (906, 1),
    ]
    model = quality_classifier.fit(
        documents(spark, rows + EDGE_CASE_ROWS),
        make_df(spark, label_rows, LABELS_SCHEMA),
    )
    docs = documents(
        spark, [(1, "xylzzq vwzzq yyyzzq"), (2, generate_text(77)), *EDGE_CASE_ROWS]
    )
    scores = quality_classifier.score(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    by_id = dict(scores)
    assert (
        by_id[1] < 0.1
        and by_id[2] > 0.9
        and by_id[908] > 0.9
        and by_id[901] == by_id[902] == by_id[903]
    )
    filtered = quality_classifier.filter_documents(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert to_multiset(filtered.select("doc_id")) == to_multiset(
        (i,) for i, score in scores if score >= 0.3
    )


def test_classifier_without_labels_returns_neutral_score(spark):
    model = quality_classifier.fit(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert to_multiset(
        quality_classifier.score(documents(spark, [(1, "word")]), model)
    ) == to_multiset([(1, 0.5)])
    assert quality_classifier.score(documents(spark, []), model).isEmpty()
