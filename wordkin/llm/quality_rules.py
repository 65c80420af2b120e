"""Quality rules with adaptive thresholds per language and source, using only native Spark expressions.

Metrics are computed once per text. The signals of each (language, source) group are aggregated into KLL quantile
sketches, which can be merged across tasks, sources and runs. A document is rejected if a signal falls outside its
group's outer Tukey fences, several interquartile ranges (IQR) beyond the quartiles. Unlike a percentile cutoff, this
drops nothing from a clean group. Small groups fall back to the merged sketch for their language, then the whole corpus.

Null text has no words and fails. A null language or source forms a regular group. Every row, including duplicates and
rows with null ids, is evaluated on its own text and contributes to the sketches. A value exactly on a fence passes.
Sketches are exact up to ``Rules.sketch_size`` documents. Above that they are randomized, with a rank error of
about 0.1%, so results for documents very close to a fence may vary between runs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    col,
    count,
    explode,
    get,
    greatest,
    kll_merge_agg_float,
    kll_sketch_agg_float,
    kll_sketch_get_n_float,
    kll_sketch_get_quantile_float,
    least,
    length,
    lit,
    max_by,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wordkin.llm import documents
from wordkin.llm.expressions import fields, let
from wordkin.operators.partitioning import lookup_join
from wordkin.sources.scratch import materialize

OTHER_WHITESPACE_PATTERN = r"[\x09-\x0D]"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
SKETCHES_PER_GROUP = 256
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts, flagged as an outlier when unusually high or, if ``two_sided``, unusually low.

    ``least_spread`` is a lower bound on the IQR, needed because most texts have no symbols or duplicate lines.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator).cast("float")


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Signal("symbol_share", "n_symbols", "word_chars", 0.015),
    Signal("capital_share", "n_capitals", "word_chars", 0.06),
    Signal("dup_line_share", "n_dup_lines", "n_lines", 0.15),
)


@dataclass(frozen=True)
class Rules:
    """A text must have at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated windows.

    Fences are ``fence`` IQRs beyond the quartiles. Ratios are noisy in short texts, so below ``steady_words`` words the
    margin scales with the standard error. A group needs at least ``min_group`` texts that contain words to get its own
    fences.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    signals: tuple[Signal, ...] = SIGNALS
    fence: float = 3.0
    steady_words: int = 100
    min_group: int = 50
    sketch_size: int = 2048


def assess(
    docs: DataFrame, rules: Rules = Rules(), earlier: DataFrame | None = None
) -> DataFrame:
    """Return the id, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``outliers`` per ``(doc_id, text, lang, source)`` row.

    ``outliers`` lists the signals outside the fences. ``earlier`` is the output of ``build_sketches`` for other parts of
    the corpus.
    """
    return _evaluate_rules(docs, rules, earlier).select(
        "key.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def keep_good(
    docs: DataFrame, rules: Rules = Rules(), earlier: DataFrame | None = None
) -> DataFrame:
    """Return the rows that pass ``assess``, keeping all columns."""
    return documents.exclude_by_key(
        docs, _key(), _evaluate_rules(docs, rules, earlier).filter("NOT kept")
    )


def build_sketches(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Build one row of sketches per language and source. Results can be stored, unioned and passed as ``earlier``."""
    return _merge_sketches(
        _build_partial_sketches(_compute_text_metrics(docs), rules), "group", rules
    )


def measure(text: Column) -> Column:
    """Return a struct of ``COUNT_COLUMNS`` for a non-null text. Blank lines are not counted."""

    def build_counts(words: Column, lines: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            size(lines) - size(array_distinct(lines)),
            _count_words_in_repeated_windows(words),
            size(lines),
            regexp_count(text, lit(r"\p{Lu}")),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, values)
            )
        )

    # Splitting on a single character is several times faster than matching words with a regex.
    normalized = regexp_replace(text, OTHER_WHITESPACE_PATTERN, " ")
    all_words = array_remove(split(normalized, " "), "")
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated windows, compared by 64-bit hash (collision odds: 1 in 30 million for a million-word text)."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_repeated(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, i - 1)["window"],
                get(sorted_windows, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_repeated)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda total, n: total + n)

    def count_repeated_words(windows: Column) -> Column:
        sorted_windows = sort_array(
            transform(
                windows,
                lambda window, i: struct(window.alias("window"), i.alias("start")),
            )
        )
        has_repeats = size(array_distinct(windows)) < size(windows)
        return when(
            has_repeats,
            let(let(sorted_windows, find_repeated_starts), count_covered_words),
        ).otherwise(0)

    def hash_windows(word_hashes: Column) -> Column:
        starts = sequence(lit(0), size(word_hashes) - WINDOW_WORDS)
        return transform(
            starts,
            lambda start: xxhash64(
                *(word_hashes[start + i] for i in range(WINDOW_WORDS))
            ),
        )

    all_windows = let(transform(words, lambda word: xxhash64(word)), hash_windows)
    return when(
        size(words) > WINDOW_WORDS, let(all_windows, count_repeated_words)
    ).otherwise(0)


def _group_key() -> Column:
    return array(col("lang").cast("string"), col("source").cast("string"))


def _key() -> Column:
    return documents.row_key(to_json(_group_key()))


def _compute_text_metrics(docs: DataFrame) -> DataFrame:
    return docs.select(
        _key(), _group_key().alias("group"), fields(let(documents.text(), measure))
    )


def _build_partial_sketches(metrics: DataFrame, rules: Rules) -> DataFrame:
    """Build partial sketches per group, salted so that no single task has to merge the sketches of all other tasks."""
    salted = metrics.withColumn(
        "salt", spark_partition_id() % SKETCHES_PER_GROUP
    ).groupBy("group", "salt")
    sketch_aggs = (
        kll_sketch_agg_float(s.value(), rules.sketch_size).alias(s.name)
        for s in rules.signals
    )
    return salted.agg(count("*").alias("n_rows"), *sketch_aggs).drop("salt")


def _merge_sketches(partial_sketches: DataFrame, key: str, rules: Rules) -> DataFrame:
    sketch_aggs = (
        kll_merge_agg_float(s.name, rules.sketch_size).alias(s.name)
        for s in rules.signals
    )
    return partial_sketches.groupBy(key).agg(
        F.sum("n_rows").alias("n_rows"), *sketch_aggs
    )


def _compute_quartiles(group_sketches: DataFrame, rules: Rules) -> DataFrame:
    """Compute each group's signal quartiles from the narrowest scope that has enough texts.

    A scope is a prefix of the group key: language and source, language only, or empty for the whole corpus.
    """

    def get_quartiles(signal: Signal) -> Column:
        quartiles = kll_sketch_get_quantile_float(signal.name, lit([0.25, 0.75]))
        return when(kll_sketch_get_n_float(signal.name) > 0, quartiles).alias(
            signal.name
        )

    scopes = group_sketches.withColumn(
        "scope", explode(array(*(F.slice("group", 1, n) for n in range(3))))
    )
    is_eligible = (kll_sketch_get_n_float(rules.signals[0].name) >= rules.min_group) | (
        size("scope") == 0
    )
    scope_stats = _merge_sketches(
        scopes.withColumn("n_rows", lit(1)), "scope", rules
    ).filter(is_eligible)
    scope_stats = materialize(
        scope_stats.select(
            "scope",
            "n_rows",
            struct(*map(get_quartiles, rules.signals)).alias("quartiles"),
        )
    )
    candidates = lookup_join(
        scopes.select("scope", "group", col("n_rows").alias("n_docs")),
        scope_stats,
        ["scope"],
    )
    narrowest_scope_quartiles = max_by("quartiles", size("scope")).alias("quartiles")
    return materialize(
        candidates.groupBy("group").agg(
            F.max("n_docs").alias("n_rows"), narrowest_scope_quartiles
        )
    )


def _evaluate_rules(
    docs: DataFrame, rules: Rules, earlier: DataFrame | None
) -> DataFrame:
    metrics = materialize(_compute_text_metrics(docs))
    partial_sketches = _build_partial_sketches(metrics, rules)
    group_sketches = materialize(
        _merge_sketches(
            (
                partial_sketches
                if earlier is None
                else partial_sketches.unionByName(earlier)
            ),
            "group",
            rules,
        )
    )
    joined = lookup_join(
        metrics, _compute_quartiles(group_sketches, rules), ["group"], "left"
    )

    n_words = col("n_words")
    margin_scale = sqrt(
        greatest(try_divide(lit(rules.steady_words), n_words), lit(1.0))
    )

    def name_if_outlier(signal: Signal) -> Column:
        q1, q3 = (col("quartiles")[signal.name][i] for i in range(2))
        margin = (
            rules.fence * greatest(q3 - q1, lit(signal.least_spread)) * margin_scale
        )
        is_high = signal.value() > q3 + margin
        is_low = signal.value() < q1 - margin
        return when(is_high | is_low if signal.two_sided else is_high, signal.name)

    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    outliers = array_compact(array(*map(name_if_outlier, rules.signals)))
    evaluated = joined.withColumns({"base_failed": base_failed, "outliers": outliers})
    return evaluated.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
