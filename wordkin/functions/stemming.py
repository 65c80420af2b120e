"""The Porter stemmer (M. F. Porter, "An algorithm for suffix stripping", 1980) as native column expressions.

A ``y`` that acts as a consonant is temporarily encoded as ``Y``, so the paper's stem conditions can be expressed as
plain regular expressions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

# Suffix-to-replacement mappings from the paper.
STEP_1A_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
STEP_2_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
STEP_3_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4_PATTERN = "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|(?<=[st])ion|ou|ism|ate|iti|ous|ive|ize"

VOWEL_PATTERN = "[aeiouy]"
CONSONANT_PATTERN = "[^aeiouy]"
MEASURE_GT_0_PATTERN = VOWEL_PATTERN + CONSONANT_PATTERN
MEASURE_GT_1_PATTERN = f"{MEASURE_GT_0_PATTERN}.*{MEASURE_GT_0_PATTERN}"
SHORT_SYLLABLE_PATTERN = f"^{CONSONANT_PATTERN}+{VOWEL_PATTERN}[^aeiouywxY]$"


def with_stem(df: DataFrame) -> DataFrame:
    """Add the ``stem`` of each lowercase ``word``. Words with a digit or at most two characters are not stemmed."""
    stem = col("stem")
    stemmed = df.withColumn(
        "stem", regexp_replace("word", f"(^|{VOWEL_PATTERN})y", "$1Y")
    )
    for step in (
        _replace_suffix(stem, STEP_1A_SUFFIXES, condition=""),
        _strip_participle(stem),
        _strip_suffix(stem, "[yY]", VOWEL_PATTERN, replacement="i"),
        _replace_suffix(stem, STEP_2_SUFFIXES, MEASURE_GT_0_PATTERN),
        _replace_suffix(stem, STEP_3_SUFFIXES, MEASURE_GT_0_PATTERN),
        _strip_suffix(stem, STEP_4_PATTERN, MEASURE_GT_1_PATTERN),
        _strip_suffix(
            stem, "e", f"^(?!{SHORT_SYLLABLE_PATTERN}).*{MEASURE_GT_0_PATTERN}"
        ),
        _strip_suffix(stem, "(?<=l)l", MEASURE_GT_1_PATTERN),
    ):
        stemmed = stemmed.withColumn("stem", step)
    skip_stemming = col("word").rlike("^.{0,2}$|[0-9]")
    return stemmed.withColumn(
        "stem", when(skip_stemming, col("word")).otherwise(translate(stem, "Y", "y"))
    )


def _strip_suffix(
    word: Column, suffix_pattern: str, condition: str, replacement: str = ""
) -> Column:
    """Replace the longest matching suffix if the remaining stem matches the ``condition`` regex."""
    stem = regexp_replace(word, f"(?:{suffix_pattern})$", "")
    return when(
        (stem != word) & stem.rlike(condition), concat(stem, lit(replacement))
    ).otherwise(word)


def _replace_suffix(
    word: Column, suffix_map: Mapping[str, str], condition: str
) -> Column:
    """Like ``_strip_suffix``, but look up each suffix's replacement in ``suffix_map``."""
    pattern = f"({'|'.join(suffix_map)})$"
    stem = regexp_replace(word, pattern, "")
    replacements = map_from_arrays(
        lit(list(suffix_map)), lit(list(suffix_map.values()))
    )
    replaced = concat(stem, replacements[regexp_extract(word, pattern, 1)])
    return when((stem != word) & stem.rlike(condition), replaced).otherwise(word)


def _strip_participle(word: Column) -> Column:
    """Apply step 1b: remove -ed or -ing and normalize the ending of the remaining stem."""
    stem = regexp_replace(word, "(?:eed|ed|ing)$", "")
    undoubled = regexp_replace(stem, r"([^aeiouylsz])\1$", "$1")
    normalized = when(
        stem.rlike(f"(?:at|bl|iz)$|{SHORT_SYLLABLE_PATTERN}"), concat(stem, lit("e"))
    ).otherwise(undoubled)
    return (
        when(
            word.endswith("eed"),
            _strip_suffix(word, "eed", MEASURE_GT_0_PATTERN, replacement="ee"),
        )
        .when((stem != word) & stem.rlike(VOWEL_PATTERN), normalized)
        .otherwise(word)
    )
