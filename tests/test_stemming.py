import itertools
from collections import defaultdict

from tests.support import to_multiset, make_df
from wordkin.functions import stemming
from wordkin.plans import vocabularies, vocabularies_sql

STEP_4_SUFFIXES = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()


def shape(word: str) -> str:
    cv_pattern = ""
    for letter in word:
        cv_pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and cv_pattern.endswith("c"))
            else "c"
        )
    return cv_pattern


def measure(word: str) -> int:
    return shape(word).count("vc")


def is_short(word: str) -> bool:
    return measure(word) == 1 and shape(word).endswith("cvc") and word[-1] not in "wxy"


def replace_suffix(word: str, replacements: dict, min_measure: int) -> str:
    suffix = max(
        (suffix for suffix in replacements if word.endswith(suffix)),
        key=len,
        default=None,
    )
    if suffix is None or measure(stem := word[: -len(suffix)]) < min_measure:
        return word
    return (
        word
        if suffix == "ion" and stem[-1] not in "st"
        else stem + replacements[suffix]
    )


def reference_stem(word: str) -> str:
    if len(word) <= 2 or not word.isalpha():
        return word
    word = replace_suffix(word, stemming.STEP_1A_SUFFIXES, 0)
    if word.endswith("eed"):
        word = replace_suffix(word, {"eed": "ee"}, 1)
    elif (
        stem := replace_suffix(word, {"ed": "", "ing": ""}, 0)
    ) != word and "v" in shape(stem):
        word = stem
        if (
            shape(word).endswith("cc")
            and word[-1] == word[-2]
            and word[-1] not in "lsz"
        ):
            word = word[:-1]
        elif word.endswith(("at", "bl", "iz")) or is_short(word):
            word += "e"
    if word.endswith("y") and "v" in shape(word[:-1]):
        word = word[:-1] + "i"
    word = replace_suffix(
        replace_suffix(
            replace_suffix(word, stemming.STEP_2_SUFFIXES, 1),
            stemming.STEP_3_SUFFIXES,
            1,
        ),
        dict.fromkeys(STEP_4_SUFFIXES, ""),
        2,
    )
    if word.endswith("e") and measure(word[:-1]) > 0 and not is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word


def collect_stems(spark, words) -> dict[str, str]:
    return dict(
        stemming.with_stem(
            make_df(spark, [(word,) for word in words], "word STRING")
        ).collect()
    )


def test_known_stems(spark):
    word_stem_pairs = """caresses:caress ponies:poni cats:cat feed:feed agreed:agre bled:bled motoring:motor sing:sing
        conflated:conflat hopping:hop falling:fall filing:file happy:happi sky:sky relational:relat rational:ration
        vietnamization:vietnam hopefulness:hope electrical:electr adoption:adopt replacement:replac probate:probat
        rate:rate cease:ceas controll:control roll:roll generalizations:gener oscillators:oscil as:as 1990s:1990s"""
    expected = dict(pair.split(":") for pair in word_stem_pairs.split())
    assert collect_stems(spark, expected) == expected


def test_stem_and_suffix_combinations_match_reference(spark):
    stems = [
        "",
        "b",
        "a",
        "y",
        "by",
        "ay",
        "byy",
        "hop",
        "hopp",
        "tax",
        "oat",
        "fall",
        "syzyg",
        "relat",
        "control",
    ]
    suffixes = [
        "",
        "e",
        "ee",
        "y",
        "l",
        "bl",
        "iz",
        *stemming.STEP_2_SUFFIXES,
        *stemming.STEP_3_SUFFIXES,
        *STEP_4_SUFFIXES,
    ]
    endings = ["", "s", "es", "ies", "d", "ed", "ing", "ly"]
    words = {"".join(parts) for parts in itertools.product(stems, suffixes, endings)}
    assert collect_stems(spark, words) == {word: reference_stem(word) for word in words}


def test_stemmed_vocabulary(spark, data_dir, duck):
    forms_by_user = defaultdict(lambda: defaultdict(list))
    for uid, word, tf in duck.sql(vocabularies_sql.TERM_FREQUENCY).fetchall():
        forms_by_user[uid][reference_stem(word)].append((-tf, word))
    expected = []
    for uid, forms_by_stem in forms_by_user.items():
        rows = [
            (uid, stem, min(forms)[1], -sum(tf for tf, _ in forms), len(forms))
            for stem, forms in forms_by_stem.items()
        ]
        expected += sorted(rows, key=lambda row: (-row[3], row[1]))[:100]
    assert to_multiset(vocabularies.stemmed_vocabulary(spark, data_dir)) == to_multiset(
        expected
    )
