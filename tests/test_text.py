import random
import re

from pyspark.sql.functions import col, concat_ws

from tests.support import RULES, SAMPLE_POSTS, to_multiset, make_df, post
from wordkin.functions import text
from wordkin.operators import vocabulary
from wordkin.operators.posts import texts
from wordkin.sources import schemas, stop_lists
from wordkin.sources.corpus import Corpus


def tokenize_pairs(spark, pairs, **options) -> list[list[str]]:
    df = make_df(spark, pairs, "udesc STRING, tweet STRING")
    return [
        row[0]
        for row in df.select(
            text.words(col("udesc"), col("tweet"), **options)
        ).collect()
    ]


def test_word_boundaries(spark):
    cases = {
        (None, "Don't e-mail café"): "do nt email caf",
        (None, "a,b 1,000 10:30 c:d"): "a b 1000 1030 c d",
        (None, "wait...what--now.then"): "wait what nowthen",
        (None, "Cannot gonna cannotx _wanna"): "can not gon na cannotx wanna",
        (None, "it's o'sullivan we've\tgone"): "it s osullivan we ve gone",
        (None, "http://t.co/x first"): "http tcox first",
        ("http://me.example/x hi", "there"): "hi there",
        ("HTTP://me hi", ""): "http me hi",
        ("é", "日本"): "",
    }
    assert [" ".join(words) for words in tokenize_pairs(spark, cases)] == list(
        cases.values()
    )


def test_all_links_option_strips_every_url(spark):
    assert tokenize_pairs(
        spark, [("see HTTPS://a.b/c\nnow", "x(http://d) y")], all_links=True
    ) == [["see", "now", "x", "y"]]


def test_tokenizer_matches_reference_on_random_text(spark):
    def reference_tokenize(description: str, tweet: str) -> list[str]:
        cleaned = re.sub(
            r"\Ahttps?://[^ ]+",
            "",
            re.sub("[^\x01-\x7e]", "", f"{description} {tweet}"),
        ).lower()
        for separator in ("...", "--", *';@#$%&?!()[]{}<>"'):
            cleaned = cleaned.replace(separator, " ")
        cleaned = re.sub(
            r"(n't|'ll|'re|'ve|'s|'m|'d)(?!\w)",
            r" \1",
            re.sub(r"[:,](?!\d)", " ", cleaned),
        )
        contraction_pattern = r"(?<!\w)(cannot|gonna|wanna|gotta|gimme|lemme)(?!\w)"
        cleaned = re.sub(
            contraction_pattern, lambda match: f"{match[0][:3]} {match[0][3:]}", cleaned
        )
        return [
            word
            for token in re.split("[\x01- ]", cleaned)
            if (word := re.sub("[^a-z0-9]", "", token))
        ]

    fragments = [
        *"aN7_ .,:-'\n\x00\x1f\x7fé@/~",
        "n't",
        "'ll",
        "'S",
        "'d",
        "gonna",
        "CANNOT",
        "http://",
        "...",
        "--",
    ]
    rng = random.Random(1)
    pairs = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in "ab")
        for _ in range(4000)
    ]
    assert tokenize_pairs(spark, pairs) == [reference_tokenize(*pair) for pair in pairs]


def test_tokenizes_sample_posts(spark):
    tokens = texts(make_df(spark, SAMPLE_POSTS, schemas.POST)).select(
        "tid", concat_ws(" ", RULES.tokens())
    )
    assert dict(tokens.collect()) == {
        "101": "coffee lover bo spark coffee tcoab1",
        "102": "coffee lover hike nt",
        "103": "spark coffee joy https tcozz9",
        "104": "hike caf email x 42",
        "106": "x y",
        "107": "coffee lover spark",
    }


def test_top_terms_break_ties_by_word(spark):
    rules = vocabulary.VocabularyRules(RULES.stop_words, size=4)
    edges = (
        vocabulary.build_vocabulary_edges(
            make_df(spark, SAMPLE_POSTS, schemas.POST), rules
        )
        .filter("uid = '1'")
        .drop("uid")
    )
    assert to_multiset(edges) == to_multiset(
        [("coffee", 4, 1), ("lover", 3, 2), ("spark", 2, 3), ("bo", 1, 4)]
    )


def test_ngrams_span_removed_stop_words_but_not_posts(spark):
    posts = make_df(
        spark,
        [post("1", "1", "aa the bb cc"), post("2", "1", "dd"), post("3", "1", "")],
        schemas.POST,
    )
    edges = vocabulary.build_vocabulary_edges(
        posts, vocabulary.VocabularyRules({"the"}, max_ngram=3)
    )
    assert {row.word for row in edges.collect()} == {
        "aa",
        "bb",
        "cc",
        "dd",
        "aa bb",
        "bb cc",
        "aa bb cc",
    }


def test_equal_field_weights_match_unweighted_vocabulary(spark):
    posts = make_df(spark, SAMPLE_POSTS, schemas.POST)
    weighted = vocabulary.build_weighted_edges(
        texts(posts), RULES, description_weight=1
    ).select("uid", "word", "score")
    assert to_multiset(weighted) == to_multiset(
        vocabulary.build_vocabulary_edges(posts, RULES).drop("word_rank")
    )


def test_default_stop_words_match_corpus_english_list(spark, data_dir):
    assert (
        stop_lists.load_default_english() == Corpus(spark, data_dir).stop_lists()["en"]
    )
