"""Compare the pruned search with a brute-force all-pairs baseline, using vocabularies that stress each optimization."""

import math
import random
from collections import Counter

import pytest

from tests.support import to_multiset, make_edges_df, make_df
from wordkin.matching import matches, search
from wordkin.matching.profiles import GeoFilter, build_dictionary, build_profiles
from wordkin.operators.related import find_related_words
from wordkin.plans import matches as queries

COMMON_WORD_THRESHOLD = 12


def generate_vocabularies(seed: int) -> dict[str, set[str]]:
    """Generate skewed vocabularies with exact duplicates, near duplicates, single-word users and users with no overlap."""
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(700)]
    weights = [1 / (n + 2) for n in range(700)]
    vocabs = [
        set(rng.choices(words, weights, k=rng.choice([1, 2, 3, 6, 15, 60, 400])))
        for _ in range(170)
    ]
    template = set(rng.sample(words, 14))
    vocabs += [template] * 25 + [template | {f"rare{n // 2}"} for n in range(20)]
    vocabs += (
        [{"w0"}] * 15
        + [{"w0", f"own{n // 3}"} for n in range(9)]
        + [{"alone"}, {"own0"}]
    )
    return dict(zip(map(str, rng.sample(range(400), len(vocabs))), vocabs))


USER_VOCABULARIES = generate_vocabularies(5)


def compute_pairwise_scores(
    query_vocabs: dict, index_vocabs: dict, score_fn=lambda a, b: len(a & b)
) -> dict[str, dict]:
    return {
        uid: {
            match_uid: score_fn(words, match_words)
            for match_uid, match_words in index_vocabs.items()
            if match_uid != uid and set(words) & set(match_words)
        }
        for uid, words in query_vocabs.items()
    }


def expected_top_k(scores: dict[str, dict], k: int) -> list[tuple]:
    return [
        (uid, match_uid, match_scores[match_uid], rank)
        for uid, match_scores in scores.items()
        for rank, match_uid in enumerate(
            sorted(
                match_scores,
                key=lambda match_uid: (-match_scores[match_uid], match_uid),
            )[:k],
            start=1,
        )
    ]


OVERLAPS = compute_pairwise_scores(USER_VOCABULARIES, USER_VOCABULARIES)
EXPECTED_BEST_MATCHES = [
    (uid, match_uid, max_overlap)
    for uid, _, max_overlap, _ in expected_top_k(OVERLAPS, 1)
    for match_uid, n in OVERLAPS[uid].items()
    if n == max_overlap
]


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(search, "POSTINGS_PER_SLICE", 16)


@pytest.fixture(scope="module")
def profiles(spark):
    return matches.prepare_profiles(
        make_edges_df(spark, USER_VOCABULARIES), common_from=COMMON_WORD_THRESHOLD
    )


@pytest.mark.parametrize("k", [1, 10])
def test_top_matches(profiles, k):
    assert to_multiset(matches.top_matches(profiles, k).drop("score")) == to_multiset(
        expected_top_k(OVERLAPS, k)
    )


def test_best_matches_counts_all_ties(profiles):
    n_tied = Counter(uid for uid, _, _ in EXPECTED_BEST_MATCHES)
    expected = [
        (uid, match_uid, n, n_tied[uid])
        for uid, match_uid, n, _ in expected_top_k(OVERLAPS, 1)
    ]
    assert to_multiset(matches.best_matches(profiles).drop("score")) == to_multiset(
        expected
    )


def test_all_best_matches(profiles):
    assert to_multiset(matches.all_best_matches(profiles)) == to_multiset(
        EXPECTED_BEST_MATCHES
    )


def test_mutual_best_matches(profiles):
    expected = set(EXPECTED_BEST_MATCHES) & {
        (b, a, n) for a, b, n in EXPECTED_BEST_MATCHES if b < a
    }
    assert to_multiset(matches.mutual_best_matches(profiles)) == to_multiset(expected)


@pytest.mark.parametrize("least", [2, 15])
def test_finds_pairs_meeting_overlap_threshold(profiles, least):
    expected = [
        (a, b, n)
        for a, match_scores in OVERLAPS.items()
        for b, n in match_scores.items()
        if n >= least
    ]
    assert to_multiset(matches.find_overlapping_pairs(profiles, least)) == to_multiset(
        expected
    )


def test_finds_pairs_meeting_jaccard_threshold(spark):
    pairs = [
        (a, b, n, n / len(USER_VOCABULARIES[a] | USER_VOCABULARIES[b]))
        for a in USER_VOCABULARIES
        for b, n in OVERLAPS[a].items()
        if a < b
    ]
    actual = matches.find_jaccard_pairs(
        make_edges_df(spark, USER_VOCABULARIES), 0.5, COMMON_WORD_THRESHOLD
    )
    assert to_multiset(actual) == to_multiset(pair for pair in pairs if pair[3] >= 0.5)


def test_weighted_matches(spark):
    rng = random.Random(6)
    weights = {
        uid: {word: rng.choice([1] * 12 + [2, 3, 40]) for word in sorted(vocab)}
        for uid, vocab in USER_VOCABULARIES.items()
    }
    rows = [
        (uid, word, weight)
        for uid, vocab in weights.items()
        for word, weight in vocab.items()
    ]
    weighted_profiles = matches.prepare_profiles(
        make_df(spark, rows, "uid STRING, word STRING, weight INT"),
        common_from=COMMON_WORD_THRESHOLD,
    )
    scores = compute_pairwise_scores(
        weights,
        weights,
        lambda a, b: sum(min(a[word], b[word]) for word in a.keys() & b.keys()),
    )
    expected = [
        (a, b, score, OVERLAPS[a][b], rank)
        for a, b, score, rank in expected_top_k(scores, 2)
    ]
    assert to_multiset(matches.top_matches(weighted_profiles, 2)) == to_multiset(
        expected
    )


def test_top_matches_for_query_users_outside_index(spark):
    query_vocabs = generate_vocabularies(7)
    edges = make_edges_df(spark, USER_VOCABULARIES)
    dictionary = build_dictionary(edges, common_from=COMMON_WORD_THRESHOLD)
    index = build_profiles(edges, dictionary)
    actual = matches.top_matches(
        build_profiles(make_edges_df(spark, query_vocabs), dictionary), 3, index
    )
    assert to_multiset(actual.drop("score")) == to_multiset(
        expected_top_k(compute_pairwise_scores(query_vocabs, USER_VOCABULARIES), 3)
    )


def test_large_vocabularies_in_query_and_index(spark):
    query_vocabs = generate_vocabularies(8) | {"wordy": {f"w{n}" for n in range(5000)}}
    index_vocabs = USER_VOCABULARIES | {"wordier": {f"w{n}" for n in range(3, 6000)}}
    actual = matches.find_top_matches_among(
        make_edges_df(spark, query_vocabs), make_edges_df(spark, index_vocabs), 4
    )
    assert to_multiset(actual.drop("score")) == to_multiset(
        expected_top_k(compute_pairwise_scores(query_vocabs, index_vocabs), 4)
    )


def test_incremental_update_equals_full_recompute(spark):
    upserts = dict(list(generate_vocabularies(3).items())[::6])
    deleted_uids = list(USER_VOCABULARIES)[::17]
    current_vocabs = {
        uid: words
        for uid, words in USER_VOCABULARIES.items()
        if uid not in deleted_uids
    } | upserts
    previous_matches = make_df(
        spark,
        [row[:3] for row in expected_top_k(OVERLAPS, 1)],
        "uid STRING, match_uid STRING, overlap BIGINT",
    )
    changed_users = make_df(
        spark, [(uid,) for uid in {*upserts, *deleted_uids}], "uid STRING"
    )
    actual = matches.update_best_matches(
        make_edges_df(spark, current_vocabs), previous_matches, changed_users
    )
    assert to_multiset(actual) == to_multiset(
        row[:3]
        for row in expected_top_k(
            compute_pairwise_scores(current_vocabs, current_vocabs), 1
        )
    )


def test_nearby_matches_across_date_line_and_pole(spark):
    rng = random.Random(9)

    def random_location() -> tuple[float, float]:
        near_date_line = (
            rng.choice([-1, 1]) * rng.uniform(179.2, 180),
            rng.uniform(-0.8, 0.8),
        )
        return rng.choice(
            [
                near_date_line,
                near_date_line,
                (rng.uniform(-180, 180), rng.uniform(89.3, 90)),
                (0.0, 0.0),
            ]
        )

    def great_circle_km(a: str, b: str) -> float:
        points = [
            (
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            )
            for lon, lat in (map(math.radians, locations[uid]) for uid in (a, b))
        ]
        return 2 * 6371 * math.asin(min(math.dist(*points) / 2, 1))

    locations = {uid: random_location() for uid in USER_VOCABULARIES}
    nearby_overlaps = {
        a: {b: n for b, n in match_scores.items() if great_circle_km(a, b) <= 50}
        for a, match_scores in OVERLAPS.items()
    }
    positions = make_df(
        spark,
        [(uid, *coords) for uid, coords in locations.items()],
        "uid STRING, lon DOUBLE, lat DOUBLE",
    )
    actual = matches.find_nearby_matches(
        make_edges_df(spark, USER_VOCABULARIES),
        GeoFilter(positions, 50),
        COMMON_WORD_THRESHOLD,
    ).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        row[:3] for row in expected_top_k(nearby_overlaps, 1)
    )
    assert [row.distance_km for row in actual] == pytest.approx(
        [great_circle_km(*row[:2]) for row in actual], abs=1e-6
    )


def test_related_words_do_not_depend_on_slice_size(spark):
    edges = make_edges_df(spark, USER_VOCABULARIES)
    assert to_multiset(find_related_words(edges, users_per_slice=8)) == to_multiset(
        find_related_words(edges)
    )


def test_disjoint_vocabularies_have_no_matches(spark):
    assert matches.best_matches(
        matches.prepare_profiles(make_edges_df(spark, {"1": {"a"}, "2": {"b"}}))
    ).isEmpty()


def test_rarity_weighted_match(spark, data_dir, vocabularies):
    doc_freq = Counter(word for words in vocabularies.values() for word in words)
    idf = {word: math.log(len(vocabularies) / n) for word, n in doc_freq.items()}
    scores = compute_pairwise_scores(
        vocabularies, vocabularies, lambda a, b: sum(idf[word] for word in a & b)
    )
    actual = queries.rarity_weighted_match(spark, data_dir).collect()
    assert sorted(row.uid for row in actual) == sorted(
        uid for uid in scores if scores[uid]
    )
    for uid, match_uid, score in actual:
        assert (
            score
            == pytest.approx(scores[uid][match_uid], abs=1e-9)
            == max(scores[uid].values())
        )


def test_approximate_matches_meet_accuracy_thresholds(spark, data_dir, vocabularies):
    overlaps = compute_pairwise_scores(vocabularies, vocabularies)
    actual = queries.approx_best_match(spark, data_dir).collect()
    assert sorted(row.uid for row in actual) == sorted(
        uid for uid in overlaps if overlaps[uid]
    )
    assert all(overlaps[uid][match_uid] == n for uid, match_uid, n in actual)
    overlap_ratios = [n / max(overlaps[uid].values()) for uid, _, n in actual]
    assert sum(ratio >= 0.8 for ratio in overlap_ratios) >= 0.95 * len(actual)
    assert sum(ratio == 1 for ratio in overlap_ratios) >= 0.8 * len(actual)


def test_match_pool_estimates(spark, data_dir, vocabularies):
    overlaps = compute_pairwise_scores(vocabularies, vocabularies)
    actual = queries.approx_match_pool(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (uid, len(words)) for uid, words in vocabularies.items()
    )
    assert all(
        abs(pool_size - len(overlaps[uid])) <= max(2, 0.1 * len(overlaps[uid]))
        for uid, _, pool_size in actual
    )
