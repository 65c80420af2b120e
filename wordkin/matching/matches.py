"""User matching. All results are exact except ``find_approximate_matches``; ties are broken by the lowest uid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, expr, lit, log, rint

from wordkin.functions.geo import distance_km
from wordkin.matching import search
from wordkin.matching.profiles import (
    COMMON_WORD_USERS,
    Profiles,
    GeoFilter,
    build_dictionary,
    build_profiles,
)
from wordkin.operators.grouping import top_per_group
from wordkin.operators.partitioning import (
    repartition_without_coalescing,
    hint_shuffle_join,
    splittable,
)
from wordkin.sources.scratch import materialize

# IDF weights are fixed-point numbers, so that scores do not depend on summation order.
IDF_SCALE = 10**13

# Approximate number of group members per slice (salt bucket) when expanding group links into user pairs.
MEMBERS_PER_SLICE = 32

GROUP = ["leader", "common"]
MATCH_GROUP_KEYS = ["match_leader", "common"]
PARTNER_SELECT_EXPRS = [
    "uid AS match_uid",
    "leader AS match_leader",
    "common",
    "n_members AS match_n_members",
]


def prepare_profiles(
    edges: DataFrame,
    geo_filter: GeoFilter | None = None,
    common_from: int = COMMON_WORD_USERS,
) -> Profiles:
    """Build profiles for a self-join from ``(uid, word[, weight])`` edges, scanning the edges up to three times."""
    return build_profiles(
        edges, build_dictionary(edges, min_users=2, common_from=common_from), geo_filter
    )


def top_matches(queries: Profiles, k: int, index: Profiles | None = None) -> DataFrame:
    """Return each query user's top ``k`` matches in the index as ``(uid, match_uid, score, overlap, match_rank)``.

    Without an ``index``, the query users are matched with each other. Both inputs must use the same dictionary.
    """
    index = index or queries
    return _rank_partners(
        search.find_links(
            queries, index, search.compute_seed_thresholds(queries, index, k)
        ),
        queries,
        index,
        k,
    )


def best_matches(profiles: Profiles) -> DataFrame:
    """Return each user's best match as ``(uid, match_uid, score, overlap, n_tied)``.

    Ties are counted from group sizes, without enumerating the tied pairs.
    """
    first_match_sql = "struct(first_uid AS match_uid, overlap)"
    per_score = _find_links_above_seeds(profiles).groupBy(*GROUP, "score")
    per_score = per_score.agg(
        expr("sum(match_n_members - int(leader = match_leader)) AS n_tied"),
        expr(f"min(if(leader != match_leader, {first_match_sql}, NULL)) AS stranger"),
        expr(f"min(if(leader = match_leader, {first_match_sql}, NULL)) AS own_leader"),
    )
    # When a core group matches itself, a member's first match is the leader, and the leader's is another member.
    member_row_sql = "struct(uid, least(stranger, if(id = leader, NULL, own_leader)) AS partner, n_tied)"
    leader_row_sql = "struct(own_leader.match_uid uid, struct(uid match_uid, own_leader.overlap) partner, 0L n_tied)"
    # A user belongs to at most two groups, each of which contributes one tie count.
    best_match = expr(
        "min(struct(-score, partner, score)) FILTER (WHERE partner IS NOT NULL) AS best"
    )
    tie_counts = expr(
        "collect_list(struct(score, n_tied)) FILTER (WHERE n_tied > 0) AS counts"
    )
    n_tied_sql = "aggregate(counts, 0L, (n, own) -> n + if(own.score = best.score, own.n_tied, 0)) AS n_tied"
    return (
        splittable(top_per_group(per_score, GROUP, [desc("score")], 1))
        .join(hint_shuffle_join(profiles.memberships()), GROUP)
        .selectExpr(
            "score",
            f"inline(array({member_row_sql}, if(id = leader, NULL, {leader_row_sql})))",
        )
        .filter("uid IS NOT NULL")
        .groupBy("uid")
        .agg(best_match, tie_counts)
        .selectExpr(
            "uid",
            "best.partner.match_uid",
            "best.score",
            "best.partner.overlap",
            n_tied_sql,
        )
    )


def all_best_matches(profiles: Profiles) -> DataFrame:
    """Return ``(uid, match_uid, overlap)`` for every match tied for a user's best score."""
    links = materialize(_find_links_above_seeds(profiles))
    best_groups = materialize(_select_best_groups(links, profiles))
    pairs = _expand_to_member_pairs(
        _filter_links_by_best_score(best_groups, links, GROUP),
        best_groups,
        _get_partner_memberships(profiles),
    )
    return pairs.filter("uid != match_uid").select("uid", "match_uid", "overlap")


def mutual_best_matches(profiles: Profiles) -> DataFrame:
    """Return one ``(uid, match_uid, overlap)`` row per pair in which neither user has a better match."""
    links = materialize(_find_links_above_seeds(profiles))
    best_groups = materialize(_select_best_groups(links, profiles))
    partners = best_groups.selectExpr(*PARTNER_SELECT_EXPRS, "score")
    pairs = _expand_to_member_pairs(
        _filter_links_by_best_score(
            partners,
            _filter_links_by_best_score(best_groups, links, GROUP),
            MATCH_GROUP_KEYS,
        ),
        best_groups,
        partners,
    )
    return pairs.filter("uid < match_uid").select("uid", "match_uid", "overlap")


def update_best_matches(
    edges: DataFrame, previous_matches: DataFrame, changed_uids: DataFrame
) -> DataFrame:
    """Incrementally update every user's best ``(uid, match_uid, overlap)``, given the ``uid`` of all changed users.

    Only users who changed, or whose match changed, need a full search. For the rest, the previous match is still the
    best among unchanged users, so they are compared only with changed users, using the previous overlap as threshold.
    """
    columns = ["uid", "match_uid", "overlap"]
    profiles = prepare_profiles(edges)
    stale_matches = previous_matches.join(
        changed_uids.toDF("match_uid"), "match_uid", "left_semi"
    )
    affected_uids = materialize(
        changed_uids.union(stale_matches.select("uid")).distinct()
    )
    recomputed_matches = top_matches(profiles.subset(affected_uids), 1, profiles)

    valid_matches = previous_matches.join(affected_uids, "uid", "left_anti")
    unaffected_profiles = profiles.subset(affected_uids, inside=False)
    changed_profiles = profiles.subset(changed_uids)
    cutoffs = valid_matches.join(
        profiles.users.selectExpr("uid AS match_uid", "id AS cutoff"), "match_uid"
    )
    thresholds = unaffected_profiles.users.join(cutoffs, "uid").selectExpr(
        "id", "leader", "overlap AS floor", "cutoff"
    )
    candidates = (
        _rank_partners(
            search.find_links(unaffected_profiles, changed_profiles, thresholds),
            unaffected_profiles,
            changed_profiles,
            1,
        )
        .select(columns)
        .unionByName(valid_matches)
    )
    return top_per_group(candidates, ["uid"], [desc("overlap"), "match_uid"], 1).union(
        recomputed_matches.select(columns)
    )


def find_links_by_overlap(profiles: Profiles, min_overlap: int) -> DataFrame:
    """Return the group pairs that share at least ``min_overlap`` words, in the format of ``search.find_links``."""
    return search.find_links(
        profiles,
        profiles,
        profiles.users.select("id", "leader", lit(min_overlap).alias("floor")),
    )


def find_overlapping_pairs(profiles: Profiles, min_overlap: int) -> DataFrame:
    """Return ``(uid, match_uid, overlap)`` in both directions for all users sharing at least ``min_overlap`` words."""
    pairs = _expand_to_member_pairs(
        find_links_by_overlap(profiles, min_overlap),
        profiles.memberships(),
        _get_partner_memberships(profiles),
    )
    return (
        pairs.filter("uid != match_uid")
        .groupBy("uid", "match_uid")
        .agg(F.max("overlap").alias("overlap"))
    )


def find_jaccard_pairs(
    edges: DataFrame, min_jaccard: float = 0.5, common_from: int = COMMON_WORD_USERS
) -> DataFrame:
    """Return one ``(uid, match_uid, overlap, jaccard)`` row per pair with Jaccard similarity >= ``min_jaccard``."""
    profiles = prepare_profiles(edges, common_from=common_from)
    vocab_sizes = materialize(edges.groupBy("uid").agg(count("*").alias("n_words")))
    min_overlap = ceil(col("n_words") * min_jaccard - 1e-9)
    thresholds = profiles.users.join(vocab_sizes, "uid").select(
        "id", "leader", min_overlap.alias("floor")
    )
    members = profiles.memberships().join(vocab_sizes, "uid")
    group_vocab_sizes = members.select(*GROUP, "n_words").distinct()
    match_size_exprs = ["leader AS match_leader", "common", "n_words AS match_n_words"]
    # Group members differ only in vocabulary size here, so filter per size before expanding to user pairs.
    links = (
        search.find_links(profiles, profiles, thresholds)
        .join(group_vocab_sizes, GROUP)
        .join(group_vocab_sizes.selectExpr(*match_size_exprs), MATCH_GROUP_KEYS)
        .withColumn("jaccard", expr("overlap / (n_words + match_n_words - overlap)"))
        .filter(col("jaccard") >= min_jaccard)
    )
    pairs = _expand_to_member_pairs(
        links,
        members,
        members.selectExpr(*PARTNER_SELECT_EXPRS, "n_words AS match_n_words"),
    )
    pairs = pairs.filter("uid < match_uid").groupBy("uid", "match_uid")
    return pairs.agg(
        F.max("overlap").alias("overlap"), F.max("jaccard").alias("jaccard")
    )


def find_approximate_matches(
    edges: DataFrame, k: int = 1, champions: int = 6
) -> DataFrame:
    """Return the approximate top ``k`` ``(uid, match_uid, overlap)`` rows for every user who has a match.

    The cost per edge is fixed and the overlaps are exact. More ``champions`` per word improve recall.
    """
    profiles = build_profiles(
        edges, build_dictionary(edges, min_users=2, repeatable=True)
    )
    return select_top_seeds(profiles, k, champions).select(
        "uid", "match_uid", "overlap"
    )


def select_top_seeds(profiles: Profiles, k: int, champions: int) -> DataFrame:
    seeds = search.find_seed_matches(profiles, profiles, k, champions, tried=k + 9)
    return top_per_group(seeds, ["id"], [desc("score"), "match_id"], k)


def find_rare_word_best_matches(edges: DataFrame, max_users: int = 50) -> DataFrame:
    """Run ``all_best_matches`` on only the words used by at most ``max_users`` users."""
    rare_words = build_dictionary(edges, min_users=2).filter(
        col("n_users") <= max_users
    )
    return all_best_matches(build_profiles(edges, rare_words))


def find_idf_weighted_matches(edges: DataFrame) -> DataFrame:
    """Return each user's best ``(uid, match_uid, score)``, weighting a word used by n of N users by ln(N / n)."""
    total_users = edges.select("uid").distinct().count()
    idf_weight = rint(log(lit(total_users) / col("n_users")) * IDF_SCALE)
    matches = top_matches(
        build_profiles(
            edges, build_dictionary(edges, min_users=2).withColumn("weight", idf_weight)
        ),
        1,
    )
    return matches.select("uid", "match_uid", (col("score") / IDF_SCALE).alias("score"))


def find_nearby_matches(
    edges: DataFrame, geo_filter: GeoFilter, common_from: int = COMMON_WORD_USERS
) -> DataFrame:
    """Return each geolocated user's best ``(uid, match_uid, overlap, distance_km)`` within the filter's radius."""
    profiles = prepare_profiles(
        materialize(edges.join(geo_filter.positions, "uid", "left_semi")),
        geo_filter,
        common_from,
    )
    locations = profiles.users.select("uid", "place")
    matches = (
        top_matches(profiles, 1)
        .join(locations, "uid")
        .join(locations.toDF("match_uid", "match_place"), "match_uid")
    )
    distance = distance_km(col("place"), col("match_place"))
    return matches.select("uid", "match_uid", "overlap", distance.alias("distance_km"))


def find_top_matches_among(
    query_edges: DataFrame, index_edges: DataFrame, k: int
) -> DataFrame:
    """Run ``top_matches`` for ``query_edges`` against ``index_edges``, scanning the latter up to three times."""
    dictionary = build_dictionary(index_edges)
    return top_matches(
        build_profiles(query_edges, dictionary),
        k,
        build_profiles(index_edges, dictionary),
    )


def _get_partner_memberships(profiles: Profiles) -> DataFrame:
    return profiles.memberships().selectExpr(*PARTNER_SELECT_EXPRS)


def _expand_to_member_pairs(
    links: DataFrame, members: DataFrame, partners: DataFrame
) -> DataFrame:
    """Expand group links into user pairs by joining them to ``members`` and ``partners`` on their shared columns.

    Both joins are salted to avoid skew from large groups: users are hashed into slices and links replicated to each.
    """
    for prefix, users in (("", members), ("match_", partners)):
        n_slices = f"ceil({prefix}n_members / {MEMBERS_PER_SLICE})"
        salted_users = users.selectExpr(
            "*", f"pmod(xxhash64({prefix}uid), {n_slices}) AS slice"
        )
        replicated_links = links.selectExpr(
            "*", f"explode(sequence(0, {n_slices} - 1)) AS slice"
        )
        join_keys = [
            column
            for column in salted_users.columns
            if column in replicated_links.columns
        ]
        links = (
            repartition_without_coalescing(replicated_links, *join_keys)
            .join(hint_shuffle_join(salted_users), join_keys)
            .drop("slice")
        )
    return links


def _rank_partners(
    links: DataFrame, queries: Profiles, index: Profiles, k: int
) -> DataFrame:
    """Convert group links into each user's top ``k`` matches.

    Only a group's first ``k + 1`` members can rank in the top ``k``; the extra one allows for dropping a self-match.
    """
    sort_order = [desc("score"), "match_uid"]
    partners = links.join(
        top_per_group(
            _get_partner_memberships(index), MATCH_GROUP_KEYS, ["match_uid"], k + 1
        ),
        MATCH_GROUP_KEYS,
    )
    candidates = (
        top_per_group(partners, GROUP, sort_order, k + 1)
        .transform(splittable)
        .join(queries.memberships(), GROUP)
        .filter("uid != match_uid")
        .repartition(queries.sorting_tasks, "uid")
        .groupBy("uid", "match_uid")
        .agg(F.max("score").alias("score"), F.max("overlap").alias("overlap"))
    )
    return top_per_group(candidates, ["uid"], sort_order, k, rank="match_rank")


def _find_links_above_seeds(profiles: Profiles) -> DataFrame:
    """Return a superset of each user's best-scoring links, including ties."""
    return search.find_links(
        profiles,
        profiles,
        search.compute_seed_thresholds(profiles, profiles, 1).drop("cutoff"),
    )


def _select_best_groups(links: DataFrame, profiles: Profiles) -> DataFrame:
    """Return ``(uid, leader, common, n_members, score)`` for the groups that give each user their best score."""
    group_scores = splittable(links.groupBy(GROUP).agg(F.max("score").alias("score")))
    member_scores = group_scores.join(profiles.memberships(), GROUP).select(
        "uid", *GROUP, "n_members", "score"
    )
    return top_per_group(member_scores, ["uid"], [desc("score")], 1, with_ties=True)


def _filter_links_by_best_score(
    best_groups: DataFrame, links: DataFrame, group_keys: list[str]
) -> DataFrame:
    return links.join(
        best_groups.select(*group_keys, "score").distinct(), [*group_keys, "score"]
    )
