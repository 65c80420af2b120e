"""The exact set similarity join that underlies all matching.

A naive join on words would produce every pair of users who share a popular word. Instead:

1. ``compute_seed_thresholds`` scores each user against a few likely matches. The k-th best of these scores is a
   threshold (the ``floor`` column) that the user's true top k matches must reach.
2. ``find_links`` probes the index only with words whose tail weight can reach the threshold, which skips a user's
   most common words, and joins only postings whose tail signatures overlap enough.
3. The few remaining candidate pairs are scored on their full vocabularies.

Each step prunes only pairs that are provably below the threshold, so the seeds affect speed but never the result.
A pair's ``score`` is the sum of the smaller of their two weights for each shared word; ``overlap`` counts those words.

The filters follow Xiao et al., "Top-k set similarity joins" (2009), Wang et al., "Can we beat the prefix filtering?"
(2012) and Sandes et al., "Bitmap filter" (2017).
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from wordkin.functions.geo import distance_km
from wordkin.matching.profiles import SIGNATURE_LANES, Profiles, n_users_sql
from wordkin.operators.grouping import top_per_group
from wordkin.operators.partitioning import (
    join_with_fixed_partitions,
    hint_shuffle_join,
    get_shuffle_partitions,
)
from wordkin.sources.scratch import materialize

# A vocabulary of SMALL_VOCABULARY_SIZE words reads as many champion list entries in total as one of TYPICAL_WORDS,
# and gets EXTRA_CANDIDATES more seeds.
TYPICAL_WORDS = 50
SMALL_VOCABULARY_SIZE = 7
EXTRA_CANDIDATES = 22

# A word's postings are joined in slices (salt buckets) of about this size to avoid skew from popular words. Slices
# follow tail size bands, two per doubling, and a probe skips the slices whose tails are too short to match it.
# Probes are replicated per slice, so the slice count is capped at the larger of the band count and the parallelism.
POSTINGS_PER_SLICE = 2048
SIZE_BANDS = 10

# Extending the probed prefix by a fifth of the threshold makes it possible to require several hits per candidate.
# Near-duplicates get less slack, since their threshold alone already prunes all but equally similar users.
SLACK_DIVISOR = 5


def find_seed_matches(
    queries: Profiles, index: Profiles, k: int, champions: int, tried: int
) -> DataFrame:
    """Compute the exact ``score`` and ``overlap`` for each query user's top ``tried`` candidates.

    Each word has a champion list of the ``champions`` users with the largest tails. Candidates are ranked by how many
    of the query's words list them. A common word also lists its lowest-id users, who win ties for the top ``k``.

    ``champions`` and ``tried`` apply to a typical vocabulary and are scaled up for a small one, which has few votes to
    rank by and a threshold so low that underestimating it by one would admit a large share of a common word's users.
    """
    join_keys = ["code", "cell"] if index.located else ["code"]
    payload_cols = [
        "id",
        *(["weight"] if queries.weighted or index.weighted else []),
        *(["place"] if index.located else []),
    ]
    words = index.words() if queries is index else _prune_postings(queries, index)
    entries = words.selectExpr(
        "*", "explode(if(common, array(false, true), array(false))) AS for_ties"
    )
    sort_order = [
        expr(f"if(for_ties, 0, {metric})").desc() for metric in ("weight", "tail_size")
    ]
    max_list_size = max(champions * TYPICAL_WORDS // SMALL_VOCABULARY_SIZE, k + 1)
    top_entries = top_per_group(
        entries,
        [*join_keys, "for_ties"],
        [*sort_order, "id"],
        max_list_size,
        rank="turn",
    )
    sorted_entries = sort_array(collect_list(struct("turn", *payload_cols)))
    champion_lists = top_entries.groupBy(*join_keys, "for_ties").agg(
        sorted_entries.alias("nominees")
    )
    # The join copies a word's champion list to every posting. Parallel arrays are far smaller than an array of structs.
    array_cols = [f"nominee_{name}s" for name in payload_cols]
    champion_lists = champion_lists.selectExpr(
        *join_keys,
        "for_ties",
        *(f"nominees.{name} AS nominee_{name}s" for name in payload_cols),
    )

    list_size_sql = f"if(for_ties, {k + 1}, greatest({champions * TYPICAL_WORDS} DIV n_words, {champions // 2 + 1}))"
    candidate = struct(
        *(expr(f"nominee_{name}s[turn]").alias(name) for name in payload_cols)
    )
    vote_sql = "least(a.weight, b.weight)" if "weight" in payload_cols else "1"
    votes = (
        hint_shuffle_join(queries.words())
        .join(champion_lists, join_keys)
        .selectExpr(
            *payload_cols,
            "n_words",
            *(
                f"slice({name}, 1, int({list_size_sql})) AS {name}"
                for name in array_cols
            ),
        )
        .repartition(queries.expanding_tasks, "id")
        .selectExpr("*", "posexplode(nominee_ids) AS (turn, nominee_id)")
        .select(*payload_cols, "n_words", candidate.alias("b"))
        .alias("a")
        .filter(_is_within_radius(index))
        .groupBy("a.id", "n_words", col("b.id").alias("match_id"))
        .agg(expr(f"sum({vote_sql}) AS votes"))
    )
    # Keep one extra candidate, since query users can appear among their own candidates.
    ranked = top_per_group(
        votes,
        ["id"],
        [desc("votes"), "match_id"],
        tried + 1 + EXTRA_CANDIDATES,
        rank="position",
    )
    top_candidates = ranked.filter(
        f"position <= {tried + 1} + {EXTRA_CANDIDATES * SMALL_VOCABULARY_SIZE} DIV n_words"
    )
    if queries is index:
        top_candidates = top_candidates.filter("id != match_id")
    seeds = _score_pairs(
        top_candidates.select("id", "match_id"), queries, index
    ).filter("uid != match_uid")
    return seeds.select(
        "id", "uid", "leader", "match_id", "match_uid", "score", "overlap"
    )


def compute_seed_thresholds(queries: Profiles, index: Profiles, k: int) -> DataFrame:
    """Return ``(id, leader, floor, cutoff)`` with the score and id of each query user's k-th best seed, if any."""
    seeds = find_seed_matches(queries, index, k, champions=3 + k // 3, tried=2 * k + 3)
    ranked = top_per_group(
        seeds, ["id"], [desc("score"), "match_id"], k, rank="position"
    )
    return ranked.filter(f"position = {k}").selectExpr(
        "id", "leader", "score AS floor", "match_id AS cutoff"
    )


def find_links(queries: Profiles, index: Profiles, thresholds: DataFrame) -> DataFrame:
    """Return every pair of groups whose score reaches the threshold of some member of the query group.

    ``thresholds`` holds one ``(id, leader, floor)`` row per query user; a missing row means a threshold of 0. If it
    also has a ``cutoff`` column, matches with a higher id than the cutoff must strictly exceed the threshold.

    The result holds ``(leader, match_leader, common, score, overlap)``, the group sizes ``n_members`` and
    ``match_n_members``, and the matched group's ``first_uid``. Rows with ``common`` false pair two users who share an
    uncommon word and carry their full score. The other rows pair two core groups, or one with itself; their score is
    the full score of every member pair that shares no uncommon word.
    """
    is_leader_pair = "id = leader AND match_id = match_leader AND (uid != match_uid OR n_members + match_n_members > 2)"
    user_struct = "struct(false AS common, score, overlap, 1L AS n_members, 1L AS match_n_members)"
    core_struct = "struct(true AS common, core_score AS score, core_overlap AS overlap, n_members, match_n_members)"
    user_link_sql = (
        f"if(uid != match_uid AND overlap > core_overlap, {user_struct}, NULL)"
    )
    core_link_sql = f"if({is_leader_pair} AND core_overlap > 0, {core_struct}, NULL)"
    group_exprs = ["id AS leader", "match_id AS match_leader", "match_uid AS first_uid"]
    return (
        _score_pairs(_generate_candidates(queries, index, thresholds), queries, index)
        .selectExpr(
            *group_exprs, "floor", f"inline(array({user_link_sql}, {core_link_sql}))"
        )
        .filter("score >= floor")
        .drop("floor")
    )


def _generate_candidates(
    queries: Profiles, index: Profiles, thresholds: DataFrame
) -> DataFrame:
    """Return the ``(id, match_id, floor)`` candidate pairs that pass all pruning filters."""
    max_slices = max(
        SIZE_BANDS, index.users.sparkSession.sparkContext.defaultParallelism
    )
    n_slices = (
        f"least(ceil({n_users_sql('code')} / {POSTINGS_PER_SLICE}), {max_slices})"
    )
    is_searchable = "NOT common OR delegated IS NULL"
    query_postings = _with_thresholds(queries, thresholds).tails().filter(is_searchable)
    if queries is index:
        postings = query_postings = materialize(query_postings)
    else:
        postings = _prune_postings(queries, index).filter(is_searchable)
    probes = query_postings.filter(
        f"{'tail_sum' if queries.weighted else 'tail_size'} >= bar"
    ).selectExpr(
        "*",
        f"{_min_words_for_score_sql('bar', queries)} AS words_to_tie",
        f"{_min_words_for_score_sql('(bar + 1)', queries)} AS words_to_win",
    )
    probes = probes.selectExpr(
        "*",
        f"explode(sequence({_slice_sql('words_to_tie', n_slices, '0')}, {n_slices} - 1)) AS slice",
    )
    posting_slice = _slice_sql("tail_size", n_slices, f"pmod(xxhash64(id), {n_slices})")
    postings = postings.drop("floor", "cutoff", "bar").selectExpr(
        "*", f"{posting_slice} AS slice"
    )

    # This predicate is the hot path. Keep it short, as the JVM does not JIT-compile oversized generated methods.
    shared_bits = " + ".join(
        f"bit_count(a.{lane} & b.{lane})" for lane in SIGNATURE_LANES
    )
    max_overlap = f"{shared_bits} + least(a.collisions, b.collisions)"
    overlap_filter = f"{max_overlap} >= if(b.id > cutoff, words_to_win, words_to_tie)"
    join_condition = expr(f"a.code = b.code AND a.slice = b.slice AND {overlap_filter}")
    if index.weighted:
        join_condition &= expr(
            f"b.tail_sum >= bar AND {_weight_bound_sql(max_overlap)} >= if(b.id > cutoff, bar + 1, bar)"
        )
    if queries is index:
        join_condition &= expr("a.common OR a.id != b.id")
    if index.located:
        probes = probes.withColumn("cell", explode("cells"))
        join_condition &= expr("a.cell = b.cell") & _is_within_radius(index)

    # For a true match, the joined postings total more than floor - bar in weight, or cover all non-delegated weight.
    required_weight = (
        "least(floor - bar + 1, floor - coalesce(least(a.delegated, b.delegated), 0))"
    )
    return (
        probes.alias("a")
        .join(hint_shuffle_join(postings).alias("b"), join_condition)
        .selectExpr(
            "a.id",
            "b.id AS match_id",
            "if(b.id > cutoff, floor + 1, floor) AS floor",
            f"{required_weight} AS needed",
            "least(a.weight, b.weight) AS weight",
        )
        .repartition(
            max(queries.expanding_tasks, index.holding_tasks), "id", "match_id"
        )
        .groupBy("id", "match_id", "floor")
        .agg(expr("sum(weight) >= max(needed) AS enough"))
        .filter("enough")
        .drop("enough")
    )


def _weight_bound_sql(max_overlap: str) -> str:
    """Return SQL for an upper bound on the score of two postings' tails that share at most ``max_overlap`` words.

    The postings' own word counts exactly. Any other is bounded by the light weight, unless it is heavy for both users.
    """
    heavy_bound = "least(a.rest_max, b.rest_max)"
    light_bound = f"least({heavy_bound}, greatest(a.light_max, b.light_max))"
    n_heavy = "bit_count(a.heavy_lane & b.heavy_lane) + least(a.heavy_collisions, b.heavy_collisions)"
    return f"least(a.weight, b.weight) + ({max_overlap} - 1) * {light_bound} + ({n_heavy}) * ({heavy_bound} - {light_bound})"


def _slice_sql(tail_size: str, n_slices: str, salt: str) -> str:
    """Return SQL for a slice number that increases with tail size.

    A ``salt`` below ``n_slices`` selects among the slices of the tail's size band.
    """
    band = f"least(floor(2 * log2(greatest({tail_size}, 1))), {SIZE_BANDS - 1})"
    return f"({band} * {n_slices} + {salt}) DIV {SIZE_BANDS}"


def _min_words_for_score_sql(score: str, queries: Profiles) -> str:
    """Return SQL for a lower bound on the number of words from a posting's tail needed to reach ``score``."""
    if not queries.weighted:
        return score
    bound_from_min_weight = f"tail_size - (tail_sum - {score}) DIV nullif(tail_min, 0)"
    bound_from_max_weight = f"({score} + tail_max - 1) DIV nullif(tail_max, 0)"
    return f"coalesce(greatest({bound_from_min_weight}, {bound_from_max_weight}), 0)"


def _with_thresholds(queries: Profiles, thresholds: DataFrame) -> Profiles:
    """Add ``floor``, ``cutoff`` and the probe threshold ``bar`` to every query user.

    A leader takes the least restrictive threshold in its group.
    """
    no_cutoff = f"{2**63 - 1}L"
    cutoff = "cutoff" if "cutoff" in thresholds.columns else no_cutoff
    min_thresholds = (
        thresholds.selectExpr(
            "explode(if(id != leader, array(id, leader), array(id))) AS id",
            "floor",
            f"{cutoff} AS last",
        )
        .groupBy("id")
        .agg(
            expr("max(struct(-floor, floor, last)) AS laxest"),
            count("*").alias("n_floors"),
        )
    )
    has_all_thresholds = "n_floors = if(id = leader, n_members, 1)"
    n_tasks = max(
        get_shuffle_partitions(thresholds.sparkSession), queries.sorting_tasks
    )
    users = join_with_fixed_partitions(
        queries.users, min_thresholds, "id", n_tasks, "left"
    )
    users = users.selectExpr(
        "* EXCEPT (laxest, n_floors)",
        f"if({has_all_thresholds}, laxest.floor, 0L) AS floor",
        f"if({has_all_thresholds}, laxest.last, {no_cutoff}) AS cutoff",
    )
    slack = f"greatest(least(floor, {queries.weight_of_first('size(codes)')} - floor), 0) DIV {SLACK_DIVISOR}"
    return replace(queries, users=users.selectExpr("*", f"floor - {slack} AS bar"))


def _prune_postings(queries: Profiles, index: Profiles) -> DataFrame:
    """Filter the index postings to the query words, to avoid shuffling a large index for a few queries.

    If there are too many query words to broadcast, return all postings, as filtering would itself need a shuffle.
    """
    if index.wanted_postings is not None:
        return index.wanted_postings
    if queries.codes is None:
        return index.postings
    return index.postings.join(queries.codes, "code", "left_semi")


def _is_within_radius(index: Profiles) -> Column:
    return (
        distance_km(col("a.place"), col("b.place")) <= index.radius_km
        if index.located
        else lit(True)
    )


def _score_pairs(pairs: DataFrame, queries: Profiles, index: Profiles) -> DataFrame:
    """Enrich ``(id, match_id)`` pairs with both users' details and their full and core-only score and overlap."""
    detail_cols = ["uid", "leader", "n_members"]
    profile_cols = [
        "id",
        *detail_cols,
        "codes",
        "n_common",
        *(["weights"] if index.weighted else []),
    ]
    query_users = queries.users.select(profile_cols)
    index_users = index.users.selectExpr(
        *(f"{name} AS match_{name}" for name in profile_cols)
    )
    passthrough_cols = [
        *pairs.columns,
        *detail_cols,
        *(f"match_{name}" for name in detail_cols),
    ]
    # The first join leaves copies of a vocabulary adjacent, and those sent to one task compress to about one copy. The
    # second join therefore uses the fewest tasks that can hold the index, regardless of the shuffle partition count.
    n_tasks = max(queries.holding_tasks, index.holding_tasks)
    joined = join_with_fixed_partitions(
        pairs.join(query_users.hint("merge"), "id"), index_users, "match_id", n_tasks
    )
    # Exploding a one-element array keeps the optimizer from repeating the intersection in later filters.
    joined = joined.selectExpr(
        "*", "explode(array(array_intersect(codes, match_codes))) AS shared"
    )

    if index.weighted:
        weight_sql = "least(weights[array_position(codes, c) - 1], match_weights[array_position(match_codes, c) - 1])"
        # The intersection preserves order, so core words come first.
        shared_core_sql = "filter(shared, c -> n_common > 0 AND c >= codes[greatest(n_common, 1) - 1])"
        score_parts_sql = f"struct(transform(shared, c -> {weight_sql}) AS parts, size({shared_core_sql}) AS n_core)"
        score, core_score = (
            f"aggregate({array_sql}, 0L, (sum, w) -> sum + w)"
            for array_sql in ("parts", "slice(parts, 1, n_core)")
        )
        return joined.selectExpr(
            *passthrough_cols, f"inline(array({score_parts_sql}))"
        ).selectExpr(
            *passthrough_cols,
            f"inline(array(struct({score} AS score, {core_score} AS core_score)))",
            "bigint(size(parts)) AS overlap",
            "bigint(n_core) AS core_overlap",
        )
    shared_core_sql = "array_intersect(slice(codes, 1, n_common), shared)"
    overlaps = joined.selectExpr(
        *passthrough_cols,
        "bigint(size(shared)) AS overlap",
        f"bigint(size({shared_core_sql})) AS core_overlap",
    )
    return overlaps.selectExpr("*", "overlap AS score", "core_overlap AS core_score")
