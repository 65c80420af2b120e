"""User vocabularies indexed so that most user pairs can be pruned without comparing their words.

Words are ordered from common to rare. A *posting* is one (user, word) entry, and its *tail* is that word plus all of
the user's more common words. Every word two users share lies in the tails of their rarest shared word, so a summary
of each tail (size, weight and bitmap signature) gives an upper bound on their overlap from just two postings.

A user's *core* is the set of their high-frequency words. Users with identical cores form a group, and only its
*leader*, the member with the lowest id, is compared on those common words. A large group of duplicate accounts, or of
users with little more than one popular word, therefore costs no more than a single user.
"""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, shiftright

from wordkin.functions.geo import cells_within
from wordkin.operators.partitioning import (
    num_tasks_for_table,
    fits_broadcast,
    hint_shuffle_join,
    splittable,
    repartition_across_cores,
    num_tasks_for_items,
    tiered_join,
)
from wordkin.sources.scratch import materialize

# A word's code is a unique number whose high bits hold its frequency level: log2 of its user count, in quarter
# steps. Codes therefore sort by frequency, and a vocabulary is a plain array of numbers.
LEVEL_SHIFT = 55
LEVELS_PER_DOUBLING = 4

COMMON_WORD_USERS = 256
SIGNATURE_LANES = tuple(f"lane{number}" for number in range(6))

# Target postings per task for stages that expand each posting into many rows, and for those that only hold them.
POSTINGS_TO_EXPAND = 125_000
MAX_IN_MEMORY_POSTINGS = 5_000_000
# Target postings per task for stages that sort one or two rows per posting.
POSTINGS_TO_SORT = 500_000


@dataclass(frozen=True)
class GeoFilter:
    """Limits matching to users within ``radius_km`` of each other. ``positions`` holds ``(uid, lon, lat)``."""

    positions: DataFrame
    radius_km: float


@dataclass(frozen=True)
class Profiles:
    """User vocabularies prepared for matching.

    ``users`` holds each user's word codes from common to rare, a numeric ``id`` in the same order as ``uid``, and the
    leader and size of their core group. Callers that have persisted an index's ``postings`` can pass the postings
    for the query words as ``wanted_postings``.
    """

    users: DataFrame
    weighted: bool
    radius_km: float | None
    wanted_postings: DataFrame | None = None

    @property
    def located(self) -> bool:
        return self.radius_km is not None

    @cached_property
    def n_postings(self) -> int:
        return _count_postings(self.users)

    @property
    def expanding_tasks(self) -> int:
        """The number of tasks for a stage that aggregates many rows per posting."""
        return num_tasks_for_items(
            self.users.sparkSession, self.n_postings, POSTINGS_TO_EXPAND
        )

    @property
    def sorting_tasks(self) -> int:
        """The number of tasks for a stage that sorts the postings."""
        return num_tasks_for_items(
            self.users.sparkSession, self.n_postings, POSTINGS_TO_SORT
        )

    @property
    def holding_tasks(self) -> int:
        """The number of tasks needed to hold the vocabularies in memory."""
        return num_tasks_for_items(
            self.users.sparkSession, self.n_postings, MAX_IN_MEMORY_POSTINGS
        )

    def weight_of_first(self, n_words: str) -> str:
        """Return SQL for the total weight of a user's ``n_words`` most common words."""
        return (
            f"aggregate(slice(weights, 1, {n_words}), 0L, (sum, w) -> sum + w)"
            if self.weighted
            else n_words
        )

    def subset(self, uids: DataFrame, inside: bool = True) -> "Profiles":
        """Filter to the users in ``uids``, or to those not in it if ``inside`` is false.

        Ids are preserved and groups are recomputed within the subset.
        """
        filtered_users = self.users.join(
            uids, "uid", "left_semi" if inside else "left_anti"
        )
        with_cores = filtered_users.selectExpr(
            "* EXCEPT (leader, n_members)", "coalesce(leader, id) AS core"
        )
        return replace(self, users=_assign_groups(materialize(with_cores)))

    def memberships(self) -> DataFrame:
        """Return ``(uid, id, leader, common, n_members)`` for each user's singleton group and core group, if any."""
        groups_sql = "struct(id AS leader, false AS common, 1L AS n_members), struct(leader, true AS common, n_members)"
        return self.users.selectExpr(
            "uid", "id", f"inline(array({groups_sql}))"
        ).filter("leader IS NOT NULL")

    def words(self) -> DataFrame:
        """Explode the vocabularies into one row per user and word.

        ``delegated`` is the total weight of the common words matched through the user's leader; it is null for leaders.
        """
        return (
            self.users.selectExpr(
                "*",
                f"if(id = leader, NULL, {self.weight_of_first('n_common')}) AS delegated",
            )
            .selectExpr(
                "*", "size(codes) AS n_words", "posexplode(codes) AS (pos, code)"
            )
            .selectExpr(
                "*",
                "pos < n_common AS common",
                "weights[pos] AS weight" if self.weighted else "1 AS weight",
                "pos + 1 AS tail_size",
            )
            .drop("uid", "codes", "weights", "n_common", "leader", "n_members", "pos")
        )

    @cached_property
    def codes(self) -> DataFrame | None:
        """The distinct ``code`` values, for filtering another table, or None if they are too large to broadcast."""
        codes = materialize(self.users.selectExpr("explode(codes) AS code").distinct())
        return broadcast(codes) if fits_broadcast(codes) else None

    @cached_property
    def postings(self) -> DataFrame:
        """The result of ``tails``, materialized once."""
        return materialize(
            replace(self, users=repartition_across_cores(self.users, "id")).tails()
        )

    def tails(self) -> DataFrame:
        """Return ``words`` with tail summaries. ``collisions`` counts the words whose signature bit was already set.

        Weighted profiles also summarize the *rest* of each tail, which excludes the posting's own word: its maximum
        weight, a signature of its *heavy* words (above the user's mean weight), and the maximum weight of the
        remaining *light* words.

        No shuffle is needed if the users are partitioned by ``id``.
        """
        tail_window = (
            "OVER (PARTITION BY id ORDER BY tail_size ROWS UNBOUNDED PRECEDING)"
        )
        summary_exprs = [
            f"coalesce(bit_or(if(bit DIV 64 = {lane_index}, shiftleft(1L, bit % 64), 0L)) {tail_window}, 0L) AS {lane}"
            for lane_index, lane in enumerate(SIGNATURE_LANES)
        ]
        words = self.words().selectExpr(
            "*", f"int(pmod(xxhash64(code), {64 * len(SIGNATURE_LANES)})) AS bit"
        )
        bits_set = " + ".join(f"bit_count({lane})" for lane in SIGNATURE_LANES)
        collision_exprs = [f"tail_size - ({bits_set}) AS collisions"]
        if self.weighted:
            rest_window = "OVER (PARTITION BY id ORDER BY tail_size ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
            words = words.selectExpr(
                "*", "weight > avg(weight) OVER (PARTITION BY id) AS heavy"
            )
            summary_exprs += [
                f"{agg_func}(weight) {tail_window} AS tail_{agg_func}"
                for agg_func in ("sum", "min", "max")
            ]
            summary_exprs += [
                f"coalesce(max(weight) {rest_window}, 0) AS rest_max",
                f"coalesce(max(if(heavy, 0, weight)) {rest_window}, 0) AS light_max",
                f"coalesce(bit_or(if(heavy, shiftleft(1L, bit % 64), 0L)) {rest_window}, 0L) AS heavy_lane",
                f"coalesce(sum(int(heavy)) {rest_window}, 0) AS n_heavy",
            ]
            collision_exprs += ["n_heavy - bit_count(heavy_lane) AS heavy_collisions"]
        return (
            words.selectExpr("*", *summary_exprs)
            .selectExpr("*", *collision_exprs)
            .drop("bit", "heavy", "n_heavy")
        )


def level_sql(n_users: str | int) -> str:
    return f"floor({LEVELS_PER_DOUBLING} * log2({n_users}))"


def n_users_sql(code: str) -> str:
    """Return SQL that estimates a word's user count from its code."""
    return f"pow(2, shiftright({code}, {LEVEL_SHIFT}) / {LEVELS_PER_DOUBLING})"


def build_dictionary(
    edges: DataFrame,
    min_users: int = 1,
    common_from: int = COMMON_WORD_USERS,
    repeatable: bool = False,
) -> DataFrame:
    """Return ``(word, n_users, common, code)`` for words used by at least ``min_users`` users.

    Code order within a level is nondeterministic unless ``repeatable`` is set. Exact results do not depend on it.
    """
    level = level_sql("n_users")
    counts = (
        edges.groupBy("word")
        .agg(count("*").alias("n_users"))
        .filter(f"n_users >= {min_users}")
    )
    if repeatable:
        counts = counts.orderBy("word")
    return materialize(
        counts.selectExpr(
            "*",
            f"{level} >= {level_sql(common_from)} AS common",
            f"shiftleft({level}, {LEVEL_SHIFT}) + monotonically_increasing_id() AS code",
        )
    )


def build_profiles(
    edges: DataFrame, dictionary: DataFrame, geo_filter: GeoFilter | None = None
) -> Profiles:
    """Build profiles from distinct ``(uid, word)`` edges, dropping words that are not in the dictionary.

    Either input may have a non-negative integer ``weight``. Each user's words are collected into one row, so
    vocabularies must be capped or come from one stored list. With a large dictionary the edges are scanned twice.
    """
    entries = tiered_join(edges, dictionary, "word", shiftright("code", LEVEL_SHIFT))
    weighted = "weight" in entries.columns
    entry_sql = "struct(code, bigint(weight) AS weight)" if weighted else "code"
    array_exprs = (
        ["entries.code AS codes", "entries.weight AS weights"]
        if weighted
        else ["entries AS codes"]
    )
    users = entries.groupBy("uid").agg(
        expr(f"sort_array(collect_list({entry_sql}), false) AS entries"),
        expr("int(count_if(common)) AS n_common"),
    )
    core_sql = "slice(entries, 1, n_common)"
    if geo_filter:
        users = users.join(_assign_grid_cells(geo_filter), "uid")
        core_sql = f"struct({core_sql}, place)"
    users = materialize(
        users.orderBy("uid").selectExpr(
            "* EXCEPT (entries)",
            *array_exprs,
            "monotonically_increasing_id() AS id",
            # Give users without a core a unique key to avoid skew when assigning groups.
            f"unhex(sha2(if(n_common > 0, to_json({core_sql}), concat('#', uid)), 256)) AS core",
        )
    )
    return Profiles(
        _assign_groups(users), weighted, geo_filter.radius_km if geo_filter else None
    )


def _assign_groups(users: DataFrame) -> DataFrame:
    """Replace the ``core`` of materialized users with its group's ``leader`` and ``n_members``, and repartition."""
    cores = (
        users.filter("n_common > 0")
        .groupBy("core")
        .agg(F.min("id").alias("first_id"), count("*").alias("n"))
    )
    grouped = users.join(
        hint_shuffle_join(splittable(cores.filter("n > 1"))), "core", "left"
    ).selectExpr(
        "* EXCEPT (core, first_id, n)",
        "if(n_common > 0, coalesce(first_id, id), NULL) AS leader",
        "if(n_common > 0, coalesce(n, 1), NULL) AS n_members",
    )
    # Downstream tasks sort each partition's postings, which are many times larger than the vocabulary arrays.
    n_tasks = num_tasks_for_items(
        users.sparkSession, _count_postings(users), POSTINGS_TO_SORT
    )
    return materialize(
        grouped.repartition(max(n_tasks, num_tasks_for_table(users)), "id")
    )


def _count_postings(users: DataFrame) -> int:
    return users.selectExpr("coalesce(sum(size(codes)), 0)").first()[0]


def _assign_grid_cells(geo_filter: GeoFilter) -> DataFrame:
    cell_km = max(2.0 * geo_filter.radius_km, 1.0)
    location = col("place")
    return geo_filter.positions.selectExpr(
        "uid", "struct(lon, lat) AS place"
    ).withColumns(
        {
            "cell": cells_within(location, 0, cell_km)[0],
            "cells": cells_within(location, geo_filter.radius_km, cell_km),
        }
    )
