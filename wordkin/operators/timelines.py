"""Operators over each user's events in time order.

A window partitioned only by user would put a high-volume account in a single task. To avoid this skew, these operators
range-partition events by user and time into evenly sized slices, sort within each slice, and propagate state across
slice boundaries using one summary row per user and slice.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from wordkin.functions.times import epoch_millis
from wordkin.operators.partitioning import splittable
from wordkin.operators.posts import project_posts
from wordkin.sources.scratch import materialize


def build_screen_name_history(
    posts: DataFrame, n_slices: int | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each user's screen name as ``(uid, period_no, uname, valid_from, valid_to)``."""
    observations = project_posts(
        posts, [epoch_millis(col("timestamp_ms")).alias("valid_from")]
    ).select("uid", "uname", "valid_from")
    names = (
        observations.dropna()
        .groupBy("uid", "valid_from")
        .agg(F.max("uname").alias("uname"))
    )
    within_slice_window = Window.partitionBy("uid", "slice").orderBy("valid_from")
    run_starts = materialize(
        _assign_range_slices(names, "valid_from", n_slices)
        .withColumn("previous", lag("uname").over(within_slice_window))
        .filter("previous IS DISTINCT FROM uname")
        .withColumns(
            {
                "position": row_number().over(within_slice_window),
                "next_start": lead("valid_from").over(within_slice_window),
            }
        )
    )

    # A slice's first run does not start a new period if the previous slice ended with the same name.
    cross_slice_window = Window.partitionBy("uid").orderBy("slice")
    later_slices_window = (
        Window.partitionBy("uid")
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_summaries = (
        run_starts.groupBy("uid", "slice")
        .agg(
            F.min(struct("valid_from", "uname", "next_start")).alias("first"),
            max_by("uname", "valid_from").alias("last_name"),
            count("*").alias("n_runs"),
        )
        .withColumn(
            "continues",
            lag("last_name").over(cross_slice_window).eqNullSafe(col("first.uname")),
        )
        .select(
            "uid",
            "slice",
            "continues",
            (
                expr("sum(n_runs - int(continues))").over(cross_slice_window)
                - col("n_runs")
            ).alias("offset"),
            expr("min(if(continues, first.next_start, first.valid_from))")
            .over(later_slices_window)
            .alias("later_start"),
        )
    )
    return (
        run_starts.join(slice_summaries, ["uid", "slice"])
        .filter("position > 1 OR NOT continues")
        .selectExpr(
            "uid",
            "int(offset + position) AS period_no",
            "uname",
            "valid_from",
            "coalesce(next_start, later_start) AS valid_to",
        )
    )


def as_of_join(
    probes: DataFrame, events: DataFrame, lookback: int, n_slices: int | None = None
) -> DataFrame:
    """Join each probe row to the latest ``event`` for its ``uid`` in ``[time - lookback, time]``, or null if none.

    Both inputs must have a ``uid`` and an integer ``time``. The ``event`` struct contains the event's time followed by
    its other columns, which break ties.
    """
    event = struct(
        "time", *(name for name in events.columns if name not in ("uid", "time"))
    )
    probe_rows = probes.select("uid", "time", struct("*").alias("probe"))
    timeline = events.select("uid", "time", event.alias("event")).unionByName(
        probe_rows, allowMissingColumns=True
    )
    timeline = _assign_range_slices(timeline, "time", n_slices)
    earlier_slices_window = (
        Window.partitionBy("uid")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_events = timeline.groupBy("uid", "slice").agg(
        F.max(F.max("event")).over(earlier_slices_window).alias("carried")
    )
    return (
        timeline.withColumn(
            "event",
            F.max("event").over(Window.partitionBy("uid", "slice").orderBy("time")),
        )
        .filter("probe IS NOT NULL")
        .join(splittable(prior_events), ["uid", "slice"])
        .withColumn("event", coalesce("event", "carried"))
        .select(
            "probe.*",
            when(col("event.time") >= col("time") - lookback, col("event")).alias(
                "event"
            ),
        )
    )


def _assign_range_slices(
    df: DataFrame, time_col: str, n_slices: int | None
) -> DataFrame:
    """Range-partition by user and time and add the partition id as ``slice`` (default: one per shuffle partition)."""
    partitioned = (
        df.repartitionByRange(n_slices, "uid", time_col)
        if n_slices
        else df.repartitionByRange("uid", time_col)
    )
    return materialize(partitioned.withColumn("slice", spark_partition_id()))
