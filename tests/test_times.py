import itertools
import random
from datetime import datetime

from pyspark.sql.functions import col

from tests.support import to_multiset, make_df, post
from wordkin.functions import times
from wordkin.operators import timelines
from wordkin.sources import schemas


def applied(spark, column_fn, values, data_type="STRING") -> dict:
    df = make_df(spark, [(value,) for value in values], f"value {data_type}").select(
        column_fn(col("value"))
    )
    return dict(zip(values, (row[0] for row in df.collect())))


def test_epoch_millis_accepts_only_ascii_digits(spark):
    expected = {"007": 7, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(
        [None, "", str(2**63), "-1", "+1", " 1", "1\n", "1.0", "1e3", "١٢"]
    )
    assert applied(spark, times.epoch_millis, expected) == expected


def test_created_at_requires_exact_format_and_valid_date(spark):
    expected = {
        "Thu Oct 01 00:11:13 +0000 2015": 1443658273000,
        "Mon Oct 01 00:11:13 -0130 2015": 1443663673000,
        "Mon Feb 29 18:00:00 +1800 2016": 1456704000000,
        "Wed Dec 31 23:59:59 +0000 1969": -1000,
        "Sun Feb 29 00:00:00 +0000 2015": None,
        "Thu Oct 01 24:00:00 +0000 2015": None,
        "Thu Oct 01 00:11:13 +1801 2015": None,
        "Thu OCT 01 00:11:13 +0000 2015": None,
        "Thu Oct 1 00:11:13 +0000 2015": None,
        "Thu Oct 01 00:11:13 +0000 2015\n": None,
        None: None,
    }
    assert applied(spark, times.created_at_millis, expected) == expected


def test_timestamps_are_floored_to_milliseconds(spark):
    expected = {
        datetime(2015, 10, 1, 0, 0, 0, 1999): 1443657600001,
        datetime(1969, 12, 31, 23, 59, 59, 999999): -1,
    }
    assert applied(spark, times.utc_millis, expected, "TIMESTAMP_NTZ") == expected


def test_screen_name_periods_span_time_slices(spark):
    rng = random.Random(2)
    observations = [
        (str(rng.randrange(6)), rng.randrange(300), rng.choice("aaaaaAb"))
        for _ in range(500)
    ]
    expected = []
    for uid in {uid for uid, _, _ in observations}:
        name_by_time = {
            time: name for row_uid, time, name in sorted(observations) if row_uid == uid
        }
        starts = [
            next(group)
            for _, group in itertools.groupby(name_by_time, key=name_by_time.get)
        ]
        periods = enumerate(itertools.pairwise([*starts, None]), start=1)
        expected += [
            (uid, period_no, name_by_time[start], start, end)
            for period_no, (start, end) in periods
        ]
    posts = make_df(
        spark,
        [post(None, uid, None, name, time=time) for uid, time, name in observations],
        schemas.POST,
    )
    assert to_multiset(
        timelines.build_screen_name_history(posts, n_slices=100)
    ) == to_multiset(expected)


def test_as_of_join_matches_latest_event_within_lookback(spark):
    rng = random.Random(3)
    events = [
        (rng.choice("aab"), rng.randrange(-50, 400), number) for number in range(120)
    ]
    probes = [(rng.choice("abc"), rng.randrange(-50, 450)) for _ in range(400)]
    actual = timelines.as_of_join(
        make_df(spark, probes, "uid STRING, time BIGINT"),
        make_df(spark, events, "uid STRING, time BIGINT, number INT"),
        lookback=12,
        n_slices=60,
    )
    expected = [
        (
            uid,
            time,
            max(
                (e[1:] for e in events if e[0] == uid and time - 12 <= e[1] <= time),
                default=None,
            ),
        )
        for uid, time in probes
    ]
    assert to_multiset(actual) == to_multiset(expected)
