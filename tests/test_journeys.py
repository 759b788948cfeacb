"""Visits end after a long enough pause, and funnel steps count only in order and in time.  All events here are made up."""

from __future__ import annotations

import datetime as dt

from tillroll.operators import journeys

START = dt.datetime(2024, 3, 30, 23, 50)  # just before midnight, and before a change of clocks


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def frame(spark, rows):
    return spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, kind string")


def test_pauses_at_below_and_above_the_limit(spark):
    over = 30 + 1e-6 / 60 * 1.0001
    rows = [(1, at(0), 1, ""), (2, at(30), 1, ""), (2, at(30), 1, ""), (3, at(59), 1, ""), (4, at(59 + over), 1, ""),
            (5, at(0), 2, ""), (6, at(3 * 1440), 2, ""), (7, None, 2, ""), (8, at(5), None, "")]
    found = journeys.sessions(frame(spark, rows), "user_id", "ts", "event_id", "30 minutes").collect()
    assert sorted(map(tuple, found)) == [
        (1, at(0), at(59), 3), (1, at(59 + over), at(59 + over), 1), (2, at(0), at(0), 1), (2, at(3 * 1440), at(3 * 1440), 1)]


def test_a_visit_over_several_days(spark):
    rows = [(i, at(29 * i), 1, "") for i in range(200)] + [(1000 + i, at(29 * i), 2, "") for i in range(200) if i != 70]
    found = journeys.sessions(frame(spark, rows), "user_id", "ts", "event_id", "30 minutes").collect()
    assert sorted(map(tuple, found)) == [
        (1, at(0), at(29 * 199), 200), (2, at(0), at(29 * 69), 70), (2, at(29 * 71), at(29 * 199), 129)]


def test_steps_repeated_skipped_simultaneous_and_late(spark):
    paths = {
        1: [("a", 0), ("b", 1), ("c", 2)],
        2: [("a", 0), ("c", 1), ("b", 2)],  # last step before the second
        3: [("a", 0), ("b", 0), ("b", 5), ("c", 5)],  # simultaneous steps don't count
        4: [("b", 0), ("c", 1)],  # never started
        5: [("a", 0), ("b", 1), ("c", 1440)],  # exactly a day
        6: [("a", 0), ("b", 1), ("c", 1441)],  # too late
        7: [("a", 0), ("a", 1000), ("b", 1500), ("x", 1600), ("c", 2440)],  # the second start is in time
        8: [("a", 0), ("b", 10), ("a", 1450), ("c", 1460)],  # no step is taken from an earlier start
    }
    rows = [(i, at(t), user, kind) for user, path in paths.items() for i, (kind, t) in enumerate(path * 2)]
    found = journeys.furthest_steps(frame(spark, rows + [(1, None, 1, "a"), (1, at(0), None, "a")]),
                                    "user_id", "ts", "kind", ["a", "b", "c"]).collect()
    assert dict(map(tuple, found)) == {1: 3, 2: 2, 3: 2, 5: 3, 6: 2, 7: 3, 8: 2}
