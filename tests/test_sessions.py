"""Sessions from a stream equal those of all events at once, in any order and split."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from procura.schemas import EVENT_SCHEMA
from procura.streaming.sessions import append_events, late_events, read_user_sessions, start_user_sessions

START = dt.datetime(2024, 3, 30, 23, 0)


def _event(minutes: float, user=1, number=0):
    return (number, START + dt.timedelta(minutes=minutes), user, "view", None, None)


def _brute_force(events, gap=dt.timedelta(minutes=30)):
    found = []
    times = sorted((e[2], e[1]) for e in set(events) if e[1] is not None and e[2] is not None)
    for user, ts in times:
        if found and found[-1][0] == user and ts - found[-1][2] < gap:
            found[-1][2:] = [ts, found[-1][3] + 1]
        else:
            found.append([user, ts, ts, 1])
    return sorted(tuple(x) for x in found)


def _sessions(spark, root):
    return sorted(tuple(r) for r in read_user_sessions(spark, root).collect())


@pytest.mark.parametrize("seed, batches", [(1, 4), (2, 1)])
def test_any_order_and_split_gives_the_same_sessions(spark, workdir, seed, batches):
    random_ = random.Random(seed)
    # Made-up events: one user has most of them; some are repeated, some lack a user or a time.
    events = [_event(random_.randrange(0, 9000) / 2, random_.choice([1, 1, 1, 2, 3]), i) for i in range(300)]
    events += [(7, None, 1, "view", None, None), (8, START, None, "view", None, None), *events[:40]]
    random_.shuffle(events)
    for i in range(batches):
        spark.createDataFrame(events[i::batches], EVENT_SCHEMA).coalesce(1).write.parquet(f"{workdir}/landing/{i}")
        # Every start resumes from the checkpoint of the one before.
        start_user_sessions(spark, f"{workdir}/landing/*", workdir, f"{workdir}/checkpoint", files_per_trigger=1).awaitTermination()
    assert _sessions(spark, workdir) == _brute_force(events)
    # The last micro-batch once more, as after a failure just before it was done.
    append_events(spark.createDataFrame(events[batches - 1 :: batches], EVENT_SCHEMA), workdir, batches - 1)
    assert _sessions(spark, workdir) == _brute_force(events)


def test_exactly_the_gap_starts_a_session_and_a_late_event_joins_two(spark, workdir):
    frame = lambda *events: spark.createDataFrame(list(events), EVENT_SCHEMA)
    append_events(frame(_event(0), _event(30), _event(59.99)), workdir, 0)
    assert [r[3] for r in _sessions(spark, workdir)] == [1, 2]
    append_events(frame(_event(15)), workdir, 1)
    assert [r[3] for r in _sessions(spark, workdir)] == [4]


def test_events_beyond_the_lateness_limit_are_set_aside(spark, workdir):
    frame = lambda *events: spark.createDataFrame(list(events), EVENT_SCHEMA)
    limit = {"lateness": dt.timedelta(hours=1)}
    append_events(frame(_event(0), _event(120)), workdir, 0, **limit)
    append_events(frame(_event(59), _event(60), _event(200)), workdir, 1, **limit)
    assert [r.ts for r in late_events(spark, workdir).collect()] == [START + dt.timedelta(minutes=59)]
    assert sum(r[3] for r in _sessions(spark, workdir)) == 4
