"""The unattended loop and the partition-wise refresh: nothing twice, nothing lost, nothing rebuilt needlessly."""

import datetime as dt
import os
import threading
import time

import pytest
import pyarrow.parquet as pq
from shelfdocs.plans import ingest
from shelfdocs.sources.tables import  table_path
from shelfdocs.streaming import unattended

AS_OF = dt.datetime(2026, 12, 31, 8, 0)


def _store(spark, root, folder):
    return ingest.LandingStore(spark, folder, {n: [table_path(root, n)] for n in ("doc_classify_raw", "doc_extract_raw")})


def _bag(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def _files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_one_pass_writes_at_a_time(spark, scratch_dir):
    first, second = (unattended.Turns(spark, f"{scratch_dir}/turns") for _ in range(2))
    with first.take() as mine, second.take() as other:
        assert mine and not other
    with second.take() as mine:
        assert mine
    # A writer that died without a word is replaced once its time is up.
    first._claim()
    with second.take() as mine:
        assert not mine
    with unattended.Turns(spark, f"{scratch_dir}/turns", longest=0).take() as mine:
        assert mine


def test_loop_survives_failures_and_stops(spark, scratch_dir):
    calls = []

    class Stream:
        isActive, lastProgress = True, None
        awaitTermination = staticmethod(time.sleep)
        stop = staticmethod(lambda: calls.append("stopped"))

    def flaky():
        calls.append("pass")
        if calls.count("pass") == 1:
            raise ConnectionError("storage unavailable")

    turns = unattended.Turns(spark, f"{scratch_dir}/turns")
    assert unattended.keep_running(Stream, flaky, turns, every=0.01, passes=3) == 2
    assert calls == ["pass"] * 3 + ["stopped"]
    with pytest.raises(ZeroDivisionError):
        unattended.keep_running(Stream, lambda: 1 / 0, turns, every=0.01, most_failures=2)
