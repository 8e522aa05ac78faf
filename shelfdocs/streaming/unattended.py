"""A loop that keeps the library current by itself.

A stream records the files that arrive in the stage, every two minutes. After each of its
triggers a pass appends what is new to the landing tables. Passes find their work in the
tables as they stand, so a loop that was stopped, or broke, goes on where it was.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from shelfdocs.plans.ingest import LandingStore
from shelfdocs.sources.tables import Tables
from shelfdocs.streaming import ingest_stream, live_add

TWO_MINUTES = 120.0
#: A pass that takes longer is taken for dead, and another loop may write.
LONGEST_PASS = 3600.0

_log = logging.getLogger(__name__)
_taking_turn = threading.Lock()


class Turns:
    """Lets one pass write at a time, whichever application runs it.

    Each pass claims the next number by creating a file of that name in ``folder``, which only
    one can do, and marks it as done afterwards. The file system must create files atomically,
    as HDFS does; loops of one application take turns on any file system.
    """

    def __init__(self, spark: SparkSession, folder: str, longest: float = LONGEST_PASS):
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = lambda name: hadoop.Path(folder, name)
        self._files = hadoop.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self._files.mkdirs(hadoop.Path(folder))
        self._folder = hadoop.Path(folder)
        self._longest = longest
        self._mine: list[str] = []

    def _create(self, name: str) -> bool:
        try:
            return self._files.createNewFile(self._path(name))
        except Py4JJavaError:
            if self._files.exists(self._path(name)):
                return False
            raise

    def _claim(self) -> str | None:
        with _taking_turn:
            found = {f.getPath().getName(): f.getModificationTime() for f in self._files.listStatus(self._folder)}
            last = max((name for name in found if name.isdigit()), default="0" * 12)
            running = last in found and f"{last}.done" not in found
            if running and time.time() - found[last] / 1000 < self._longest:
                return None
            name = f"{int(last) + 1:012d}"
            return name if self._create(name) else None

    @contextmanager
    def take(self) -> Iterator[bool]:
        """Whether it is the caller's turn to write, until the block ends."""
        name = self._claim()
        try:
            yield name is not None
        finally:
            if name:
                self._create(f"{name}.done")
                # Marks of this object's own earlier turns are of no use any more.
                for old in self._mine:
                    for mark in (old, f"{old}.done"):
                        self._files.delete(self._path(mark), False)
                self._mine = [name]


def keep_running(start_arrivals: Callable, one_pass: Callable[[], object], turns: Turns, every: float = TWO_MINUTES,
                 passes: int | None = None, stop: threading.Event | None = None, most_failures: int = 10) -> int:
    """Run ``one_pass`` after each trigger of the arrival stream, and every ``every`` seconds at least.

    Ends after ``passes`` passes, or when ``stop`` is set, and returns how many wrote. A pass or
    stream that fails is logged and tried again; ``most_failures`` failures in a row are raised.
    A pass is left out while another loop writes.
    """
    stop = stop or threading.Event()
    arrivals, batch, last, tried, written, failures = None, None, 0.0, 0, 0, 0
    try:
        while not stop.is_set() and (passes is None or tried < passes):
            try:
                if arrivals is None or not arrivals.isActive:
                    arrivals = start_arrivals()
                progress = arrivals.lastProgress
                now = progress["batchId"] if progress else None
                if now == batch and time.monotonic() - last < every:
                    arrivals.awaitTermination(1)
                    continue
                batch, last, tried = now, time.monotonic(), tried + 1
                with turns.take() as mine:
                    if mine:
                        one_pass()
                        written += 1
                failures = 0
            except Exception as error:
                failures += 1
                _log.warning("ingest pass failed (%d in a row): %s", failures, error)
                if failures >= most_failures:
                    raise
                if isinstance(error, StreamingQueryException):
                    arrivals = None
                stop.wait(min(every, 2.0 ** failures))
    finally:
        if arrivals is not None and arrivals.isActive:
            arrivals.stop()
    return written


def keep_ingesting(store: LandingStore, stage: str, out_dir: str, tables_dir: str, with_tables: bool = True,
                   every: float = TWO_MINUTES, path_glob: str | None = None, **loop) -> int:
    """Carry files from the folder ``stage`` to the landing tables, unattended.

    The connector's chunks and the stage manifest are read from ``tables_dir`` anew in each
    pass; a file not catalogued yet waits. ``with_tables`` also keeps the structured tables and
    the findings index under ``out_dir`` current. Further arguments go to ``keep_running``.
    """
    def start():
        return ingest_stream.start_arrivals(store.spark, stage, out_dir, f"{every} seconds", path_glob=path_glob)

    def one_pass():
        t = Tables(store.spark, tables_dir)
        work = live_add.update_library if with_tables else ingest_stream.ingest_arrived
        work(store, stage, out_dir, t.docs_chunks, t.file_hashes, path_glob=path_glob)

    return keep_running(start, one_pass, Turns(store.spark, f"{store.append_root}/turns"), every, **loop)
