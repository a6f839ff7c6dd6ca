"""Loads of a trip table: each is added once, whole or not at all.

Plain files have no transactions, so a small log beside the table keeps track:

* a load that is being written has a marker, and its rows carry its name.
  Readers leave out rows of loads that have not finished, so a load appears at
  once, and what a failed one left behind never shows;
* a finished load is remembered by its name, whatever becomes of its files. A
  stream that repeats a micro-batch after a failure adds nothing, also once
  compaction has merged the rows of many loads;
* work that replaces whole days, such as compaction, waits for nobody and lets
  nobody in: it refuses to start while a load is being written, and loads that
  come meanwhile wait until it is done.

The log is one small file per load. Looking a load up opens one file, and a
read of the table lists unfinished loads only.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.schema import LOAD_KEY

#: Seconds that a load waits for a rewrite of days to end.
PATIENCE = 3600


class TableBusyError(RuntimeError):
    """Raised when days can't be rewritten, or a load can't begin, because of other work on the table."""


class LoadLog:
    """The log of the table at ``table``."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark = spark
        self.root = f"{table.rstrip('/')}.loads"

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _put(self, name: str, text: str = "") -> None:
        fs, path = self._path(name)
        out = fs.create(path, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _remove(self, name: str) -> None:
        """Take away a marker that this object has put."""
        fs, path = self._path(name)
        fs.delete(path, False)

    def _names(self, folder: str) -> list[str]:
        fs, path = self._path(folder)
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def _finished(self, load: str) -> list[str] | None:
        """The writing that finished a load, and the note left with it."""
        fs, path = self._path(f"done/{load}")
        if not fs.exists(path):
            return None
        source = fs.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()
        return text.split("\n", 1)

    def note(self, load: str) -> str | None:
        """The note of a finished load; None if the load has not finished."""
        done = self._finished(load)
        return done[1] if done else None

    def finish(self, load: str, writing: str = "", note: str = "") -> None:
        self._put(f"done/{load}", f"{writing}\n{note}")

    def _begin(self, writing: str) -> None:
        until = time.monotonic() + PATIENCE
        while True:
            # Marker first, then the look: of a load and a rewrite that begin together, one sees the other.
            self._put(f"open/{writing}")
            rewrites = self._names("rewriting")
            if not rewrites:
                return
            self._remove(f"open/{writing}")
            if time.monotonic() > until:
                raise TableBusyError(f"days are being rewritten: {self.root}/rewriting/{rewrites[0]}")
            time.sleep(1)

    def add(self, load: str, write: Callable[[str], None], note: str = "") -> bool:
        """Add a load by ``write``, which gets the value of ``LOAD_KEY`` for its rows; False if it was added before."""
        if self._finished(load):
            return False
        writing = f"{load}~{uuid.uuid4().hex[:12]}"
        self._begin(writing)
        write(writing)
        self.finish(load, writing, note)
        self._remove(f"open/{writing}")
        return True

    @contextmanager
    def appending(self) -> Iterator[None]:
        """Hold off rewrites while rows without a load's name are appended."""
        writing = f"append~{uuid.uuid4().hex[:12]}"
        self._begin(writing)
        try:
            yield
        finally:
            self._remove(f"open/{writing}")

    def unfinished(self) -> list[str]:
        """Writings whose rows don't count: still going on, or given up."""
        return [x for x in self._names("open") if (self._finished(x.rpartition("~")[0]) or [""])[0] != x]

    @contextmanager
    def rewriting(self, drop_unfinished: bool = False) -> Iterator[None]:
        """Have the table alone. With ``drop_unfinished``, loads that have not finished count as given up."""
        mine = uuid.uuid4().hex
        self._put(f"rewriting/{mine}")
        try:
            if len(self._names("rewriting")) > 1:
                raise TableBusyError(f"days are being rewritten already: {self.root}/rewriting")
            going_on = [x for x in self._names("open") if not self._finished(x.rpartition("~")[0])]
            if going_on and not drop_unfinished:
                raise TableBusyError(f"loads have not finished (restart their stream, or drop them): {going_on[:5]}")
            yield
        finally:
            self._remove(f"rewriting/{mine}")


def finished_rows(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` of the table without those of unfinished loads."""
    hidden = LoadLog(rows.sparkSession, table).unfinished() if LOAD_KEY in rows.columns else []
    return rows.where(F.col(LOAD_KEY).isNull() | ~F.col(LOAD_KEY).isin(hidden)) if hidden else rows
