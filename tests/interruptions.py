"""Fault injection helpers that simulate crashes by failing writes or dropping shuffle output."""

import os
import threading
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from steelyard.sinks.folder import FolderTable


class Interrupted(Exception):
    pass


@contextmanager
def interrupted_at(table, *, written: bool = False, losing_partitions: bool = False):
    """Make writes to `table` raise `Interrupted` within the context.

    By default they fail before storing anything. With `written`, they fail after the write. With
    `losing_partitions`, they fail mid-overwrite, with old rows deleted and no new rows written.
    """
    original_methods = {
        "_overwrite": FolderTable._overwrite,
        "append": FolderTable.append,
    }

    def make_failing_write(method):
        def write(self, rows, *partitions):
            if self.table != table:
                return original_methods[method](self, rows, *partitions)
            if written or losing_partitions:
                original_methods[method](
                    self, rows if written else rows.limit(0), *partitions
                )
            raise Interrupted(table.name)

        return write

    with pytest.MonkeyPatch.context() as patch:
        for method in original_methods:
            patch.setattr(FolderTable, method, make_failing_write(method))
        yield


@contextmanager
def losing_shuffle_output(spark, times: int = 12, every_seconds: float = 0.25):
    """Periodically drop all shuffle output within the context, up to `times` times."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                tracker.removeOutputsOnExecutor(executor_id)

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def list_table_files(target, table, *partitions) -> set[str]:
    """Return a table's data files, optionally filtered by partition. Rewrites change file names."""
    files = target.table(table).read().inputFiles()
    return {
        name
        for name in files
        if any(f"={value}" in name for value in partitions or [""])
    }


def corrupt_files(files: set[str]) -> None:
    """Overwrite files with zeros so that reads fail, preserving their size and timestamps."""
    assert files
    for path in (Path(unquote(urlparse(name).path)) for name in files):
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
