"""Monitor the shuffle disk usage of a local Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from pathlib import Path
from threading import Event, Thread


@dataclass
class ShuffleBytes:
    """Total shuffle bytes written and peak shuffle bytes on disk."""

    total: int = 0
    peak: int = 0


@contextmanager
def shuffle_bytes(spark) -> Iterator[ShuffleBytes]:
    """Measure the size of the shuffle files written inside the `with` block."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    preexisting_files = list_shuffle_files()
    file_sizes = {}
    usage = ShuffleBytes()
    stop_event = Event()

    def update_usage() -> None:
        current_sizes = {}
        for path in list_shuffle_files() - preexisting_files:
            with suppress(FileNotFoundError):
                current_sizes[path] = path.stat().st_size
        file_sizes.update(current_sizes)
        usage.total, usage.peak = sum(file_sizes.values()), max(
            usage.peak, sum(current_sizes.values())
        )

    def poll_usage() -> None:
        while not stop_event.wait(0.1):
            update_usage()

    (monitor_thread := Thread(target=poll_usage)).start()
    try:
        yield usage
    finally:
        stop_event.set()
        monitor_thread.join()
        update_usage()
