"""Fault injection helpers for testing that jobs can restart after a crash."""

import os
from contextlib import AbstractContextManager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq

from carbontally.filesystem import Location


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


def crash_before_publishing(table: str) -> AbstractContextManager:
    """Fail after the table's new files are written but before they are committed."""
    return _crash_on_publish(table, published=False)


def crash_after_publishing(table: str) -> AbstractContextManager:
    """Fail immediately after the table commit, before the writer continues."""
    return _crash_on_publish(table, published=True)


def crash_between_renames(max_moves: int) -> AbstractContextManager:
    """Allow ``max_moves`` file or directory moves, then fail on the next one."""
    original_move_to = Location.move_to
    move_counter = count()

    def failing_move_to(location: Location, target: Location) -> None:
        if next(move_counter) >= max_moves:
            raise SimulatedCrash(location.uri)
        original_move_to(location, target)

    return patch.object(Location, "move_to", failing_move_to)


def forbid_scans(data_dir: str, table: str) -> None:
    """Corrupt a table's files so row scans fail, preserving their schema, size and timestamps."""
    for file in Path(data_dir, f"{table}.parquet").iterdir():
        original_stat = file.stat()
        footer = file.read_bytes()[-pq.read_metadata(file).serialized_size - 8 :]
        # Simulate corruption by zeroing everything before the Parquet footer.
        file.write_bytes(footer.rjust(original_stat.st_size, b"\0"))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def _crash_on_publish(table: str, published: bool) -> AbstractContextManager:
    original_create_text = Location.create_text

    def failing_create_text(location: Location, text: str) -> None:
        is_target = f"/{table}/" in location.uri
        if published or not is_target:
            original_create_text(location, text)
        if is_target:
            raise SimulatedCrash(table)

    return patch.object(Location, "create_text", failing_create_text)
