"""Fault injection helpers that simulate a job crashing during its writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from oddslens.sources.updates import ParquetTable


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_write(nth: int, committed: bool = False) -> Iterator[None]:
    """Crash on the `nth` write to any table, deleting half of its new files unless `committed`."""
    original_write = ParquetTable._write
    write_counter = count(1)

    def failing_write(table: ParquetTable, rows, path: str, *args, **kwargs) -> None:
        def list_files() -> set[Path]:
            return {*Path(path).rglob("*.parquet"), *Path(path).glob("_SUCCESS")}

        existing_files = list_files()
        original_write(table, rows, path, *args, **kwargs)
        if next(write_counter) == nth:
            for file in [] if committed else sorted(list_files() - existing_files)[::2]:
                file.unlink()
            raise SimulatedCrash("stopped for the test")

    with patch.object(ParquetTable, "_write", failing_write):
        yield


def drop_last_checkpoint_entries(folder: Path, *log_names: str) -> None:
    """Delete the latest entry of each named checkpoint log under `folder` to simulate a crash."""
    for log_dir in (path for name in log_names for path in folder.rglob(name)):
        last_batch_id = max(
            int(entry.name) for entry in log_dir.iterdir() if entry.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (log_dir / name).unlink(missing_ok=True)
