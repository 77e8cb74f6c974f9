"""Atomic writes backed by a commit log.

Spark writes to a new directory under `data/`. The write becomes visible only once a marker under
`commits/` references that directory, so partial output from an interrupted job is never read. No
data is moved, overwritten or deleted, and commit time is independent of data size.
"""

import json
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tiletotals.sources.storage import RecordStore
from tiletotals.workspace import new_scratch_path

STORE_IDENTITY_RECORD = "subject"


class CommitConflict(RuntimeError):
    """The output has changed since the state that the writer started from."""


class StoreMismatch(ValueError):
    """The store was created for a different job, input or configuration."""


def open_state_store(
    spark: SparkSession, store: str | None, job: str, catalog: str, **settings: Any
) -> str:
    """Return the job's state directory: `store`, or a new path in the shared scratch directory.

    The first run records the job, catalog and settings as the store's identity. A run with a
    different identity raises `StoreMismatch`, as it would otherwise reuse unrelated state.
    """
    store = store or new_scratch_path(spark, job)
    identity = {
        "job": job,
        "catalog": RecordStore(spark, catalog).address(),
        **settings,
    }
    record_store = RecordStore(spark, store)
    if not record_store.names(STORE_IDENTITY_RECORD):
        with suppress(FileExistsError):
            record_store.create(STORE_IDENTITY_RECORD, json.dumps(identity))
    if (
        stored_identity := json.loads(record_store.read(STORE_IDENTITY_RECORD))
    ) != identity:
        mismatched_keys = [
            key for key in identity if stored_identity.get(key) != identity[key]
        ]
        raise StoreMismatch(
            f"{store} was made for another {' and '.join(mismatched_keys)}: {stored_identity}"
        )
    return store


@dataclass(frozen=True)
class Commit:
    """A completed write. It supersedes all earlier commits numbered `covers_from` or higher."""

    number: int
    folder: str
    covers_from: int
    committed_micros: int
    notes: dict[str, Any]


class CommitLog:
    """The numbered commits of one output directory.

    With `sole_writer`, markers are listed once and later commits are tracked in memory, so the
    cost of a commit does not grow with the length of the log.
    """

    def __init__(self, spark: SparkSession, root: str, sole_writer: bool = False):
        self.root = root
        self._markers = RecordStore(spark, f"{root}/commits")
        self._tracked: list[Commit] | None = None
        if sole_writer:
            self._tracked = self.live()

    def is_empty(self) -> bool:
        """Return whether the log has no commits."""
        return not self._numbers()

    def next_number(self) -> int:
        """Return the next commit number, starting from 0."""
        return max(self._numbers(), default=-1) + 1

    def has_reached(self, number: int) -> bool:
        """Return whether commit `number` or a later one exists."""
        return any(commit_number >= number for commit_number in self._numbers())

    def live(self) -> list[Commit]:
        """Return the commits that have not been superseded, oldest first."""
        if self._tracked is not None:
            return list(self._tracked)
        commits: list[Commit] = []
        for number in sorted(self._numbers(), reverse=True):
            if not commits or number < commits[-1].covers_from:
                commits.append(
                    self._commit(number, json.loads(self._markers.read(str(number))))
                )
        return commits[::-1]

    @contextmanager
    def writing(
        self, number: int, replacing: Sequence[Commit] = (), **notes: Any
    ) -> Iterator[str]:
        """Yield a new data directory, and commit it if the block exits without an error.

        `replacing` lists the most recent live commits that the new commit supersedes, if any.
        """
        conflict = CommitConflict(f"{self.root} has already reached commit {number}")
        if self.has_reached(number):
            raise conflict
        data_dir = f"data/{uuid.uuid4().hex}"
        yield f"{self.root}/{data_dir}"
        marker = {
            "folder": data_dir,
            "covers_from": min(
                (commit.covers_from for commit in replacing), default=number
            ),
            "committed_micros": time.time_ns() // 1000,
            "notes": notes,
        }
        try:
            self._markers.create(str(number), json.dumps(marker))
        except FileExistsError as error:
            raise conflict from error
        if self._tracked is not None:
            live_commits = [
                commit
                for commit in self._tracked
                if commit.number < marker["covers_from"]
            ]
            self._tracked = [*live_commits, self._commit(number, marker)]

    def _commit(self, number: int, marker: dict[str, Any]) -> Commit:
        return Commit(number, **marker | {"folder": f"{self.root}/{marker['folder']}"})

    def _numbers(self) -> list[int]:
        if self._tracked is not None:
            return [commit.number for commit in self._tracked]
        return [int(name) for name in self._markers.names("{-,}[0-9]*")]
