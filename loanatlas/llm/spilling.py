"""A task-local priority queue that spills to files when it exceeds its memory budget."""

import heapq
import io
import pickle
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import chain

from pyarrow import fs

QUEUE_BYTES = 32 << 20

_MAX_OPEN_RUNS = 64
_BUFFER_BYTES = 1 << 16


class SpillingQueue:
    """A min-priority queue of tuples that spills sorted runs to `folder` when over `memory_bytes`.

    `folder` is a path or URI on the cluster's shared storage and is not accessed unless the queue
    spills. Each queue uses a unique subfolder, so task attempts never collide, and deletes it on exit.
    """

    def __init__(self, folder: str, memory_bytes: int = QUEUE_BYTES):
        # Arrow uses the s3 scheme in place of Hadoop's s3a and s3n.
        self._uri = f"{re.sub('^s3[an]:', 's3:', folder)}/queue-{uuid.uuid4().hex}"
        self._memory_bytes = memory_bytes
        self._held_bytes = 0
        self._held: list[tuple] = []
        self._runs: list[tuple[tuple, int, Iterator[tuple]]] = []
        self.spills = 0

    def __enter__(self) -> "SpillingQueue":
        return self

    def __exit__(self, *exc_info) -> None:
        self._runs.clear()
        if self.spills:
            filesystem, folder = fs.FileSystem.from_uri(self._uri)
            filesystem.delete_dir(folder)

    def __bool__(self) -> bool:
        return bool(self._held or self._runs)

    def push(self, entry: tuple) -> None:
        """Add an entry."""
        heapq.heappush(self._held, entry)
        self._held_bytes += _size(entry)
        if self._held_bytes > self._memory_bytes:
            self._spill()

    def peek(self) -> tuple:
        """Return the smallest entry without removing it."""
        return self._runs[0][0] if self._smallest_is_spilled() else self._held[0]

    def pop(self) -> tuple:
        """Remove and return the smallest entry."""
        if self._smallest_is_spilled():
            entry, run_id, run = heapq.heappop(self._runs)
            self._resume(run_id, run)
            return entry
        self._held_bytes -= _size(self._held[0])
        return heapq.heappop(self._held)

    def _smallest_is_spilled(self) -> bool:
        return bool(self._runs) and (not self._held or self._runs[0][0] < self._held[0])

    def _spill(self) -> None:
        entries: Iterable[tuple] = sorted(self._held)
        self._held, self._held_bytes = [], 0
        if len(self._runs) == _MAX_OPEN_RUNS:
            entries = heapq.merge(
                entries, *(chain([head], rest) for head, _, rest in self._runs)
            )
            self._runs = []
        filesystem, folder = fs.FileSystem.from_uri(self._uri)
        filesystem.create_dir(folder)
        self.spills += 1
        path = f"{folder}/run-{self.spills}"
        with filesystem.open_output_stream(path, buffer_size=_BUFFER_BYTES) as stream:
            for entry in entries:
                stream.write(pickle.dumps(entry))
        self._resume(self.spills, _read_and_delete_run(filesystem, path))

    def _resume(self, run_id: int, run: Iterator[tuple]) -> None:
        if (head := next(run, None)) is not None:
            heapq.heappush(self._runs, (head, run_id, run))


def _read_and_delete_run(filesystem: fs.FileSystem, path: str) -> Iterator[tuple]:
    with io.BufferedReader(
        filesystem.open_input_file(path), _BUFFER_BYTES
    ) as stream, suppress(EOFError):
        while True:
            yield pickle.load(stream)
    filesystem.delete_file(path)


def _size(entry: tuple) -> int:
    return sys.getsizeof(entry) + sum(map(sys.getsizeof, entry))
