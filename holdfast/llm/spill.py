"""Arrays and priority queues that spill to disk when they exceed a memory limit.

Spill files are anonymous and private to one task, so they are cleaned up however the task exits.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import IO

import numpy as np

from holdfast.llm.arrays import run_start_mask


@dataclass(frozen=True)
class Workspace:
    """Spill directory and memory limit for a task.

    Attributes:
        folder: Spill directory on a mounted file system. If unset, all data stays in memory.
        allowance: Maximum bytes held in memory per array or queue.
    """

    folder: str | None = None
    allowance: int = 2**24

    @property
    def batch(self) -> int:
        """Number of items to process per batch."""
        return max(1, self.allowance // 256)

    def slices(self, length: int) -> Iterator[slice]:
        """Yield consecutive batch slices covering ``length`` items."""
        return (
            slice(start, min(length, start + self.batch))
            for start in range(0, length, self.batch)
        )

    def must_spill(self, n_bytes: int) -> bool:
        return self.folder is not None and n_bytes > self.allowance

    def file(self) -> IO[bytes]:
        """Open a temporary file that stays in memory until it exceeds the memory limit."""
        return tempfile.SpooledTemporaryFile(
            self.allowance if self.folder else 0, dir=self.folder
        )

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it needs to spill."""
        if not self.must_spill(length * np.dtype(dtype).itemsize):
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def collect(self, chunks: Iterable[np.ndarray], dtype: type) -> np.ndarray:
        """Concatenate chunks into one array, memory-mapped if it needs to spill."""
        with self.file() as file:
            for chunk in chunks:
                file.write(chunk.astype(dtype, copy=False).tobytes())
            n_bytes = file.tell()
            file.seek(0)
            if self.must_spill(n_bytes):
                return np.asarray(np.memmap(file, dtype, "r"))
            return np.frombuffer(file.read(), dtype)


class SpillQueue:
    """A stable priority queue of 64-bit items with small integer priorities.

    When buffered items exceed the memory limit, they are appended to a spill file as one run per priority.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace
        self._file = workspace.file()
        self._runs: dict[int, deque[np.ndarray | range]] = defaultdict(deque)
        self._held = 0

    def __enter__(self) -> SpillQueue:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def push(self, priority: int, items: np.ndarray) -> None:
        if len(items):
            self._runs[priority].append(items.copy())
            self._held += items.nbytes
            if self._workspace.must_spill(self._held):
                self._spill()

    def push_grouped(self, priorities: np.ndarray, items: np.ndarray) -> None:
        """Push items that are already grouped into contiguous runs by priority."""
        run_starts = np.flatnonzero(run_start_mask(priorities)).tolist()
        for priority, start, end in zip(
            priorities[run_starts].tolist(), run_starts, [*run_starts[1:], len(items)]
        ):
            self.push(priority, items[start:end])

    def drain(self, priority: int, newest_first: bool = False) -> Iterator[np.ndarray]:
        """Dequeue all items of a priority in batches, including those pushed during iteration."""
        runs = self._runs[priority]
        while runs:
            chunks, count = [], 0
            while runs and count < self._workspace.batch:
                chunks.append(
                    self._load(runs.pop())[::-1]
                    if newest_first
                    else self._load(runs.popleft())
                )
                count += len(chunks[-1])
            yield from np.array_split(
                np.concatenate(chunks), max(1, count // self._workspace.batch)
            )

    def _load(self, run: np.ndarray | range) -> np.ndarray:
        if isinstance(run, range):
            self._file.seek(run.start)
            return np.frombuffer(self._file.read(len(run)), np.int64)
        self._held -= run.nbytes
        return run

    def _spill(self) -> None:
        self._file.seek(0, 2)
        for runs in self._runs.values():
            buffered_runs: deque[np.ndarray] = deque()
            while runs and not isinstance(runs[-1], range):
                buffered_runs.appendleft(runs.pop())
            if buffered_runs:
                start = self._file.tell()
                runs.append(
                    range(
                        start,
                        start
                        + self._file.write(np.concatenate(buffered_runs).tobytes()),
                    )
                )
        self._held = 0
