"""What a Python worker remembers while it works on a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

ENTRY_BYTES = 200  # what an entry takes beside its own characters: two objects and a place in the table


class Memory(dict):
    """Results by text, emptied when they take up about ``limit`` bytes.

    Workers outlive their tasks, so whoever fills a memory also clears it when the task ends
    (see ``released``). Otherwise every later stage would find less room on its executor.
    """

    def __init__(self, limit: int):
        super().__init__()
        self.limit = self.room = limit

    def clear(self) -> None:
        super().clear()
        self.room = self.limit

    def keep(self, key, value, size: int):
        """Remember ``value``, which takes ``size`` bytes together with its key, and return it."""
        size += ENTRY_BYTES
        if size > self.room:
            self.clear()
        if size <= self.room:
            self.room -= size
            self[key] = value
        return value


def released(batches: Iterator, clear: Callable[[], None]) -> Iterator:
    """The results of a task, with ``clear`` called when the task ends or fails."""
    try:
        yield from batches
    finally:
        clear()
