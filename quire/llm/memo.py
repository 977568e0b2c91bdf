"""What Python workers remember from one batch, or task, to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any


class Memo(dict):
    """``memo[text]`` is ``find(text)``, remembered unless the text is long.

    It starts afresh when ``room`` results are stored, so a worker's memory stays
    bounded however many different texts it meets.
    """

    def __init__(self, find: Callable[[str], Any], room: int, longest: int = 64):
        super().__init__()
        self.find, self.room, self.longest = find, room, longest

    def __missing__(self, text: str) -> Any:
        found = self.find(text)
        if len(text) <= self.longest:
            if len(self) >= self.room:
                self.clear()
            self[text] = found
        return found


_BUILT: dict[Hashable, Any] = {}


def built(key: Hashable, build: Callable[[], Any]) -> Any:
    """The result of ``build()``, kept for later tasks of this Python worker until another key is asked for.

    A function sent to the executors brings copies of the globals it names, new for
    every task; only what an imported module holds outlives the task.
    """
    if key not in _BUILT:
        _BUILT.clear()
        _BUILT[key] = build()
    return _BUILT[key]
