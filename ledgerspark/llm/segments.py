"""Cutting texts where every tokenizer has a token boundary.

A token of a byte-level or piece vocabulary holds a space only at its start or in a run of white
space, so a space after any other character starts a new token. Texts are cut there, and each
distinct segment is handled once: natural text repeats most of its words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import Generic, TypeVar

#: A space before more white space or the end of the text; only texts with one need the careful cut.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_CAREFUL_CUT = re.compile(r"(?<!\s)(?= )")

T = TypeVar("T")


def segments(text: str) -> list[str]:
    """The text in pieces, each of which starts with its space."""
    if _LOOSE_SPACE.search(text):
        return [s for s in _CAREFUL_CUT.split(text) if s]
    first, *others = text.split(" ")
    return [first, *[" " + s for s in others]] if first else [" " + s for s in others]


class Remembered(Generic[T]):
    """Results of a function on segments. Beyond `most` entries it forgets the newest ones, as frequent segments come early."""

    def __init__(self, handle: Callable[[list[str]], Iterable[T]], most: int) -> None:
        self.handle, self.most, self.known = handle, most, {}

    def of(self, cut: list[list[str]]) -> list[list[T]]:
        """The results for lists of segments, in the same shape."""
        new = list(set().union(*cut).difference(self.known)) if cut else []
        self.known.update(zip(new, self.handle(new), strict=True))
        found = [list(map(self.known.__getitem__, pieces)) for pieces in cut]
        if len(self.known) > self.most:
            for segment in new:
                del self.known[segment]
        return found


def by_characters(texts: list[str], most: int = 1 << 20) -> Iterable[list[str]]:
    """The texts in runs of about `most` characters, each text whole."""
    run, held = [], 0
    for text in texts:
        run.append(text)
        held += len(text)
        if held >= most:
            yield run
            run, held = [], 0
    if run:
        yield run
