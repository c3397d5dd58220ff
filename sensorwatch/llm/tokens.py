"""Tokenizing by units: stretches of text that never share a token.

Natural text repeats its words, so a worker encodes each distinct unit once,
in batches, and keeps what the caller needs of it (a length, the ids).  Units
are cut only where white space meets other text; the tokenizers' own split
rules never join text across such a place, so the units' tokens, in order,
are the whole text's tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Any

#: Unicode's White_Space characters, as a part of a character class.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WITH_LEADING_SPACE = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
WITHOUT_SPACE = re.compile(f"[^{WHITE}]+")
BOUNDARY = re.compile(f"[^{WHITE}](?=[{WHITE}])")

#: Distinct units that a worker remembers; beyond it, it starts afresh.
REMEMBERED_UNITS = 700_000
UNITS_PER_CALL = 8192
#: Units encoded as one text, and the word put between them: a control character, which hardly any text holds.
UNITS_PER_TEXT = 32
DIVIDER = "\x01"


class UnitEncoder:
    """A tokenizer with what ``keep`` took from the units met so far.

    With ``words``, units hold no white space and the tokenizer gives white
    space no tokens.  Several are then encoded as one text, as a call costs
    about as much as a word.
    """

    def __init__(self, path: str, keep: Callable[[list[int]], Any], words: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.keep = keep
        self.known: dict[str, Any] = {}
        divider = self.tokenizer.encode(DIVIDER, add_special_tokens=False).ids
        self.divider = divider[0] if words and len(divider) == 1 else None

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def unit_ids(self, units: list[str]) -> Iterator[list[int]]:
        """The ids of each unit."""
        if self.divider is None:
            yield from self.encode(units)
            return
        groups = [units[i : i + UNITS_PER_TEXT] for i in range(0, len(units), UNITS_PER_TEXT)]
        for group, ids in zip(groups, self.encode([f" {DIVIDER} ".join(group) for group in groups]), strict=True):
            if ids.count(self.divider) != len(group) - 1:  # a unit holds the divider itself
                yield from self.encode(group)
                continue
            ids.append(self.divider)
            start = 0
            for _ in group:
                end = ids.index(self.divider, start)
                yield ids[start:end]
                start = end + 1

    def learn(self, parts: Iterable[list[str]]) -> dict[str, Any]:
        """The remembered units, now including all units of ``parts``."""
        distinct = set().union(*parts)
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_UNITS:
            self.known.clear()
            new = distinct
        new = list(new)
        for i in range(0, len(new), UNITS_PER_CALL):
            part = new[i : i + UNITS_PER_CALL]
            self.known.update(zip(part, map(self.keep, self.unit_ids(part)), strict=True))
        return self.known


@lru_cache(maxsize=4)
def unit_encoder(path: str, keep: Callable[[list[int]], Any], words: bool = False) -> UnitEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return UnitEncoder(path, keep, words)


def stretches(text: str, size: int) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut only between units."""
    start = 0
    while len(text) - start > size:
        cut = BOUNDARY.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def balanced(texts: Iterable[str | None], size: int) -> Iterator[list[tuple[int, str]]]:
    """Batches of (position, part of the text there) of about ``size`` characters each."""
    batch: list[tuple[int, str]] = []
    held = 0
    for row, text in enumerate(texts):
        for part in stretches(text or "", size):
            batch.append((row, part))
            held += len(part)
            if held >= size:
                yield batch
                batch, held = [], 0
    if batch:
        yield batch
