"""Token ids of whole texts, with a word cache in front of the tokenizer.

Both supported tokenizer families (byte-level BPE and BPE with word ends) split
a text into words before they merge anything, and never join a word with what
stands before a single space.  So a text may be cut before each space that a
non-space follows, and every distinct piece needs to be encoded only once.  In
natural text a few pieces make up most of it, which makes this several times
faster than encoding whole texts and gives the same ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np

#: Pieces a Python worker remembers; beyond it the cache starts anew.
CACHE_PIECES = 1_000_000
_CUT = re.compile(r"(?= \S)")


class TextEncoder:
    """Encodes whole texts with the tokenizer file at ``path``, adding no special tokens.

    Special tokens' strings inside a text count as ordinary text.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._ids: dict[str, bytes] = {}  # of each piece of text, as unsigned 32-bit integers

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        if len(self._ids) > CACHE_PIECES:
            self._ids.clear()
        known, cut = self._ids, [_CUT.split(text) if text else [] for text in texts]
        new = list(set().union(*cut).difference(known))
        for start in range(0, len(new), 4096):
            some = new[start : start + 4096]
            for piece, found in zip(some, self._tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                known[piece] = np.array(found.ids, "<u4").tobytes()
        return [b"".join([known[piece] for piece in pieces]) for pieces in cut]


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def text_batches(texts: list[str | None], characters: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Bounds of runs of ``texts`` that hold about ``characters`` together, one text at least."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= characters:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
