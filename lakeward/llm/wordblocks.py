"""Words of texts of any length, a bounded stretch at a time."""

from __future__ import annotations

from collections.abc import Iterator

#: ASCII white space, at which words end.
SPACES = b" \t\n\v\f\r"


def word_blocks(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """All words of ``text`` in order, in lists made from about ``size`` bytes each; no word is cut."""
    start = 0
    while start < len(text):
        stop = start + size
        while stop < len(text) and text[stop] not in SPACES:
            stop += 1
        yield text[start:stop].split()
        start = stop
