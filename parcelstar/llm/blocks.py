"""Long texts in blocks, so that a task never holds all words of one."""

from __future__ import annotations

import re
from collections.abc import Iterator

BLOCK_BYTES = 1 << 20
WHITE_SPACE = re.compile(rb"[ \t\n\x0b\x0c\r]")
LINE_END = re.compile(rb"\n")


def blocks(text: bytes, ends: re.Pattern = WHITE_SPACE) -> Iterator[bytes]:
    """``text`` in parts of about ``BLOCK_BYTES`` that end with a match of
    ``ends``, so no word (or line) is cut; a longer one is a part of its own."""
    at = 0
    while len(text) - at > BLOCK_BYTES:
        end = ends.search(text, at + BLOCK_BYTES)
        if not end:
            break
        yield text[at:end.end()]
        at = end.end()
    yield text[at:] if at else text
