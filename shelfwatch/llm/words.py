"""Words of a text: runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""

import re

_FOLD = bytes((c + 32 if 65 <= c <= 90 else c) if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """The words as UTF-8 bytes; none for null."""
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []


def word_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of each word of :func:`words_of`, in code points."""
    return [m.span() for m in _WORD.finditer(text)]
