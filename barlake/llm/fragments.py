"""Places where a text can be cut without changing how a tokenizer splits it.

Byte-pair encoding only ever joins neighbours that stand side by side inside
some vocabulary token. Where a pair of neighbours is in no token, no merge can
span it, so the text may be cut there and the parts encoded on their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable


def unsafe_before_space(tokens: Iterable[str], space: str = " ") -> str:
    """The characters, other than the space itself, that some token has right before a space."""
    return "".join(sorted({t[i - 1] for t in tokens for i in range(1, len(t)) if t[i] == space} - {space}))


def cut_before_spaces(text: str, max_chars: int, unsafe: str = "") -> list[str]:
    """Cut ``text`` into parts of about ``max_chars`` characters, each but the first
    starting with the first space of a run that follows neither a space nor a
    character of ``unsafe``. Without such a place a part is longer."""
    if len(text) <= max_chars:
        return [text]
    place = re.compile(f"(?<=[^ {re.escape(unsafe)}]) (?= *[^ ])")
    parts, at = [], 0
    while len(text) - at > max_chars and (found := place.search(text, at + max_chars)):
        parts.append(text[at : found.start()])
        at = found.start()
    return [*parts, text[at:]]
