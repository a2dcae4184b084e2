"""Terms of a text by one byte table: lower A-Z, blank all that separates, split.

Letters beyond ASCII are part of terms and stay as they are; their UTF-8 bytes
are never separators, so whole terms come out as valid UTF-8.
"""

from __future__ import annotations

import string

LETTERS = string.ascii_lowercase.encode()
DIGITS = string.digits.encode()


def separator_table(kept: bytes) -> bytes:
    """Table for ``bytes.translate`` that keeps the ASCII bytes in ``kept`` and blanks the others."""
    lower = (b + 32 if chr(b) in string.ascii_uppercase else b for b in range(256))
    return bytes(b if b > 127 or b in kept else 32 for b in lower)
