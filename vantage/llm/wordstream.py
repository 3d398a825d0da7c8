"""Words of whole texts as bytes, a bounded piece of text at a time."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes of text split into words at once.
PIECE = 1 << 20


def byte_table(kinds: dict[bytes, bytes]) -> bytes:
    """A table for ``bytes.translate`` that lower-cases A-Z and maps each byte of a key to the key's value."""
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    for found, shown in kinds.items():
        for byte in found:
            table[byte] = shown[0]
    return bytes(table)


def pieces(text: bytes) -> Iterator[bytes]:
    """``text`` in pieces that end at a space; a longer word makes its piece longer."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end
