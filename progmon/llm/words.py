"""Normalised words of a text: ASCII letters lower-cased, other ASCII signs as gaps."""

from __future__ import annotations

_KEPT = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
_LETTERS = bytes(c if c in _KEPT else ord(" ") for c in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, as UTF-8; NULL has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()
