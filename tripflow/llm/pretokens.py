"""Pre-tokens of byte-level vocabularies: where to cut a text before pieces are looked up.

The cuts equal those of the published pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

found from each character's class with array operations instead of a backtracking scan.
"""

from __future__ import annotations

import base64
import functools
import unicodedata

import numpy as np

LETTER, NUMBER, SPACE, OTHER = range(4)
#: Characters with the Unicode property White_Space.
_WHITE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    first = [unicodedata.category(chr(c))[0] for c in range(0x110000)]
    kinds[[c for c, kind in enumerate(first) if kind == "L"]] = LETTER
    kinds[[c for c, kind in enumerate(first) if kind == "N"]] = NUMBER
    kinds[_WHITE] = SPACE
    return kinds


def _contractions(text: str, kinds: np.ndarray, cut: np.ndarray) -> None:
    """Cut after endings such as 've where the apostrophe starts a pre-token."""
    at = text.find("'")
    while at >= 0:
        if cut[at]:
            for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
                if text.startswith(ending, at + 1):
                    cut[at + 1 : at + 1 + len(ending)] = False
                    if at + 1 + len(ending) < len(text):
                        after = at + 1 + len(ending)
                        cut[after] |= kinds[after] == LETTER
                    break
        at = text.find("'", at + 1)


def pretokens(text: str | None) -> tuple[bytes, np.ndarray]:
    """The text's UTF-8 bytes, and the offsets at which its pre-tokens start, with the end last."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    if not text:
        return data, np.zeros(1, np.int64)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = character_classes()[points]
    cut = np.ones(len(points), bool)
    np.not_equal(kinds[1:], kinds[:-1], out=cut[1:])
    # The last of several white-space characters stands alone, and a blank joins what follows it.
    last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE))
    cut[last] = True
    cut[last[points[last] == 0x20] + 1] = False
    _contractions(text, kinds, cut)
    starts = np.flatnonzero(cut)
    if len(data) != len(text):
        starts = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)[starts]
    return data, np.append(starts, len(data))


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Pieces and their ranks from the bytes of a rank file: base64 text, blank, rank."""
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines.splitlines()) if piece}
