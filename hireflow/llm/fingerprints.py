"""Fingerprints of documents that can be added to and taken from.

A document counts as a multiset of paragraphs.  Each paragraph is hashed to a
wide vector, and a document's fingerprint is the sum of its paragraphs'
vectors, each lane modulo a power of two.  So the order of paragraphs doesn't
matter, and a paragraph is inserted or deleted by adding or subtracting its
vector, without the rest of the document.

A vector has two parts.  The strict lanes are random for each paragraph; two
documents with equal strict lanes have the same paragraphs.  The near lanes
count short runs of the paragraph's bytes, each run in one lane with one sign,
so the distance of two fingerprints tells how much of the texts differs.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections import Counter
from collections.abc import Iterable
from hashlib import shake_128

import numpy as np

STRICT_LANES = 16  # modulo 2^64
NEAR_LANES_LOG2 = 8  # modulo 2^16
NEAR_LANES = 1 << NEAR_LANES_LOG2
#: Bytes per run: two overlapping words of eight bytes, this far apart.
_WORD, _STEP = 8, 4
_ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _near_lanes(paragraph: bytes) -> np.ndarray:
    if not paragraph:
        return np.zeros(NEAR_LANES, np.uint16)
    data = paragraph.ljust(_WORD + _STEP, b"\0")
    words = np.ndarray(len(data) - _WORD + 1, "<u8", data, strides=(1,)).astype(np.uint64)
    runs = (words[:-_STEP] * _ODD[0] ^ words[_STEP:]) * _ODD[1]
    counts = np.bincount((runs >> np.uint64(63 - NEAR_LANES_LOG2)).astype(np.int64), minlength=2 * NEAR_LANES)
    return (counts[::2] - counts[1::2]).astype(np.uint16)  # the lowest bit is the sign


class Fingerprint:
    """A sum of paragraph vectors; the empty one has no paragraphs."""

    def __init__(self, strict: np.ndarray | None = None, near: np.ndarray | None = None) -> None:
        self.strict = np.zeros(STRICT_LANES, np.uint64) if strict is None else strict
        self.near = np.zeros(NEAR_LANES, np.uint16) if near is None else near

    @classmethod
    def of(cls, text: str | None) -> Fingerprint:
        """Fingerprint of a text; NULL counts as empty, which is one empty paragraph."""
        return cls().change(inserted=(text or "").split("\n"))

    def change(self, inserted: Iterable[str] = (), deleted: Iterable[str] = ()) -> Fingerprint:
        """The fingerprint after paragraphs were inserted and deleted."""
        strict, near = self.strict.copy(), self.near.copy()
        for paragraphs, sign in ((inserted, 1), (deleted, -1)):
            for paragraph in paragraphs:
                raw = paragraph.encode()
                lanes = np.frombuffer(shake_128(raw).digest(8 * STRICT_LANES), np.uint64)
                if sign > 0:
                    strict += lanes
                    near += _near_lanes(raw)
                else:
                    strict -= lanes
                    near -= _near_lanes(raw)
        return Fingerprint(strict, near)

    def edit(self, before: str, after: str) -> Fingerprint:
        """The fingerprint once the text ``before`` became ``after``; only paragraphs that differ are hashed."""
        old, new = Counter(before.split("\n")), Counter(after.split("\n"))
        return self.change((new - old).elements(), (old - new).elements())

    def likeness(self, other: Fingerprint) -> float:
        """1 for the same paragraphs, about 0 for texts without common runs; else the estimated common share.

        A run that occurs more than 32,767 times in a text leaves its lane's
        range and blurs the estimate, never the equality.
        """
        if np.array_equal(self.strict, other.strict) and np.array_equal(self.near, other.near):
            return 1.0
        length = [float(np.square(lanes.view(np.int16).astype(np.float64)).sum()) for lanes in (self.near, other.near, self.near - other.near)]
        total = length[0] + length[1]
        return min(max(1 - length[2] / total, 0.0), 1.0) if total else 0.0

    def __str__(self) -> str:
        return b64encode(self.strict.tobytes() + self.near.tobytes()).decode()

    @classmethod
    def parse(cls, text: str) -> Fingerprint:
        raw = b64decode(text)
        return cls(np.frombuffer(raw, np.uint64, STRICT_LANES), np.frombuffer(raw, np.uint16, NEAR_LANES, 8 * STRICT_LANES))
