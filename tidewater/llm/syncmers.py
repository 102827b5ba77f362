"""Document fingerprints from closed syncmers.

A k-mer of characters is a closed syncmer when the smallest of its s-mers, by
hash, is its first or its last one.  Whether a k-mer is chosen depends on its own
characters only, so equal passages give equal anchors wherever they stand.  The
fingerprint of a text keeps a sixteenth of its anchors, those with the smallest
hashes, and 64 at least, each with its place.  So it grows with the text, and a
passage of 300 characters leaves about four anchors in a text of any length.  Two fingerprints are as alike as the share of anchors that both have in
the same order.

Equal texts have equal fingerprints.  A null text counts as empty and has an
empty fingerprint; a text shorter than a k-mer is one anchor.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of an anchor and of the pieces inside it, and anchors that a fingerprint keeps at least.
K, S, KEPT = 16, 8, 64
#: All anchors with a hash below this are kept.
BELOW = np.uint64(1 << 60)

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _scrambled(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the closed syncmers of a text."""
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    if len(chars) < K:
        value = np.zeros(1, np.uint64)
        for c in chars:
            value = _scrambled(value + c + np.uint64(1))
        return value[:len(chars[:1])], np.zeros(len(chars[:1]), np.int64)
    pieces, width = chars, 1
    while width < S:  # hashes of pieces twice as long, up to S characters
        pieces = _scrambled(pieces[:-width] * _MIX + pieces[width:] + np.uint64(width))
        width *= 2
    inside = K - S + 1
    count = len(pieces) - inside + 1
    smallest = pieces[:count].copy()
    for i in range(1, inside):
        np.minimum(smallest, pieces[i:i + count], out=smallest)
    chosen = np.flatnonzero((smallest == pieces[:count]) | (smallest == pieces[inside - 1:]))
    return _scrambled(pieces[chosen] * _MIX + pieces[chosen + K - S]), chosen


def fingerprint(text: str | None) -> str:
    """The kept anchors in the order of the text, as ``hash@place`` in hexadecimal."""
    hashes, places = anchors(text or "")
    hashes, first = np.unique(hashes, return_index=True)  # the first place of each anchor
    count = max(KEPT, int(np.searchsorted(hashes, BELOW)))
    kept = sorted((int(places[i]), int(h)) for h, i in zip(hashes[:count], first[:count]))
    return ",".join(f"{h:016x}@{place:x}" for place, h in kept)


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 (no common anchor) to 1 (equal).

    Of the smallest hashes of both together, the share that both texts have and
    that stand in the same order in them.
    """
    if a == b:
        return 1.0
    left, right = ({h: int(place, 16) for h, _, place in (x.partition("@") for x in f.split(",")) if h} for f in (a, b))
    joint = sorted({*left, *right})[:KEPT]
    common = [right[h] for h in sorted((h for h in joint if h in left and h in right), key=left.__getitem__)]
    rising: list[int] = []  # longest run of common anchors in the same order
    for place in common:
        at = bisect_left(rising, place)
        rising[at:at + 1] = [place]
    return len(rising) / len(joint) if joint else 0.0


def fingerprints(*texts: Column) -> Column:
    """Array column with the fingerprint of each of the given texts.

    Row by row, so that a text which comes back in the next row isn't read again and
    only the texts of one row are held as Python strings.
    """
    @F.arrow_udf("array<string>")
    def all_fingerprints(*columns: pa.Array) -> pa.Array:
        known: dict[str | None, str] = {}
        out = []
        for row in zip(*columns):
            row = [text.as_py() for text in row]
            known = {text: known.get(text) or fingerprint(text) for text in row}
            out.append([known[text] for text in row])
        return pa.array(out, pa.list_(pa.string()))

    return all_fingerprints(*texts)


def likenesses(a: Column, b: Column) -> Column:
    """Likeness of each pair of fingerprints."""
    @F.pandas_udf("double")
    def all_likenesses(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(a, b) for a, b in zip(left, right)], dtype=float)

    return all_likenesses(a, b)
