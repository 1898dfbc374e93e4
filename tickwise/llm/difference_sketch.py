"""Invertible Bloom lookup tables over sets of 64-bit digests.

Two tables of one size subtract cell by cell; what is left holds only the digests in
which the sets differ, and peeling recovers them if they are few for the size.

Tables of many sets are drawn and peeled together.  They lie side by side in one array
``(field, third, cell)``: the fields are the count, the xor of digests and the xor of
their checks, and ``widths`` says how many cells each set has in every third.
"""

from __future__ import annotations

import base64

import numpy as np

from tickwise.llm.words import mix

PLACES = 3  # cells that each digest is in, one in each third of its table
WIDTH = 10  # cells in each third of a fingerprint
_PLACE = np.arange(PLACES, dtype=np.uint64)[:, None]
_CHECK = np.uint64(0xA0761D6478BD642F)
_MINUS_ONE = np.uint64(2 ** 64 - 1)


def _cells_of(digests: np.ndarray, owner: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """For each third, the cell of every digest in the table of its owner."""
    start = np.cumsum(widths) - widths
    return (mix(digests + _PLACE) % widths[owner].astype(np.uint64)).astype(np.int64) + start[owner]


def sketch(sets: list[np.ndarray], widths: np.ndarray) -> np.ndarray:
    """The tables of ``sets``, side by side."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    digests = np.concatenate([np.zeros(0, np.uint64), *sets])
    out, checks = np.zeros((3, PLACES, int(widths.sum())), dtype=np.uint64), mix(digests ^ _CHECK)
    for third, at in enumerate(_cells_of(digests, owner, widths)):
        out[0, third] = np.bincount(at, minlength=out.shape[2])
        np.bitwise_xor.at(out[1, third], at, digests)
        np.bitwise_xor.at(out[2, third], at, checks)
    return out


def subtract(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.stack([a[0] - b[0], a[1] ^ b[1], a[2] ^ b[2]])


def peel(difference: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``owner`` and ``digest`` of all that could be recovered, and for each table whether
    that is everything in which its two sets differ."""
    count, digest, check = difference.copy()
    owner_of = np.repeat(np.arange(len(widths)), widths)
    owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    third, idle = 0, 0
    while idle < PLACES:
        # A digest has one cell in each third, so none is met twice in one step.
        pure = np.flatnonzero((count[third] == 1) | (count[third] == _MINUS_ONE))
        pure = pure[mix(digest[third, pure] ^ _CHECK) == check[third, pure]]
        idle = 0 if len(pure) else idle + 1
        if len(pure):
            single, sign, owner = digest[third, pure], count[third, pure], owner_of[pure]
            checks = mix(single ^ _CHECK)
            for k, at in enumerate(_cells_of(single, owner, widths)):
                np.subtract.at(count[k], at, sign)
                np.bitwise_xor.at(digest[k], at, single)
                np.bitwise_xor.at(check[k], at, checks)
            owners.append(owner)
            found.append(single)
        third = (third + 1) % PLACES
    left = (count | digest).any(axis=0)
    return np.concatenate(owners), np.concatenate(found), np.bincount(owner_of[left], minlength=len(widths)) == 0


def differing(a: list[np.ndarray], b: list[np.ndarray], difference: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``pair`` and ``digest`` of every digest that only one of ``a[pair]`` and ``b[pair]``
    has, given the difference of their fingerprints.  Pairs that don't peel there are drawn
    anew in larger tables, first with room for two sets that share nothing."""
    pairs, widths, room = np.arange(len(a)), np.full(len(a), WIDTH), 1
    found = []
    while len(pairs):
        owner, digest, complete = peel(difference, widths)
        whole = complete[owner]
        found.append((pairs[owner[whole]], digest[whole]))
        pairs = pairs[~complete]
        left, right = [a[k] for k in pairs], [b[k] for k in pairs]
        widths = np.array([room * (len(x) + len(y)) * 2 // PLACES + 1 for x, y in zip(left, right, strict=True)], dtype=np.int64)
        difference = subtract(sketch(left, widths), sketch(right, widths))
        room *= 2
    return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (pairs, np.zeros(0, np.uint64))


def as_text(table: np.ndarray) -> str:
    """One table as printable text: 16-bit counts, digests and 32-bit checks of all cells."""
    parts = table[0].astype("<u2"), table[1].astype("<u8"), table[2].astype("<u4")
    return base64.b64encode(b"".join(p.tobytes() for p in parts)).decode()
