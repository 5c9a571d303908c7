"""A covering code whose codewords serve as anchors in a Hamming-distance join.

The binary Golay code is perfect: each 23-bit string lies within 3 bits of exactly one of its 4,096
codewords. Two concatenated blocks cover 46 bits with radius 6 and 16.7 million anchors. Distances
use the low 46 bits, giving a lower bound on the distance between the full 64-bit fingerprints.
"""

import numpy as np

from topcut.llm.arrays import ranges

BLOCKS = 2
BLOCK_BITS = 23
MESSAGE_BITS = 12
CHECK_BITS = BLOCK_BITS - MESSAGE_BITS
BLOCK_RADIUS = 3
COVERING_RADIUS = BLOCKS * BLOCK_RADIUS

# The generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def golay_codewords() -> np.ndarray:
    """Return all multiples of the generator, sorted so a codeword's high 12 bits are its index."""
    codewords = np.zeros(1, np.int32)
    for shift in range(MESSAGE_BITS):
        codewords = np.concatenate([codewords, codewords ^ (GENERATOR << shift)])
    return np.sort(codewords)


class AnchorIndex:
    """Finds the anchors within the covering radius plus ``threshold`` of fingerprints.

    The code is linear, so strings with the same syndrome have the same neighbouring codewords up to
    an XOR translation. The lookup table has one row of XOR masks per syndrome, nearest first.
    """

    def __init__(self, threshold: int) -> None:
        self.reach = COVERING_RADIUS + threshold
        self._words = golay_codewords()
        xor_masks, distances = [], []
        for syndrome in range(1 << CHECK_BITS):
            distance = np.bitwise_count(self._words ^ syndrome)
            neighbors = np.flatnonzero(distance <= self.reach)
            xor_masks.append(
                neighbors[np.argsort(distance[neighbors], kind="stable")].astype(
                    np.int16
                )
            )
            distances.append(distance[xor_masks[-1]])
        self._within = np.array(
            [np.bincount(row, minlength=self.reach + 1).cumsum() for row in distances]
        )
        self._row_start = self._within[:, -1].cumsum() - self._within[:, -1]
        self._shifts = np.concatenate(xor_masks)
        self._distances = np.concatenate(distances)

    def _split(
        self, fingerprints: np.ndarray, block: int
    ) -> tuple[np.ndarray, np.ndarray]:
        bits = (fingerprints >> (block * BLOCK_BITS)) & ((1 << BLOCK_BITS) - 1)
        message = bits >> CHECK_BITS
        return message, bits ^ self._words[message]

    def nearest(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the id of each fingerprint's nearest anchor, always within the covering radius."""
        anchor_ids = np.zeros(len(fingerprints), np.int64)
        for block in range(BLOCKS):
            message, syndrome = self._split(fingerprints, block)
            anchor_ids = (anchor_ids << MESSAGE_BITS) | (
                message ^ self._shifts[self._row_start[syndrome]]
            )
        return anchor_ids

    def within_reach(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprint indices and anchor ids of all pairs within the search radius."""
        indices = np.arange(len(fingerprints))
        anchor_ids = np.zeros(len(indices), np.int64)
        remaining_radius = np.full(len(indices), self.reach)
        for block in range(BLOCKS):
            message, syndrome = self._split(fingerprints[indices], block)
            counts = self._within[syndrome, remaining_radius]
            entries = ranges(self._row_start[syndrome], counts)
            anchor_ids = (
                np.repeat((anchor_ids << MESSAGE_BITS) | message, counts)
                ^ self._shifts[entries]
            )
            remaining_radius = (
                np.repeat(remaining_radius, counts) - self._distances[entries]
            )
            indices = np.repeat(indices, counts)
        return indices, anchor_ids
