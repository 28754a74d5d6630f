"""Sorted projections of a shard's vectors, for counting the query windows containing each vector.

Each array is split into pages and stores, at each page boundary, a prefix bitset of the preceding
vectors. The vectors in a window are the difference of two bitsets, so the cost is independent of
the window width, and collisions are counted for 64 vectors at a time.
"""

from collections.abc import Iterator

import numpy as np

NUM_PAGES = 128

# At this batch size, the window bitsets take a few megabytes in total.
QUERY_BATCH_SIZE = 64


class SortedArrays:
    """One sorted array for each row of `projected`, whose columns are the vectors."""

    def __init__(self, projected: np.ndarray, pages: int = NUM_PAGES):
        num_projections, self._size = projected.shape
        self._page_size = -(-self._size // pages)
        self._arrays = np.arange(num_projections)[:, None]
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)

        bitsets = np.zeros(
            (num_projections, pages + 1, -(-self._size // 64)), np.uint64
        )
        page_numbers = np.arange(self._size) // self._page_size + 1
        bits = np.uint64(1) << (order & 63).astype(np.uint64)
        flat_indices = np.ravel_multi_index(
            (self._arrays, page_numbers, order >> 6), bitsets.shape
        )
        np.add.at(bitsets.ravel(), flat_indices.ravel(), bits.ravel())
        self._before = np.cumsum(bitsets, axis=1, out=bitsets)

    def collisions(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each query (a column of `centres`), yield how many windows contain each vector.

        A window covers every whole page that has values within the query's radius.
        """
        pairs = list(zip(self._sorted, centres))
        starts = np.array(
            [np.searchsorted(row, centre - radii, "left") for row, centre in pairs]
        )
        ends = np.array(
            [np.searchsorted(row, centre + radii, "right") for row, centre in pairs]
        )
        page_bounds = np.stack([starts // self._page_size, -(-ends // self._page_size)])
        for batch_start in range(0, len(radii), QUERY_BATCH_SIZE):
            lower, upper = page_bounds[
                :, :, batch_start : batch_start + QUERY_BATCH_SIZE
            ]
            window_bitsets = (
                self._before[self._arrays, upper] ^ self._before[self._arrays, lower]
            )
            yield from _count_per_bit(window_bitsets)[:, : self._size]


def _count_per_bit(bitsets: np.ndarray) -> np.ndarray:
    """Count the set bits at each position along the first axis, using carry-save addition."""
    counts = np.zeros(
        (bitsets.shape[1], 64 * bitsets.shape[2]), np.min_scalar_type(len(bitsets))
    )
    for digit in range(len(bitsets).bit_length()):
        carries = [bitsets[:0]]
        while len(bitsets) > 2:
            num_triples = len(bitsets) // 3
            a, b, c = bitsets[: 3 * num_triples].reshape(
                3, num_triples, *bitsets.shape[1:]
            )
            partial_sum = a ^ b
            carries.append(a & b | partial_sum & c)
            bitsets = np.concatenate([partial_sum ^ c, bitsets[3 * num_triples :]])
        carries.append(bitsets[:-1] & bitsets[1:])
        parity = np.bitwise_xor.reduce(bitsets).astype("<u8").view(np.uint8)
        counts += np.unpackbits(parity, axis=1, bitorder="little") * counts.dtype.type(
            1 << digit
        )
        bitsets = np.concatenate(carries)
    return counts
