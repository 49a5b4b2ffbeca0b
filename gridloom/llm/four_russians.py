"""Exact dot products of integer vectors using lookup tables (Arlazarov et al., 1970).

Dimensions are split into groups of eight. Each anchor has a table of the 256 subset sums of each
group. A candidate is stored as bit planes: byte ``(p, g)`` holds bit ``p`` of its eight values in
group ``g``, and so indexes a subset. The product is the sum of those lookups, each shifted by ``p``.
"""

import numpy as np

GROUP_SIZE = 8


def to_bit_planes(vectors: np.ndarray, n_planes: int) -> np.ndarray:
    """Pack vectors into bytes indexed by (row, plane, group): two's complement, sign plane first."""
    bits = (
        ((vectors >> plane) & 1).astype(np.uint8) for plane in reversed(range(n_planes))
    )
    return np.stack(
        [np.packbits(plane, axis=1, bitorder="little") for plane in bits], axis=1
    )


def build_subset_sum_tables(anchors: np.ndarray) -> np.ndarray:
    """Build tables indexed by (group, byte, anchor). Anchor width must be a multiple of eight."""
    components = anchors.T.reshape(-1, GROUP_SIZE, 1, len(anchors))
    tables = np.zeros((len(components), 2**GROUP_SIZE, len(anchors)), anchors.dtype)
    for bit in range(GROUP_SIZE):
        tables[:, 2**bit : 2 ** (bit + 1)] = tables[:, : 2**bit] + components[:, bit]
    return tables


def lookup_dot_products(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return dot products indexed by (candidate, anchor), exact if they fit the tables' dtype."""
    total = np.zeros((len(planes), tables.shape[2]), tables.dtype)
    for plane, subsets in enumerate(
        planes.transpose(1, 2, 0).astype(np.intp, order="C")
    ):
        total <<= 1
        for table, subset in zip(tables, subsets):
            total += table.take(subset, axis=0)
        if plane == 0:
            np.negative(total, out=total)
    return total
