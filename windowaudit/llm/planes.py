"""Transpose fixed-width values into byte or bit planes, each holding one byte or one bit of every value.

The high-order planes of small or similar numbers are nearly constant, but a compressor cannot exploit that while they
are interleaved with the low-order ones.
"""

import numpy as np


def to_planes(values: np.ndarray, use_bit_planes: bool = False) -> np.ndarray:
    """Transpose ``values`` into one row of bytes per plane, least significant plane first."""
    planes = np.ascontiguousarray(
        values.view(np.uint8).reshape(len(values), values.itemsize).T
    )
    return (
        np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
        if use_bit_planes
        else planes
    )


def from_planes(planes: np.ndarray, dtype: np.dtype, count: int) -> np.ndarray:
    """Decode the ``count`` values encoded by ``to_planes``, inferring bit or byte layout from the number of planes."""
    if len(planes) > dtype.itemsize:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=count), axis=0, bitorder="little"
        )
    return np.ascontiguousarray(planes.T).view(dtype).reshape(count)
