"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): 32-bit integers in 1-4 bytes each, with lengths stored separately.

Each control byte packs the lengths of four integers, two bits each, starting at the least significant bits. The data
stream holds each integer's low-order bytes in little-endian order.
"""

import numpy as np

GROUP_SIZE = 4

_SHIFTS = 2 * np.arange(GROUP_SIZE, dtype=np.uint8)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1

# Lookup tables indexed by control byte: the group's data length, and a mask of which of its 16 bytes are stored.
GROUP_BYTES = _LENGTHS.sum(axis=1)
_IS_STORED = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 4 * GROUP_SIZE)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as control bytes and data bytes. The input length must be a multiple of ``GROUP_SIZE``."""
    values = np.ascontiguousarray(values, "<u4")
    extra_bytes = (
        (values > 0xFF).view(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    )
    control = sum(
        extra_bytes[position::GROUP_SIZE] << shift
        for position, shift in enumerate(_SHIFTS)
    )
    return control, values.view(np.uint8)[_stored_byte_indices(control)]


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode integers, using each control byte to look up the output positions of its data bytes."""
    values = np.zeros(len(control) * GROUP_SIZE, "<u4")
    values.view(np.uint8)[_stored_byte_indices(control)] = data
    return values


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_IS_STORED.take(control, axis=0))
