"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np

MAX_KEY_BITS = 62


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``coordinates``, using ``bits`` bits per axis."""
    axes = np.array(coordinates.T, np.int64)
    if len(axes) * bits > MAX_KEY_BITS:
        raise ValueError(f"a key has at most {MAX_KEY_BITS} bits")
    # From the coarsest level down, undo each subcube's reflection or axis swap.
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - level_bit)
            axis ^= swap_mask
            axes[0] ^= swap_mask | low_mask * level_bit
    # The interleaved bits now form the Gray code of the Hilbert index.
    keys = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
