"""Bit masks for 64-bit fingerprints."""

from collections.abc import Iterable


def bit_mask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with exactly the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def bit_blocks(n_blocks: int) -> list[range]:
    """Split the 64 bit positions into contiguous blocks of nearly equal width."""
    if not 1 <= n_blocks <= 32:
        raise ValueError("the distance must be from 0 to 63 bits")
    return [
        range(64 * block // n_blocks, 64 * (block + 1) // n_blocks)
        for block in range(n_blocks)
    ]
