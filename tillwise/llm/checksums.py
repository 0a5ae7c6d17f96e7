"""Vectorized CRC-32C checksums, including the masked variant stored in TFRecord files."""

from collections.abc import Sequence

import numpy as np

from tillwise.llm.batches import lengths_to_offsets

# The reflected Castagnoli polynomial and the TFRecord mask constant.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8

LANE_LEVEL = 4
LANE_BYTES = 4 << LANE_LEVEL


def _preamble() -> bytes:
    """Return the four-byte prefix that advances a zeroed register to the CRC initial value (all ones)."""
    register = 0xFFFFFFFF
    for _ in range(32):
        register = (register ^ POLYNOMIAL) << 1 | 1 if register >> 31 else register << 1
    return register.to_bytes(4, "little")


class Crc32c:
    """Computes CRC-32C by splitting messages into fixed-size lanes and checksumming all lanes at once.

    Because a CRC is linear, each lane's checksum can be advanced past the bytes that follow it and the results
    combined with XOR. Leading zero padding does not affect the result.
    """

    def __init__(self):
        self._preamble = _preamble()
        registers = np.arange(2**16, dtype=np.uint32) << np.array(
            [[0], [16]], np.uint32
        )
        for _ in range(32):
            registers = (registers >> 1) ^ (registers & 1) * np.uint32(POLYNOMIAL)
        self._tables = [registers]

    def _carried(self, registers: np.ndarray, level: int) -> np.ndarray:
        """Return the registers advanced by ``4 * 2**level`` zero bytes."""
        while len(self._tables) <= level:
            self._tables.append(self._carried(self._tables[-1], len(self._tables) - 1))
        low, high = self._tables[level]
        return low.take(registers & 0xFFFF) ^ high.take(registers >> 16)

    def plain(self, messages: Sequence[bytes]) -> np.ndarray:
        padded = [
            bytes(-(len(message) + 4) % LANE_BYTES) + self._preamble + message
            for message in messages
        ]
        lane_counts = np.fromiter(map(len, padded), np.int64, len(padded)) // LANE_BYTES
        offsets = lengths_to_offsets(lane_counts)
        registers = np.zeros(offsets[-1], np.uint32)
        for column in (
            np.frombuffer(b"".join(padded), "<u4").reshape(-1, LANE_BYTES // 4).T
        ):
            registers = self._carried(registers ^ column, 0)
        remaining_lanes = (
            np.repeat(offsets[1:], lane_counts) - np.arange(offsets[-1]) - 1
        )
        for bit in range(int(remaining_lanes.max(initial=0)).bit_length()):
            lanes_to_advance = np.flatnonzero(remaining_lanes >> bit & 1)
            registers[lanes_to_advance] = self._carried(
                registers[lanes_to_advance], LANE_LEVEL + bit
            )
        return ~np.bitwise_xor.reduceat(registers, offsets[:-1])

    def masked(self, messages: Sequence[bytes]) -> list[bytes]:
        """Return a four-byte CRC per message, rotated and offset to stay reliable on data with embedded CRCs."""
        crcs = self.plain(messages)
        return [
            value.to_bytes(4, "little")
            for value in ((crcs >> 15 | crcs << 17) + np.uint32(MASK_DELTA)).tolist()
        ]
