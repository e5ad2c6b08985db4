"""Serialize 64-bit integer columns into compact binary payloads, which shuffle far less data than individual rows."""

import numpy as np
import zstandard

# Smaller values are stored in three byte planes. The rest are replaced by this marker and appended at full width.
_OVERFLOW_MARKER = 0xFFFFFF


def pack(*columns: np.ndarray) -> bytes:
    """Losslessly compress columns, which may differ in length. Small non-negative values take one or two bytes each."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [
        compressor.compress(
            np.array([len(columns), *map(len, columns)], "<u4").tobytes()
        )
    ]
    for column in columns:
        values = np.asarray(column).astype("<u8", copy=False)
        clipped = np.minimum(values, _OVERFLOW_MARKER).astype(np.uint32)
        byte_planes = [(clipped >> shift).astype(np.uint8) for shift in (0, 8, 16)]
        for part in (*byte_planes, values[np.flatnonzero(clipped == _OVERFLOW_MARKER)]):
            # Flush a separate block per byte plane so that each is entropy-coded independently.
            chunks += [
                compressor.compress(part.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def unpack(payload: bytes) -> list[np.ndarray]:
    """Decompress a payload from ``pack`` into columns of unsigned integers."""
    data = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(payload), np.uint8
    )
    offset = 4 * (int(data[:4].view("<u4")[0]) + 1)
    columns = []
    for length in data[4:offset].view("<u4").tolist():
        low, middle, high = (
            data[offset : offset + 3 * length].reshape(3, length).astype(np.uint32)
        )
        clipped = low | middle << 8 | high << 16
        values = clipped.astype(np.uint64)
        overflow_idx = np.flatnonzero(clipped == _OVERFLOW_MARKER)
        overflow_start = offset + 3 * length
        offset = overflow_start + 8 * len(overflow_idx)
        values[overflow_idx] = data[overflow_start:offset].view("<u8")
        columns.append(values)
    return columns


def delta_encode(values: np.ndarray) -> np.ndarray:
    """Return deltas whose cumulative sum modulo 2 ** 64 restores the values. Sorted input gives small deltas."""
    deltas = values.astype(np.uint64)
    deltas[1:] = deltas[1:] - deltas[:-1]
    return deltas
