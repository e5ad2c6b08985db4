"""Static range asymmetric numeral system (rANS) codec for token id blocks (Duda, 2013; interleaving per Giesen, 2014).

Decoding a block requires only its frequency table. Ids are assigned round-robin to 64-bit coder states (lanes), which
advance in lockstep and share one stream of 32-bit words. All integers are little-endian:

    header      "rANS", the number of ids (8 bytes), lanes (4), ids per segment (4)
    checkpoints per segment: its stream offset (8), the CRC-32 of its ids (8), the state of each lane (8 each)
    stream      32-bit words
    trailer     the CRC-32 of all preceding bytes (4)

Decoding can start at any checkpoint, so a block's segments can be decoded independently or in parallel.
"""

import struct
import zlib

import numpy as np

PRECISION_BITS = 20
MAX_LANES = 1024
# Number of ids that each lane encodes between checkpoints.
SEGMENT_STEPS = 256

_MAGIC = b"rANS"
_HEADER_FORMAT = "<4sQII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_STATE_LOWER_BOUND = 1 << 31


class CorruptTokensError(ValueError):
    """Stored token ids do not match their checksum."""


class FrequencyTable:
    """Token id frequencies, normalized to a total of ``2 ** PRECISION_BITS`` slots."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table by normalizing per-id counts. Every id with a nonzero count gets at least one slot."""
        free_slots = (1 << PRECISION_BITS) - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(
                f"A table holds at most {1 << PRECISION_BITS} different ids."
            )
        frequencies = counts * free_slots // counts.sum() + (counts > 0)
        frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        """Deserialize a table written by ``to_bytes``."""
        try:
            return cls(np.frombuffer(zlib.decompress(data), "<u4"))
        except zlib.error as error:
            raise CorruptTokensError("A frequency table is damaged.") from error

    def to_bytes(self) -> bytes:
        """Serialize the table to compressed bytes that include a checksum."""
        return zlib.compress(self.frequencies.astype("<u4"))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode ``ids`` in reverse so that they decode in order. Every id must have a nonzero frequency in ``table``."""
    n_lanes = min(len(ids) // SEGMENT_STEPS + 1, MAX_LANES)
    ids_per_segment = n_lanes * SEGMENT_STEPS
    frequencies = table.frequencies[ids]
    starts = table.starts[ids]
    renorm_thresholds = frequencies << (63 - PRECISION_BITS)
    states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
    checkpoints = np.zeros((-(-len(ids) // ids_per_segment), 2 + n_lanes), "<u8")
    stream, n_words = [], 0
    for offset in reversed(range(0, len(ids), n_lanes)):
        step = slice(offset, offset + n_lanes)
        active_states = states[: len(ids) - offset]
        renorm_lanes = np.flatnonzero(active_states >= renorm_thresholds[step])
        stream.append(active_states[renorm_lanes].astype("<u4"))
        n_words += len(renorm_lanes)
        active_states[renorm_lanes] >>= 32
        quotients, remainders = np.divmod(active_states, frequencies[step])
        active_states[:] = (quotients << PRECISION_BITS) + remainders + starts[step]
        if offset % ids_per_segment == 0:
            checkpoint = checkpoints[offset // ids_per_segment]
            checkpoint[:2] = n_words, zlib.crc32(
                ids[offset : offset + ids_per_segment].astype("<u4")
            )
            checkpoint[2:] = states
    checkpoints[:, 0] = n_words - checkpoints[:, 0]
    header = struct.pack(_HEADER_FORMAT, _MAGIC, len(ids), n_lanes, ids_per_segment)
    body = b"".join([header, checkpoints.tobytes(), *reversed(stream)])
    return body + _checksum_trailer(body)


def _checksum_trailer(body: bytes | memoryview) -> bytes:
    return zlib.crc32(body).to_bytes(4, "little")


class EncodedBlock:
    """An encoded block whose checksum is verified on construction."""

    def __init__(self, data: bytes, table: FrequencyTable):
        body = memoryview(data)[:-4]
        if not data.startswith(_MAGIC) or not data.endswith(_checksum_trailer(body)):
            raise CorruptTokensError("A block is damaged.")
        _, self.n_ids, self.lanes, self.segment_ids = struct.unpack_from(
            _HEADER_FORMAT, body
        )
        self.n_segments = -(-self.n_ids // self.segment_ids)
        checkpoints = np.frombuffer(
            body, "<u8", self.n_segments * (2 + self.lanes), _HEADER_BYTES
        )
        self.checkpoints = checkpoints.reshape(self.n_segments, 2 + self.lanes)
        self.stream = np.frombuffer(body[_HEADER_BYTES + checkpoints.nbytes :], "<u4")
        self.table = table

    def decode(self) -> np.ndarray:
        """Decode all token ids in the block."""
        return np.concatenate(
            [np.empty(0, "<u4"), *map(self.decode_segment, range(self.n_segments))]
        )

    def decode_segment(self, segment: int) -> np.ndarray:
        """Decode the ids from ``segment * segment_ids`` to the next checkpoint, without decoding earlier segments."""
        position, checksum = self.checkpoints[segment, :2].tolist()
        states = self.checkpoints[segment, 2:].astype(np.int64)
        frequencies = self.table.frequencies.view(np.int64)
        starts = self.table.starts.view(np.int64)
        ids = np.empty(
            min(self.segment_ids, self.n_ids - segment * self.segment_ids), "<u4"
        )
        for offset in range(0, len(ids), self.lanes):
            active_states = states[: len(ids) - offset]
            slots = active_states & ((1 << PRECISION_BITS) - 1)
            ids[offset : offset + self.lanes] = decoded_ids = self.table.id_of_slot[
                slots
            ].astype(np.intp)
            active_states[:] = (
                frequencies[decoded_ids] * (active_states >> PRECISION_BITS)
                + slots
                - starts[decoded_ids]
            )
            renorm_lanes = np.flatnonzero(active_states < _STATE_LOWER_BOUND)
            active_states[renorm_lanes] = (
                active_states[renorm_lanes] << 32
            ) | self.stream[position : position + len(renorm_lanes)]
            position += len(renorm_lanes)
        if zlib.crc32(ids) != checksum:
            raise CorruptTokensError(
                "A block was decoded with the wrong frequency table."
            )
        return ids
