"""A bit-packed file format that stores token ids at the minimum fixed bit width.

All numbers are little-endian, and ids are packed starting from the least significant bit:

    blocks       ``block_ids`` ids each; the last may hold fewer, padded to a multiple of 8
    block table  per block: its byte offset (uint64), its size (uint32) and its CRC-32 (uint32)
    footer       the number of ids (uint64), ``block_ids`` (uint32), bits per id (uint32), MAGIC
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from inkgrade.llm.tokenizing import TOKEN_ID_DTYPE

MAGIC = b"BITIDS01"
IDS_PER_BLOCK = 8192

_FOOTER_FORMAT = "<QII8s"
_FOOTER_SIZE = struct.calcsize(_FOOTER_FORMAT)
_BLOCK_ENTRY_DTYPE = np.dtype([("offset", "<u8"), ("size", "<u4"), ("crc", "<u4")])


class CorruptTokenFileError(Exception):
    """Raised when a token file is truncated or invalid, or a block fails checksum validation."""


def bits_for(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def _iter_lanes(groups: np.ndarray, bit_width: int) -> Iterator[tuple[np.ndarray, int]]:
    """For each of the 8 ids in a group, yield a view of the 64-bit words holding it and its shift."""
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        yield groups[:, byte_offset : byte_offset + 8].view("<u8")[:, 0], shift


def pack(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack each group of 8 ids into ``bit_width`` bytes."""
    if int(ids.max(initial=0)) >> bit_width:
        raise ValueError(f"id {ids.max()} does not fit in {bit_width} bits")
    ids = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    groups = np.zeros((len(ids), bit_width + 8), np.uint8)
    for lane, (words, shift) in enumerate(_iter_lanes(groups, bit_width)):
        words |= ids[:, lane].astype(np.uint64) << shift
    return groups[:, :bit_width].tobytes()


def unpack(packed: bytes, bit_width: int) -> np.ndarray:
    """Decode the ids in ``packed``, including any padding."""
    groups = np.pad(
        np.frombuffer(packed, np.uint8).reshape(-1, bit_width), ((0, 0), (0, 8))
    )
    ids = np.empty((len(groups), 8), TOKEN_ID_DTYPE)
    for lane, (words, shift) in enumerate(_iter_lanes(groups, bit_width)):
        ids[:, lane] = (words >> shift) & ((1 << bit_width) - 1)
    return ids.ravel()


class TokenFileWriter:
    """Appends token ids to a stream, buffering less than one block."""

    def __init__(
        self, stream: pa.NativeFile, bit_width: int, block_ids: int = IDS_PER_BLOCK
    ):
        if not 1 <= bit_width <= 32 or block_ids <= 0 or block_ids % 8:
            raise ValueError(
                "ids take 1 to 32 bits, and blocks a positive multiple of 8 ids"
            )
        self._stream = stream
        self._bits = bit_width
        self._block_ids = block_ids
        self._pending = np.empty(0, TOKEN_ID_DTYPE)
        self._table: list[tuple[int, int, int]] = []
        self.n_ids = 0

    def append(self, ids: np.ndarray) -> None:
        self.n_ids += len(ids)
        ids = np.concatenate([self._pending, ids])
        aligned_length = len(ids) - len(ids) % self._block_ids
        self._write_blocks(ids[:aligned_length])
        self._pending = ids[aligned_length:]

    def finish(self) -> None:
        self._write_blocks(self._pending)
        self._stream.write(np.array(self._table, _BLOCK_ENTRY_DTYPE).tobytes())
        self._stream.write(
            struct.pack(_FOOTER_FORMAT, self.n_ids, self._block_ids, self._bits, MAGIC)
        )

    def _write_blocks(self, ids: np.ndarray) -> None:
        packed = pack(ids, self._bits)
        block_size = self._block_ids * self._bits // 8
        for offset in range(0, len(packed), block_size):
            block = packed[offset : offset + block_size]
            self._table.append(
                (self._stream.tell() + offset, len(block), zlib.crc32(block))
            )
        self._stream.write(packed)


class TokenFileReader:
    """Random-access reader for a token file. It does not require Spark, so training loops can use it."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER_SIZE
        footer = (
            file.read_at(_FOOTER_SIZE, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(MAGIC):
            raise CorruptTokenFileError("the footer is missing")
        self.n_ids, self._block_ids, self.bits, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        table_size = -(-self.n_ids // self._block_ids) * _BLOCK_ENTRY_DTYPE.itemsize
        self._table = np.frombuffer(
            file.read_at(table_size, footer_offset - table_size), _BLOCK_ENTRY_DTYPE
        )
        self._file = file

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, fetching the blocks that contain them in a single read."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(f"ids {start} to {stop} of a file with {self.n_ids}")
        if start == stop:
            return np.empty(0, TOKEN_ID_DTYPE)
        first_block, start_in_block = divmod(start, self._block_ids)
        blocks = self._table[first_block : -(-stop // self._block_ids)].tolist()
        base_offset = blocks[0][0]
        packed = self._file.read_at(sum(size for _, size, _ in blocks), base_offset)
        for offset, size, crc in blocks:
            if (
                zlib.crc32(packed[offset - base_offset : offset - base_offset + size])
                != crc
            ):
                raise CorruptTokenFileError(
                    f"the block at byte {offset} differs from its checksum"
                )
        return unpack(packed, self.bits)[start_in_block : start_in_block + stop - start]
