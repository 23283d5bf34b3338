"""A bit-packed file format that stores token ids in the fewest bits the vocabulary allows.

All numbers are little-endian. A file contains, in order:

- blocks of packed ids, least significant bit first, with each block byte-aligned;
- the byte offsets of the blocks, then their token offsets, each array followed by its end offset
  (64 bits per value);
- the document ids, then the documents' token offsets followed by the end offset;
- a footer: bits per id, block count, document count, the number of leading documents with a null
  id, and the magic bytes.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from windvane.llm.words import sizes_to_bounds

MAGIC = b"WVTOKEN1"
_FOOTER = struct.Struct("<4Q8s")


def _iter_lanes(buffer: np.ndarray, n_groups: int, stride: int, bits: int):
    """Yield ``(lane, strided 64-bit view, shift)`` for the 8 ids in each ``bits``-byte group."""
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        yield lane, np.ndarray(
            n_groups, "<u8", buffer, byte_offset, (stride,)
        ), np.uint64(shift)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into a byte stream using ``bits`` bits per id (1 to 32)."""
    if not 1 <= bits <= 32 or int(ids.max(initial=0)) >> bits:
        raise ValueError(f"The ids do not fit into {bits} bits")
    n_groups = -(-len(ids) // 8)
    padded_ids = np.zeros(n_groups * 8, np.uint64)
    padded_ids[: len(ids)] = ids
    buffer = np.zeros((n_groups + 1, bits + 8), np.uint8)
    for lane, words, shift in _iter_lanes(buffer, n_groups, bits + 8, bits):
        words |= padded_ids[lane::8] << shift
    return buffer[:, :bits].tobytes()[: -(-len(ids) * bits // 8)]


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    """Unpack the first ``count`` ids of a packed stream as unsigned 32-bit integers."""
    n_groups = -(-count // 8)
    padded = np.frombuffer(data + bytes(bits + 8), np.uint8)
    ids = np.empty(n_groups * 8, "<u4")
    for lane, words, shift in _iter_lanes(padded, n_groups, bits, bits):
        ids[lane::8] = (words >> shift) & np.uint64((1 << bits) - 1)
    return ids[:count]


class TokenWriter:
    """Writes blocks of complete documents to a stream, followed by their index."""

    def __init__(self, stream: BinaryIO, bits: int):
        self._stream, self._bits = stream, bits
        self._offsets, self._positions = [0], [0]
        self._doc_ids: list[pa.Array] = []
        self._sizes: list[np.ndarray] = []

    @property
    def n_tokens(self) -> int:
        """The number of tokens written so far."""
        return self._positions[-1]

    def add_block(
        self, doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Write a block of token ids. Documents with a null id must come before all others."""
        data = pack(token_ids, self._bits)
        self._stream.write(data)
        self._offsets.append(self._offsets[-1] + len(data))
        self._positions.append(self.n_tokens + len(token_ids))
        # Copy the ids, since a slice would keep the whole batch, including its texts, in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._sizes.append(np.diff(bounds))

    def finish(self) -> pa.Array:
        """Write the index and footer, and return the file's document ids."""
        doc_ids = pa.concat_arrays(self._doc_ids)
        starts = sizes_to_bounds(np.concatenate(self._sizes))
        for section in (self._offsets, self._positions, doc_ids.fill_null(0), starts):
            self._stream.write(np.asarray(section, "<i8").tobytes())
        counts = len(self._sizes), len(doc_ids), doc_ids.null_count
        self._stream.write(_FOOTER.pack(self._bits, *counts, MAGIC))
        return doc_ids


class TokenReader:
    """Random-access reader for a token file. It does not need Spark, so training loops can use it.

    Document ``i`` has the id ``doc_ids[i]``, and its tokens span ``starts[i]`` (inclusive) to
    ``starts[i + 1]`` (exclusive).
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        index_end = stream.seek(0, 2) - _FOOTER.size
        footer = self._read(max(index_end, 0), _FOOTER.size)
        if index_end < 0 or not footer.endswith(MAGIC):
            raise ValueError("This is not a complete token file")
        self.bits, n_blocks, n_docs, n_null_ids, _ = _FOOTER.unpack(footer)
        section_ends = np.cumsum(
            [n_blocks + 1, n_blocks + 1, n_docs, n_docs + 1]
        ).tolist()
        index = np.frombuffer(
            self._read(index_end - 8 * section_ends[-1], 8 * section_ends[-1]), "<i8"
        )
        self._offsets, self._positions, doc_ids, self.starts = np.split(
            index, section_ends[:-1]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the bytes that contain them."""
        if not 0 <= start <= end <= self._positions[-1]:
            raise IndexError(f"The file has no tokens from {start} to {end}")
        chunks = [np.empty(0, "<u4")]
        while start < end:
            block = np.searchsorted(self._positions, start, "right") - 1
            stop = min(end, self._positions[block + 1])
            group, n_skipped = divmod(int(start - self._positions[block]), 8)
            count = n_skipped + int(stop - start)
            offset = int(self._offsets[block]) + group * self.bits
            data = self._read(offset, -(-count * self.bits // 8))
            chunks.append(unpack(data, count, self.bits)[n_skipped:])
            start = stop
        return np.concatenate(chunks)

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index."""
        return self.tokens(self.starts[index], self.starts[index + 1])
