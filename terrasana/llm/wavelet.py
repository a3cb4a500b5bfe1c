"""A wavelet matrix of token ids in one compressed file.

The matrix keeps one plane of bits for each binary digit of the ids, highest
digit first. After each digit the ids are reordered, those with a 0 before those
with a 1, and the next plane follows that order. Counting ones up to a place
(rank) leads from plane to plane, which gives single ids, counts and places of an
id without decoding the rest.

A file holds, in this order: the planes, cut into compressed blocks of bits; the
compressed lists of documents and of their first tokens; a JSON head with the
sizes, each block's address and the number of ones before it; the head's length
(8 bytes) and the mark ``WAVELET1``.
"""

import json
import struct

import numpy as np
import zstandard

MARK = b"WAVELET1"
BLOCK_BITS = 1 << 19


def wavelet_parts(ids: np.ndarray, doc_ids: list, starts: np.ndarray) -> list[bytes]:
    """The parts of a file that holds ``ids``; document ``doc_ids[i]`` begins at ``starts[i]``."""
    packer, parts, at = zstandard.ZstdCompressor(level=1), [], 0

    def add(data: bytes) -> int:
        nonlocal at
        parts.append(packer.compress(data))
        at += len(parts[-1])
        return at

    digits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    row, planes = ids.astype("<u2" if digits <= 16 else "<u4"), []
    for digit in reversed(range(digits)):
        ones = (row & row.dtype.type(1 << digit)) != 0
        edges = range(0, len(ones), BLOCK_BITS)
        counts = [int(np.count_nonzero(ones[i:i + BLOCK_BITS])) for i in edges]
        packed = np.packbits(ones)
        planes.append({"first": at, "ends": [add(packed[i // 8:(i + BLOCK_BITS) // 8].tobytes()) for i in edges],
                       "ones": [0, *np.cumsum(counts, dtype=int).tolist()]})
        row = np.concatenate([np.compress(~ones, row), np.compress(ones, row)])
    lists = [at, add(json.dumps(doc_ids).encode()), add(np.asarray(starts, "<i8").tobytes())]
    head = json.dumps({"tokens": len(ids), "planes": planes, "lists": lists}).encode()
    return [*parts, head, struct.pack("<Q", len(head)), MARK]


class WaveletFile:
    """Reads a wavelet matrix from an open file, block by block as they are needed."""

    def __init__(self, file):
        self.file, size = file, file.size()
        length, mark = struct.unpack("<Q8s", self._bytes(size - 16, size))
        if mark != MARK:
            raise ValueError("this is not a file of token ids")
        head = json.loads(self._bytes(size - 16 - length, size - 16))
        self.tokens, self.planes = head["tokens"], head["planes"]
        a, b, c = head["lists"]
        self.doc_ids = json.loads(self._unpacked(a, b))
        self.starts = np.frombuffer(self._unpacked(b, c), "<i8")
        self.blocks: dict = {}

    def _bytes(self, start: int, end: int) -> bytes:
        self.file.seek(start)
        return self.file.read(end - start)

    def _unpacked(self, start: int, end: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self._bytes(start, end))

    def _block(self, plane: dict, k: int) -> np.ndarray:
        address = plane["ends"][k - 1] if k else plane["first"]
        if address not in self.blocks:
            self.blocks[address] = np.frombuffer(self._unpacked(address, plane["ends"][k]), np.uint8)
        return self.blocks[address]

    def _ones_before(self, plane: dict, place: int) -> int:
        """Rank: how many of the plane's first ``place`` bits are 1."""
        k, rest = divmod(place, BLOCK_BITS)
        if not rest:
            return plane["ones"][k]
        block = self._block(plane, k)
        whole, bits = divmod(rest, 8)
        ones = plane["ones"][k] + int(np.bitwise_count(block[:whole]).sum(dtype=np.int64))
        return ones + (int(block[whole]) >> (8 - bits)).bit_count() if bits else ones

    def _place_of(self, plane: dict, n: int, one: bool) -> int:
        """Select: the place of the plane's ``n``-th bit (from 0) of that value."""
        before = [c if one else min(k * BLOCK_BITS, self.tokens) - c for k, c in enumerate(plane["ones"])]
        k = int(np.searchsorted(before, n, "right")) - 1
        bits = np.unpackbits(self._block(plane, k))[:self.tokens - k * BLOCK_BITS]
        return k * BLOCK_BITS + int(np.flatnonzero(bits == one)[n - before[k]])

    def token(self, place: int) -> int:
        """The id at a place of the stream."""
        value = 0
        for plane in self.planes:
            ones = self._ones_before(plane, place)
            bit = self._ones_before(plane, place + 1) - ones
            value = value << 1 | bit
            place = self.tokens - plane["ones"][-1] + ones if bit else place - ones
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the last order holds the ``value`` of the stream's places from start to end."""
        if value >> len(self.planes):
            return 0, 0
        for plane, digit in zip(self.planes, reversed(range(len(self.planes)))):
            a, b = self._ones_before(plane, start), self._ones_before(plane, end)
            zeros = self.tokens - plane["ones"][-1]
            start, end = (zeros + a, zeros + b) if value >> digit & 1 else (start - a, end - b)
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs from one place to before another."""
        a, b = self._range(value, start, self.tokens if end is None else end)
        return b - a

    def occurrence(self, value: int, n: int) -> int:
        """The place where an id occurs for the ``n``-th time, from 0."""
        first, end = self._range(value, 0, self.tokens)
        if not 0 <= n < end - first:
            raise IndexError("the id does not occur so often")
        place = first + n
        for digit, plane in enumerate(reversed(self.planes)):
            one = bool(value >> digit & 1)
            place = self._place_of(plane, place - (self.tokens - plane["ones"][-1]) * one, one)
        return place

    def all_tokens(self) -> np.ndarray:
        """The whole stream, rebuilt from the last plane to the first."""
        row = np.zeros(self.tokens, "<u2" if len(self.planes) <= 16 else "<u4")
        for digit, plane in enumerate(reversed(self.planes)):
            packed = [self._unpacked(a, b) for a, b in zip([plane["first"], *plane["ends"]], plane["ends"])]
            ones = np.unpackbits(np.frombuffer(b"".join(packed), np.uint8), count=self.tokens).astype(bool)
            zeros, before = self.tokens - plane["ones"][-1], np.empty_like(row)
            before[np.flatnonzero(~ones)] = row[:zeros]
            before[np.flatnonzero(ones)] = row[zeros:] | row.dtype.type(1 << digit)
            row = before
        return row
