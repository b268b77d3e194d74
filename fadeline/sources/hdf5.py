"""Random access to the groups and arrays of an HDF5-based (version 7.3) MAT file.

Uses h5py if installed. Otherwise `_Hdf5Object` provides the same indexing API for the subset of
HDF5 that these files use: version 0 superblocks, symbol-table groups, version 1 object
headers, and arrays of numbers or object references, optionally in deflate-compressed chunks.
"""

import math
import struct
import zlib
from collections.abc import Iterator
from contextlib import AbstractContextManager, nullcontext, suppress
from functools import lru_cache
from os import SEEK_END
from typing import BinaryIO

import numpy as np

# HDF5 format constants: the signature, header message types, and storage layouts.
_SIGNATURE = b"\x89HDF\r\n\x1a\n"
_DATASPACE = 1
_DATATYPE = 3
_LAYOUT = 8
_FILTERS = 11
_CONTINUATION = 16
_SYMBOL_TABLE = 17
_COMPACT, _CONTIGUOUS = 0, 1

# Maps HDF5 datatype classes (integer, float, reference) to NumPy dtype kinds.
_KINDS = {0: "u", 1: "f", 7: "V"}

# The MAT header precedes the HDF5 content. HDF5 addresses are relative to the end of this header.
_MAT_HEADER_BYTES = 512

_PAGE_BYTES, _CACHED_PAGES = 1 << 16, 256


def open_root(file: BinaryIO) -> AbstractContextManager:
    """Open the root group, with support for `group[name]`, `root[reference]` and `array[()]`."""
    try:
        import h5py
    except ImportError:
        reader = _PagedReader(file)
        signature, version, address_size, root_address = struct.unpack(
            "<8sB4xB50xQ", reader.read(0, 72)
        )
        if (signature, version, address_size) == (_SIGNATURE, 0, 8):
            return nullcontext(_Hdf5Object(reader, root_address))
    else:
        with suppress(OSError):
            return h5py.File(file, "r")
    raise ValueError("not a complete version 7.3 MAT file")


class _PagedReader:
    """Reader for the bytes after the MAT header, with a page cache because most reads are tiny."""

    def __init__(self, file: BinaryIO):
        @lru_cache(_CACHED_PAGES)
        def read_page(page_index: int) -> bytes:
            file.seek(_MAT_HEADER_BYTES + page_index * _PAGE_BYTES)
            return file.read(_PAGE_BYTES)

        self.page = read_page
        self.size = file.seek(0, SEEK_END) - _MAT_HEADER_BYTES

    def read(self, address: int, size: int) -> bytes:
        end = address + size
        if end > self.size:
            raise ValueError("the file is cut off")
        return b"".join(
            self.page(page_start // _PAGE_BYTES)[
                max(address - page_start, 0) : end - page_start
            ]
            for page_start in range(address - address % _PAGE_BYTES, end, _PAGE_BYTES)
        )


class _Hdf5Object:
    """An HDF5 group or array, described by its object header messages."""

    def __init__(self, file: _PagedReader, address: int):
        self.file, self.messages = file, {}
        version, header_size = struct.unpack("<B7xI", file.read(address, 12))
        if version != 1:
            raise ValueError("this file's object headers can only be read with h5py")
        blocks = [(address + 16, header_size)]
        for block in blocks:
            data, offset = file.read(*block), 0
            while offset + 8 <= len(data):
                message_type, length = struct.unpack_from("<HH", data, offset)
                body = data[offset + 8 : offset + 8 + length]
                offset = offset + 8 + length
                self.messages[message_type] = body
                if (
                    message_type == _CONTINUATION
                    and struct.unpack_from("<QQ", body) not in blocks
                ):
                    blocks.append(struct.unpack_from("<QQ", body))

    @property
    def dtype(self) -> np.dtype | None:
        """The element type of an array, or None for a group."""
        if _DATATYPE not in self.messages:
            return None
        class_and_version, flags, size = struct.unpack_from(
            "<BB2xI", self.messages[_DATATYPE]
        )
        return np.dtype(
            f"{'>' if flags & 1 else '<'}{_KINDS[class_and_version & 15]}{size}"
        )

    def __getitem__(self, key: str | np.void | tuple):
        if isinstance(key, tuple):
            return self._values()
        if isinstance(key, str):
            return _Hdf5Object(self.file, self._members()[key])
        return _Hdf5Object(self.file, int.from_bytes(key.tobytes(), "little"))

    def _members(self) -> dict[str, int]:
        btree_address, heap_address = struct.unpack_from(
            "<QQ", self.messages[_SYMBOL_TABLE]
        )
        data_size, data_address = struct.unpack(
            "<8xQ8xQ", self.file.read(heap_address, 32)
        )
        heap_data = self.file.read(data_address, data_size)
        members = {}
        for _, node_address in self._leaves(btree_address, key_size=8):
            (n_entries,) = struct.unpack("<6xH", self.file.read(node_address, 8))
            entries = self.file.read(node_address + 8, 40 * n_entries)
            for name_offset, address in struct.iter_unpack("<QQ24x", entries):
                members[
                    heap_data[name_offset : heap_data.index(0, name_offset)].decode()
                ] = address
        return members

    def _values(self) -> np.ndarray:
        dataspace = self.messages[_DATASPACE]
        layout = self.messages[_LAYOUT]
        dtype = self.dtype
        shape = struct.unpack_from(
            f"<{dataspace[1]}Q", dataspace, 8 if dataspace[0] == 1 else 4
        )
        if layout[0] != 3:
            raise ValueError("this file's array layout can only be read with h5py")
        if layout[1] not in (_COMPACT, _CONTIGUOUS):
            return self._from_chunks(shape, dtype)
        n_bytes = math.prod(shape) * dtype.itemsize
        if layout[1] == _COMPACT or n_bytes == 0:
            return np.frombuffer(layout[4 : 4 + n_bytes], dtype).reshape(shape)
        (address,) = struct.unpack_from("<Q", layout, 2)
        return np.frombuffer(self.file.read(address, n_bytes), dtype).reshape(shape)

    def _from_chunks(self, shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
        rank, values = len(shape), np.zeros(shape, dtype)
        btree_address, *chunk_shape = struct.unpack_from(
            f"<Q{rank}I", self.messages[_LAYOUT], 3
        )
        for key, address in self._leaves(btree_address, key_size=16 + 8 * rank):
            n_bytes, filter_mask, *offsets = struct.unpack_from(f"<II{rank}Q", key)
            data = self.file.read(address, n_bytes)
            if _FILTERS in self.messages and not filter_mask:
                if struct.unpack_from("<BB6xH", self.messages[_FILTERS]) != (1, 1, 1):
                    raise ValueError(
                        "filters other than deflate can only be read with h5py"
                    )
                data = zlib.decompress(data)
            region = values[
                tuple(
                    slice(start, start + extent)
                    for start, extent in zip(offsets, chunk_shape)
                )
            ]
            region[...] = np.frombuffer(data, dtype).reshape(chunk_shape)[
                *map(slice, region.shape)
            ]
        return values

    def _leaves(self, address: int, key_size: int) -> Iterator[tuple[bytes, int]]:
        """Yield the (key, address) pairs in the leaf nodes of a B-tree."""
        level, n_entries = struct.unpack("<5xBH", self.file.read(address, 8))
        entries = self.file.read(address + 24, n_entries * (key_size + 8))
        for key, child_address in struct.iter_unpack(f"<{key_size}sQ", entries):
            yield from (
                self._leaves(child_address, key_size)
                if level
                else [(key, child_address)]
            )
