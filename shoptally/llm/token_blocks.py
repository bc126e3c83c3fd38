"""Binary format for a self-contained block of tokenized documents.

All numbers are little-endian.

| Bytes | Content |
| --- | --- |
| 4 | ``TOKB`` |
| 4 x 5 | format version, alphabet size, document count, token count, index size in bytes |
| variable | zlib-compressed index: id (8), id validity flag (1) and length (4) per document |
| variable | range-coded token ids of all documents |
| 4 | CRC-32 of the token ids as 32-bit integers |
| 4 | CRC-32 of all preceding bytes |
"""

import struct
import zlib

import numpy as np
import pyarrow as pa

from shoptally.llm.batches import to_list_array, list_lengths
from shoptally.llm.range_coder import decode_ids, encode_ids

_MAGIC, _VERSION = b"TOKB", 1
_HEADER_FORMAT = "<4s5I"
_HEADER_SIZE = struct.calcsize(_HEADER_FORMAT)
_INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("length", "<u4")])


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum or format validation."""


def pack_block(
    doc_ids: pa.Int64Array, id_lists: pa.ListArray, alphabet_size: int
) -> bytes:
    ids = id_lists.flatten().to_numpy()
    fields = [doc_ids.fill_null(0), doc_ids.is_valid(), list_lengths(id_lists)]
    index = zlib.compress(np.rec.fromarrays(fields, _INDEX_ENTRY).tobytes())
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        _VERSION,
        alphabet_size,
        len(doc_ids),
        len(ids),
        len(index),
    )
    body = (
        header
        + index
        + encode_ids(ids, alphabet_size)
        + _checksum(ids.astype("<i4", copy=False))
    )
    return body + _checksum(body)


def unpack_block(block: bytes) -> tuple[pa.Int64Array, pa.ListArray]:
    """Validate a block written by ``pack_block`` and return its document ids and token ids."""
    if len(block) < _HEADER_SIZE or _checksum(block[:-4]) != block[-4:]:
        raise CorruptBlockError("a block of token ids doesn't match its checksum")
    magic, version, alphabet_size, num_docs, num_tokens, index_size = (
        struct.unpack_from(_HEADER_FORMAT, block)
    )
    if (magic, version) != (_MAGIC, _VERSION):
        raise CorruptBlockError(f"unknown block format {magic!r}, version {version}")
    index_end = _HEADER_SIZE + index_size
    index = np.frombuffer(
        zlib.decompress(block[_HEADER_SIZE:index_end]), _INDEX_ENTRY, num_docs
    )
    ids = decode_ids(block[index_end:-8], num_tokens, alphabet_size)
    if _checksum(ids.astype("<i4", copy=False)) != block[-8:-4]:
        raise CorruptBlockError("the decoded token ids aren't those that were encoded")
    return pa.array(index["doc_id"], mask=~index["has_id"]), to_list_array(
        ids, index["length"]
    )


def _checksum(content: bytes | np.ndarray) -> bytes:
    return zlib.crc32(content).to_bytes(4, "little")
