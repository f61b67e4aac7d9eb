"""Serialize and compress the record batch that a task sends to one block.

As the number of blocks grows, each batch gets smaller and compresses less well. To compensate, different kinds of data
are compressed separately: each column, the lengths and contents of strings and lists, and each byte plane of a number.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Batch header: uncompressed size and number of parts.
_HEADER_FORMAT = "<QI"
# Numeric column header: delta encoding flag, bitmask of the stored byte planes, and first value.
_NUMERIC_HEADER_FORMAT = "<?BQ"
# Below this row count, compressing each part separately costs more than it saves.
_SMALL_BATCH_ROWS = 200


def pack(batch: pa.RecordBatch) -> bytes:
    """Serialize and compress a batch. The schema is not stored and must be passed to :func:`unpack`."""
    parts = [part for column in batch.columns for part in _encode_column(column)]
    parts.insert(0, np.array([len(batch), *map(len, parts)], np.int64).tobytes())
    frames = (
        [b"".join(parts)] if len(batch) < _SMALL_BATCH_ROWS else filter(None, parts)
    )
    header = struct.pack(_HEADER_FORMAT, sum(map(len, parts)), len(parts))
    return b"".join(
        [header, *(pa.compress(frame, "zstd", asbytes=True) for frame in frames)]
    )


def unpack(data: bytes, schema: pa.Schema) -> pa.RecordBatch:
    uncompressed_size, num_parts = struct.unpack_from(_HEADER_FORMAT, data)
    payload = memoryview(
        pa.decompress(
            memoryview(data)[struct.calcsize(_HEADER_FORMAT) :],
            uncompressed_size,
            "zstd",
        )
    )
    num_rows, *part_sizes = np.frombuffer(payload, np.int64, num_parts).tolist()
    offsets = np.cumsum([8 * num_parts, *part_sizes]).tolist()
    parts = (payload[start:end] for start, end in zip(offsets, offsets[1:]))
    return pa.RecordBatch.from_arrays(
        [_decode_column(parts, data_type, num_rows) for data_type in schema.types],
        schema=schema,
    )


def _encode_column(column: pa.Array) -> Iterator[bytes]:
    data_type = column.type
    if not (
        _is_numeric_type(data_type)
        or pa.types.is_string(data_type)
        or pa.types.is_list(data_type)
    ):
        yield pa.record_batch({"values": column}).serialize().to_pybytes()
        return
    if column.null_count:
        yield np.packbits(column.is_null().to_numpy(zero_copy_only=False)).tobytes()
        column = column.drop_null()
    else:
        yield b""
    if not len(column):
        return
    if pa.types.is_float64(data_type):
        # Every byte of a float varies even at low cardinality, so dictionary-encode columns with repeated values.
        encoded = column.view(pa.int64()).dictionary_encode()
        use_dictionary = 2 * len(encoded.dictionary) <= len(column)
        yield encoded.dictionary.to_numpy().tobytes() if use_dictionary else b""
        column = encoded.indices if use_dictionary else column
    if _is_numeric_type(data_type):
        yield from _encode_byte_planes(column.to_numpy(zero_copy_only=False))
        return
    offsets = np.frombuffer(
        column.buffers()[1], np.int32, len(column) + 1, 4 * column.offset
    )
    yield from _encode_byte_planes(np.diff(offsets))
    if pa.types.is_string(data_type):
        yield (
            column.buffers()[2][offsets[0] : offsets[-1]].to_pybytes()
            if offsets[-1]
            else b""
        )
    else:
        yield from _encode_column(column.flatten())


def _decode_column(
    parts: Iterator[memoryview], data_type: pa.DataType, length: int
) -> pa.Array:
    if not (
        _is_numeric_type(data_type)
        or pa.types.is_string(data_type)
        or pa.types.is_list(data_type)
    ):
        return pa.ipc.read_record_batch(
            pa.py_buffer(bytes(next(parts))), pa.schema({"values": data_type})
        )[0]
    is_null, non_null_count = None, length
    if null_bitmap := next(parts):
        is_null = np.unpackbits(
            np.frombuffer(null_bitmap, np.uint8), count=length
        ).view(bool)
        non_null_count -= int(is_null.sum())
    if not non_null_count:
        return pa.nulls(length, data_type)
    if pa.types.is_float64(data_type) and (dictionary := next(parts)):
        values = pa.array(
            np.frombuffer(dictionary, np.float64)[
                _decode_byte_planes(parts, np.dtype(np.int32), non_null_count)
            ]
        )
    elif _is_numeric_type(data_type):
        values = pa.array(
            _decode_byte_planes(
                parts, np.dtype(data_type.to_pandas_dtype()), non_null_count
            )
        )
    else:
        offsets = np.append(
            0, np.cumsum(_decode_byte_planes(parts, np.dtype(np.int32), non_null_count))
        ).astype(np.int32)
        if pa.types.is_string(data_type):
            values = pa.Array.from_buffers(
                data_type,
                non_null_count,
                [None, pa.py_buffer(offsets), pa.py_buffer(next(parts))],
            )
        else:
            values = pa.ListArray.from_arrays(
                offsets,
                _decode_column(parts, data_type.value_type, int(offsets[-1])),
                data_type,
            )
    return (
        values
        if is_null is None
        else values.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))
    )


def _is_numeric_type(data_type: pa.DataType) -> bool:
    return (
        pa.types.is_integer(data_type)
        or pa.types.is_floating(data_type)
        or pa.types.is_boolean(data_type)
    )


def _encode_byte_planes(values: np.ndarray) -> Iterator[bytes]:
    """Delta-encode sorted values, or XOR unsorted ones with the first. Yield a header and the non-zero byte planes."""
    bits = values.view(f"<u{values.itemsize}")
    residuals = bits ^ bits[0]
    is_sorted = bool((bits[1:] >= bits[:-1]).all())
    if is_sorted:
        residuals[1:] = bits[1:] - bits[:-1]
    varying_bits = int(np.bitwise_or.reduce(residuals))
    stored_planes = [
        plane for plane in range(bits.itemsize) if varying_bits >> 8 * plane & 0xFF
    ]
    yield struct.pack(
        _NUMERIC_HEADER_FORMAT,
        is_sorted,
        sum(1 << plane for plane in stored_planes),
        int(bits[0]),
    )
    yield from (
        residuals.view(np.uint8)[plane :: bits.itemsize].tobytes()
        for plane in stored_planes
    )


def _decode_byte_planes(
    parts: Iterator[memoryview], dtype: np.dtype, length: int
) -> np.ndarray:
    is_sorted, plane_mask, first_value = struct.unpack(
        _NUMERIC_HEADER_FORMAT, next(parts)
    )
    residuals = np.zeros(length, f"<u{dtype.itemsize}")
    for plane in (plane for plane in range(dtype.itemsize) if plane_mask >> plane & 1):
        residuals.view(np.uint8)[plane :: dtype.itemsize] = np.frombuffer(
            next(parts), np.uint8
        )
    return (
        np.cumsum(residuals, dtype=residuals.dtype) + first_value
        if is_sorted
        else residuals ^ first_value
    ).view(dtype)
