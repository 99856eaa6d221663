"""A reference encoder and decoder for flat Avro container files, used to verify Spark's reads and writes."""

import io
import json
import zlib

import pyarrow as pa

SYNC_MARKER = bytes(range(16))


def _encode_long(value: int) -> bytes:
    value, encoded = (value << 1) ^ (value >> 63), b""
    while value > 0x7F:
        encoded += bytes([value & 0x7F | 0x80])
        value >>= 7
    return encoded + bytes([value])


def _encode_bytes(data: bytes) -> bytes:
    return _encode_long(len(data)) + data


def _encode_value(value, avro_type) -> bytes:
    if isinstance(avro_type, list):
        return (
            _encode_long(0)
            if value is None
            else _encode_long(1) + _encode_value(value, avro_type[1])
        )
    if isinstance(avro_type, dict):
        return _encode_long(avro_type["symbols"].index(value))
    return (
        _encode_bytes(value.encode()) if avro_type == "string" else _encode_long(value)
    )


def encode(
    schema: dict, records: list[dict], codec: str = "null", block_size: int = 2
) -> bytes:
    metadata = [
        b"avro.codec",
        codec.encode(),
        b"avro.schema",
        json.dumps(schema).encode(),
    ]
    content = (
        b"Obj\x01"
        + _encode_long(2)
        + b"".join(map(_encode_bytes, metadata))
        + _encode_long(0)
        + SYNC_MARKER
    )
    for start in range(0, len(records), block_size):
        block = records[start : start + block_size]
        data = b"".join(
            _encode_value(record[field["name"]], field["type"])
            for record in block
            for field in schema["fields"]
        )
        content += (
            _encode_long(len(block))
            + _encode_bytes(
                zlib.compress(data, wbits=-15) if codec == "deflate" else data
            )
            + SYNC_MARKER
        )
    return content


class _Reader(io.BytesIO):
    def long(self) -> int:
        zigzag = shift = 0
        while (byte := self.read(1)[0]) > 0x7F:
            zigzag = zigzag | (byte & 0x7F) << shift
            shift = shift + 7
        zigzag |= byte << shift
        return (zigzag >> 1) ^ -(zigzag & 1)

    def sized(self) -> bytes:
        return self.read(self.long())

    def value(self, avro_type):
        if isinstance(avro_type, dict):
            return avro_type["symbols"][self.long()]
        return self.sized().decode() if avro_type == "string" else self.long()


def _decompress(data: bytes, codec: bytes) -> bytes:
    if codec == b"snappy":
        size = _Reader(data).long()
        return pa.decompress(
            data[:-4], (size << 1) ^ (size >> 63), "snappy", asbytes=True
        )
    return zlib.decompress(data, -15) if codec == b"deflate" else data


def decode(content: bytes) -> tuple[dict, list[dict]] | None:
    """Return the schema and records, or ``None`` if ``content`` is not a complete Avro container."""
    stream = _Reader(content)
    try:
        if stream.read(4) != b"Obj\x01":
            return None
        metadata = {stream.sized(): stream.sized() for _ in range(stream.long())}
        stream.long()
        schema, sync_marker, records = (
            json.loads(metadata[b"avro.schema"]),
            stream.read(16),
            [],
        )
        while stream.tell() < len(content):
            count, block = stream.long(), _Reader(
                _decompress(stream.sized(), metadata[b"avro.codec"])
            )
            records += [
                {
                    field["name"]: block.value(field["type"])
                    for field in schema["fields"]
                }
                for _ in range(count)
            ]
            if stream.read(16) != sync_marker:
                return None
        return (schema, records) if len(sync_marker) == 16 else None
    except (IndexError, ValueError, zlib.error):
        return None
