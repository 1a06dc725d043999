"""Vector tile decoder implemented from the specification, independently of the writer."""

from __future__ import annotations

import gzip
import io
import struct
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple


class Feature(NamedTuple):
    attributes: dict
    rings: list[list[tuple[int, int]]]


def read_varints(stream: io.BytesIO) -> Iterator[int]:
    value = shift = 0
    while byte := stream.read(1):
        value = value | (byte[0] & 127) << shift
        shift = shift + 7
        if byte[0] < 128:
            yield value
            value = shift = 0


def message(content: bytes) -> dict[int, list]:
    stream = io.BytesIO(content)
    fields = defaultdict(list)
    varints = read_varints(stream)
    for tag in varints:
        field, wire_type = divmod(tag, 8)
        fields[field].append(
            next(varints)
            if wire_type == 0
            else stream.read(8 if wire_type == 1 else next(varints))
        )
    return fields


def decode_value(content: bytes) -> object:
    ((field, (raw,)),) = message(content).items()
    if field == 4:
        return int.from_bytes(raw.to_bytes(8), signed=True)
    return (
        raw.decode()
        if field == 1
        else struct.unpack("<d", raw)[0] if field == 3 else {7: bool}[field](raw)
    )


def decode_rings(content: bytes) -> list[list[tuple[int, int]]]:
    varints = read_varints(io.BytesIO(content))
    cursor = (0, 0)
    rings = []
    for command_integer in varints:
        count, command = divmod(command_integer, 8)
        if command == 7:
            rings[-1].append(rings[-1][0])
            continue
        if command == 1:
            rings.append([])
        for _ in range(count):
            deltas = [
                zigzag // 2 if zigzag % 2 == 0 else -(zigzag + 1) // 2
                for zigzag in (next(varints), next(varints))
            ]
            assert command == 1 or deltas != [0, 0]
            cursor = (cursor[0] + deltas[0], cursor[1] + deltas[1])
            rings[-1].append(cursor)
    return rings


def read_tile(path: Path) -> list[Feature]:
    (content,) = message(gzip.decompress(path.read_bytes()))[3]
    layer = message(content)
    assert (layer[1], layer[5], layer[15]) == ([b"property_tile_info"], [4096], [2])
    assert len(set(layer[4])) == len(layer[4])
    features = []
    for feature in map(message, layer[2]):
        assert feature[3] == [3]
        tags = list(read_varints(io.BytesIO(feature[2][0])))
        attributes = {
            layer[3][key].decode(): decode_value(layer[4][value])
            for key, value in zip(tags[::2], tags[1::2])
        }
        features.append(Feature(attributes, decode_rings(feature[4][0])))
    return features
