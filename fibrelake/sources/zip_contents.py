"""ZIP archives held as bytes in a table: check their members, land them byte for byte.

Tasks read members as streams, so besides the archive itself memory holds one
block of a member at a time.
"""

from __future__ import annotations

import codecs
import io
import lzma
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fibrelake.sources import storage

BLOCK_BYTES = 1 << 20
UNREADABLE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, RuntimeError, ValueError)

_CHECKED = pa.list_(pa.struct([("member", pa.string()), ("intact", pa.bool_()), ("utf8", pa.bool_())]))
_LANDED = pa.list_(pa.struct([("path", pa.string()), ("bytes", pa.int64()), ("crc32", pa.int64())]))


def _blocks(archive: zipfile.ZipFile, member: zipfile.ZipInfo | str) -> Iterator[bytes]:
    with archive.open(member) as stream:
        while block := stream.read(BLOCK_BYTES):
            yield block


def _check_member(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[str, bool, bool]:
    size, crc, utf8 = 0, 0, True
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        for block in _blocks(archive, info):
            size, crc = size + len(block), zlib.crc32(block, crc)
            if utf8:
                try:
                    decoder.decode(block)
                except UnicodeDecodeError:
                    utf8 = False
    except UNREADABLE:
        return info.filename, False, False
    unfinished = decoder.getstate()[0] if utf8 else b""
    return info.filename, (size, crc) == (info.file_size, info.CRC), utf8 and not unfinished


def checked_members(content: Column | str) -> Column:
    """Per archive, its entries: path, whether the bytes match size and CRC-32, whether they are UTF-8.

    Null for bytes that do not open as a ZIP archive.
    """

    @F.arrow_udf("array<struct<member: string, intact: boolean, utf8: boolean>>")
    def check(contents: pa.Array) -> pa.Array:
        out = []
        for content in contents:
            try:
                with zipfile.ZipFile(io.BytesIO(content.as_py() or b"")) as archive:
                    out.append([_check_member(archive, info) for info in archive.infolist()])
            except UNREADABLE:
                out.append(None)
        return pa.array(out, _CHECKED)

    return check(content)


def land_members(content: Column | str, wanted: Column | str) -> Column:
    """Write members of an archive to files; their paths, sizes and CRC-32.

    ``wanted`` is an array of ``(member, path)``. Each file appears under its
    path whole, so a task that runs again replaces it by the same bytes.
    """

    @F.arrow_udf("array<struct<path: string, bytes: bigint, crc32: bigint>>")
    def land(contents: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for content, wanted in zip(contents, lists.to_pylist(), strict=True):
            landed = []
            with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                for file in wanted:
                    fs, path = storage.filesystem(file["path"])
                    folder, name = path.rsplit("/", 1)
                    part = f"{folder}/_{name}.{uuid.uuid4().hex}"
                    size, crc = 0, 0
                    with fs.open_output_stream(part) as target:
                        for block in _blocks(archive, file["member"]):
                            target.write(block)
                            size, crc = size + len(block), zlib.crc32(block, crc)
                    fs.move(part, path)
                    landed.append((file["path"], size, crc))
            out.append(landed)
        return pa.array(out, _LANDED)

    return land(content, wanted)
