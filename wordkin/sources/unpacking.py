"""Executor-side tar extraction and bzip2 decompression, needed because Spark has no tar reader.

Spark's bzip2 codec is also unsuitable: on a corrupt file it either fails or returns partial data.
"""

import bz2
import io
import sys
import tarfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle

# Pickle this module by value so that its functions run without the package installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPRESSED_SUFFIX = "bz2"
BATCH_BYTES = 16 << 20
BLOCK_BYTES = 1 << 20
IN_MEMORY_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 200

# Record types, stored in the ``kind`` column.
ARCHIVE = "archive"
BAD_ARCHIVE = "bad_archive"
FILE = "file"
BAD_FILE = "bad_file"
LINE = "line"


def make_arrow_flat_map(
    flat_map_fn: Callable[[dict], Iterable[dict]], schema: pa.Schema
) -> Callable:
    """Build a ``mapInArrow`` function that applies ``flat_map_fn`` to each row and emits batches of bounded size."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                for record in flat_map_fn(row):
                    records.append(row | {"content": None, "data": None} | record)
                    buffered_bytes += ROW_OVERHEAD_BYTES + len(
                        record.get("data") or record.get("block") or ""
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return map_batches


def list_members(archive: dict, suffix: str) -> Iterator[dict]:
    """Yield one record for the archive and one for each regular file in it whose path ends with ``suffix``.

    If the archive is given by ``path``, only its headers are read; member data is fetched later by offset.
    """
    content = archive.get("content")
    with (
        io.BytesIO(content) if content is not None else _open_uri(archive["path"])
    ) as source:
        try:
            tar = tarfile.open(
                fileobj=source, mode="r:", encoding="utf-8", errors="replace"
            )
        except tarfile.TarError:
            yield {"kind": BAD_ARCHIVE}
            return
        yield {"kind": ARCHIVE}
        with suppress(tarfile.TarError):
            for member in tar:
                if member.isfile() and member.name.endswith(suffix):
                    offset, size = member.offset_data, member.size
                    data = None if content is None else content[offset : offset + size]
                    yield {
                        "kind": FILE,
                        "member": member.name,
                        "offset": offset,
                        "size": size,
                        "data": data,
                    }


def read_blocks(member: dict) -> Iterator[dict]:
    """Yield a record for the member and, if it decompresses successfully, one per block of complete lines."""
    if member["kind"] != FILE:
        yield {}
        return
    data = _read_member_bytes(member)
    stream = _try_decompress(data) if len(data) == member["size"] else None
    yield {"kind": BAD_FILE if stream is None else FILE}
    line_no = 1
    while stream and (block := stream.read(BLOCK_BYTES) + stream.readline()):
        yield {
            "kind": LINE,
            "line_no": line_no,
            "block": block.decode(errors="replace"),
        }
        line_no += block.count(b"\n")


def write_member(member: dict, root: str) -> Iterator[dict]:
    """Extract a member under ``root`` unless it is truncated. The write is idempotent, so task retries are safe."""
    data = _read_member_bytes(member)
    if len(data) == member["size"]:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(root)
        segments = f"{member['archive_name']}/{member['member']}".split("/")
        *folders, file_name = (_escape_name(segment) for segment in segments if segment)
        fs.create_dir("/".join([base_path, *folders]))
        with fs.open_output_stream(
            "/".join([base_path, *folders, file_name]), compression=None
        ) as target:
            target.write(data)
        yield {}


def _escape_name(name: str) -> str:
    """Percent-encode a path segment to prevent path traversal and stop Spark skipping it as hidden or misparsing it."""
    escaped = quote(name, safe=" ")
    return f"%{ord(name[0]):02X}{escaped[1:]}" if name[0] in "._" else escaped


def _open_uri(uri: str) -> BinaryIO:
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def _read_member_bytes(member: dict) -> bytes:
    if member["data"] is not None:
        return member["data"]
    with _open_uri(member["path"]) as source:
        return source.read_at(member["size"], member["offset"])


def _try_decompress(data: bytes) -> BinaryIO | None:
    """Return a stream of the decompressed data, or None if it is corrupt.

    Content larger than ``IN_MEMORY_BYTES`` is decompressed twice: once to validate it and again to read it.
    """
    if not data:
        return io.BytesIO()
    stream = bz2.BZ2File(io.BytesIO(data))
    try:
        head = stream.read(IN_MEMORY_BYTES)
        if stream.seek(0, io.SEEK_END) == len(head):
            return io.BytesIO(head)
    except (EOFError, OSError):
        return None
    stream.seek(0)
    return stream
