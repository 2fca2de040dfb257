"""Byte-level file I/O inside tasks, for cases that Spark's readers and writers don't support.

Spark's built-ins skip empty files and names starting with `_` or `.`, strip byte order marks, load
a whole file into a single value limited to 2 GB, and generate their own output file names.
"""

import hashlib
import io
import os
import re
import sys
import uuid
from collections.abc import Iterable, Iterator

from pyarrow import fs
from pyspark import cloudpickle

READ_BYTES = 8 << 20
COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst")

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and a path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)([\w+.-]+):(?://([^/]*))?(.*)", path
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), uri_path
    scheme = "s3" if scheme == "s3a" else scheme
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, root.rstrip("/") + uri_path


def list_entries(path: str, recursive: bool) -> Iterator[tuple[str, bool, int, int]]:
    """Yield (path, is_folder, size, mtime in microseconds) for a file or each entry in a folder."""
    filesystem, fs_path = _resolve_filesystem(path)
    entries = [filesystem.get_file_info(fs_path)]
    if not entries[0].is_file:
        selector = fs.FileSelector(fs_path, allow_not_found=True, recursive=recursive)
        entries = filesystem.get_file_info(selector)
    for entry in entries:
        if entry.type in (fs.FileType.File, fs.FileType.Directory):
            mtime_us = (entry.mtime_ns or 0) // 1000
            yield path + entry.path[
                len(fs_path) :
            ], not entry.is_file, entry.size or 0, mtime_us


def is_link(path: str) -> bool:
    """Return whether `path` is a symbolic link. Only mounted file systems have them."""
    filesystem, fs_path = _resolve_filesystem(path)
    return isinstance(filesystem, fs.LocalFileSystem) and os.path.islink(fs_path)


def ends_with_newline(path: str) -> bool:
    """Return whether the last byte of a non-empty file is LF."""
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        return file.read_at(1, file.size() - 1) == b"\n"


def read_line_blocks(
    path: str, size_bytes: int, start: int, stop: int
) -> Iterator[bytes]:
    """Yield the lines starting in the byte range [start, stop), in blocks without the trailing LF.

    Compressed files aren't splittable, so their first range yields every line.
    """
    filesystem, fs_path = _resolve_filesystem(path)
    if path.endswith(COMPRESSED_SUFFIXES):
        source = filesystem.open_input_stream(fs_path)
        stop = 0 if start else sys.maxsize
    else:
        source = filesystem.open_input_file(fs_path)
        if source.size() != size_bytes:
            raise OSError(f"{path} has changed since it was listed")
        source.seek(max(start - 1, 0))
    with io.BufferedReader(source, 1 << 16) as stream:
        offset = start - 1 + len(stream.readline()) if start else 0
        while offset < stop and (block := stream.read(min(stop - offset, READ_BYTES))):
            if not block.endswith(b"\n"):
                block += stream.readline()
            offset += len(block)
            yield block.removesuffix(b"\n")


def md5_of(paths: Iterable[str], size_bytes: int) -> str:
    """Compute the MD5 of the first `size_bytes` of the concatenated files, in constant memory."""
    digest = hashlib.md5(usedforsecurity=False)
    remaining_bytes = size_bytes
    for path in paths:
        filesystem, fs_path = _resolve_filesystem(path)
        with filesystem.open_input_stream(fs_path, compression=None) as stream:
            while remaining_bytes and (
                chunk := stream.read(min(remaining_bytes, READ_BYTES))
            ):
                digest.update(chunk)
                remaining_bytes -= len(chunk)
    if remaining_bytes:
        raise OSError(
            f"{remaining_bytes} of {size_bytes} bytes are missing from {paths}"
        )
    return digest.hexdigest()


def write_text(folder: str, name: str, chunks: Iterable[str]) -> None:
    """Stream chunks to a temporary file and rename it on completion, so retries are safe."""
    filesystem, fs_path = _resolve_filesystem(folder)
    temp_path = f"{fs_path}/.{uuid.uuid4().hex}.partial"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        for chunk in chunks:
            stream.write(chunk.encode())
    filesystem.move(temp_path, f"{fs_path}/{name}")
