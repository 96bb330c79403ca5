"""Executor-side file I/O. Depends only on Arrow and the standard library."""

import os
import re
import uuid
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem, S3FileSystem

Batches = Iterator[pa.RecordBatch]

_LINE_END = re.compile(rb"\n|\r(?=[^\n])")
_LOOKAHEAD_BYTES = 2**16
_BATCH_BYTES = 4 * 2**20
_BATCH_FILES = 10_000

# Maps Hadoop S3A config keys to the equivalent Arrow S3FileSystem arguments.
S3_SETTINGS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}


class StorageRoot(NamedTuple):
    """A directory's Hadoop URI and any ``S3_SETTINGS`` values the session configures for it."""

    uri: str
    s3_arguments: dict[str, str]

    def connect(self) -> tuple[FileSystem, str]:
        """Return the Arrow file system and base path. For HDFS, Arrow reads the cluster config."""
        scheme, _, path = self.uri.partition(":")
        if scheme == "file":
            return LocalFileSystem(), path
        if scheme == "s3a":
            return S3FileSystem(**self.s3_arguments), path.lstrip("/")
        return FileSystem.from_uri(self.uri)


def list_folders(root: StorageRoot, batches: Batches) -> Batches:
    """List the files in each ``folder`` non-recursively, with modification times and sizes."""
    fs, base_path = root.connect()
    for folder in (name for batch in batches for name in batch["folder"].to_pylist()):
        if fs.get_file_info(f"{base_path}/{folder}").is_file:
            continue
        entries = fs.get_file_info(
            FileSelector(f"{base_path}/{folder}", allow_not_found=True)
        )
        for files in batched(
            (entry for entry in entries if entry.is_file), _BATCH_FILES
        ):
            yield pa.record_batch(
                {
                    "path": [f"{folder}/{file.base_name}" for file in files],
                    "micros": [file.mtime_ns // 1000 for file in files],
                    "size": [file.size for file in files],
                }
            )


def save_files(root: StorageRoot, batches: Batches) -> Batches:
    """Write each row as a file, skipping identical existing files so retries are idempotent."""
    fs, base_path = root.connect()
    for batch in batches:
        for file in batch.to_pylist():
            if ".." in file["path"].split("/"):
                raise ValueError(f"path leaves the tree: {file['path']}")
            target = f"{base_path}/{file['path']}"
            if not fs.get_file_info(target).is_file:
                _write_file_atomically(fs, target, file["content"], file["micros"])
                continue
            with fs.open_input_file(target) as existing:
                if existing.read() != file["content"]:
                    raise FileExistsError(f"{target} exists with other content")
        yield batch.select(["path"])


def read_ranges(root: StorageRoot, batches: Batches) -> Batches:
    """Add each byte range's line-aligned ``content``, or null on I/O error. Buffers a few MB."""
    fs, base_path = root.connect()
    for batch in batches:
        contents, buffered_bytes = [], 0
        for rows_read, byte_range in enumerate(
            batch.select(["path", "start", "end"]).to_pylist(), 1
        ):
            lines = _read_lines(
                fs,
                f"{base_path}/{byte_range['path']}",
                byte_range["start"],
                byte_range["end"],
            )
            contents.append(lines)
            buffered_bytes += len(lines or b"")
            if buffered_bytes >= _BATCH_BYTES or rows_read == batch.num_rows:
                rows = batch[rows_read - len(contents) : rows_read]
                yield rows.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def _read_lines(fs: FileSystem, path: str, start: int, end: int) -> bytes | None:
    try:
        with fs.open_input_file(path) as file:
            start, end = _find_line_start(file, start), _find_line_start(file, end)
            return file.read_at(end - start, start)
    except OSError:
        return None


def _write_file_atomically(
    fs: FileSystem, target: str, content: bytes, modified_micros: int
) -> None:
    """Write to a temporary file and rename it, so that watchers never see a partial file."""
    parent = target.rpartition("/")[0]
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    fs.create_dir(parent)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    if isinstance(fs, LocalFileSystem):
        os.utime(temp_path, ns=(modified_micros * 1000,) * 2)
    fs.move(temp_path, target)


def _find_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the offset of the first line start at or after ``position``, or the file size."""
    if position == 0:
        return 0
    for offset in range(position - 1, file.size(), _LOOKAHEAD_BYTES):
        if match := _LINE_END.search(file.read_at(_LOOKAHEAD_BYTES + 1, offset)):
            return offset + match.end()
    return file.size()
