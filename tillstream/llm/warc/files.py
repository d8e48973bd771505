"""The files of an archive as tasks write them: under a temporary name until they are whole."""

import hashlib
import uuid
from collections.abc import Iterable
from itertools import chain

from pyarrow import NativeFile
from pyarrow.fs import FileSystem

MANIFEST = "manifest"
MANIFEST_SCHEMA = (
    "file string, shard int, part int, records long, bytes long, sha256 string"
)

_BUFFER_BYTES = 1 << 20


def write_file(
    folder_uri: str, name: str, opening: bytes, records: Iterable[bytes]
) -> dict:
    """Write a file that appears whole or not at all, and return its line of the manifest.

    Each attempt has its own temporary name. If an earlier one has finished the file, it stays; if it has other bytes,
    that is an error.
    """
    files, folder = FileSystem.from_uri(folder_uri)
    draft = f"{folder}/_{name}.{uuid.uuid4().hex}.open"
    digest = hashlib.sha256()
    count = -1
    size = 0
    output = files.open_output_stream(
        draft, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with output:
            for member in chain([opening], records):
                output.write(member)
                digest.update(member)
                count, size = count + 1, size + len(member)
        if not files.get_file_info(f"{folder}/{name}").is_file:
            files.move(draft, f"{folder}/{name}")
        elif _compute_sha256(folder_uri, name) != digest.digest():
            raise FileExistsError(
                f"{name} is in {folder_uri} already, with other content"
            )
    finally:
        if files.get_file_info(draft).is_file:
            files.delete_file(draft)
    return {"file": name, "records": count, "bytes": size, "sha256": digest.hexdigest()}


def open_file(folder_uri: str, name: str) -> NativeFile:
    """A stream of a file's bytes as they are stored."""
    files, folder = FileSystem.from_uri(folder_uri)
    return files.open_input_stream(
        f"{folder}/{name}", compression=None, buffer_size=_BUFFER_BYTES
    )


def _compute_sha256(folder_uri: str, name: str) -> bytes:
    with open_file(folder_uri, name) as file:
        return hashlib.file_digest(file, "sha256").digest()
