"""Files that tasks read and write themselves, in the folders the session names."""

from __future__ import annotations

from pyarrow import fs


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    scheme, colon, _ = uri.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri if "://" in uri else uri.replace(":", "://", 1))
