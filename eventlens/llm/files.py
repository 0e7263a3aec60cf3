"""Binary files that tasks write to and read from any file system Spark names."""

from __future__ import annotations

import uuid
from urllib.parse import urlsplit

import pyarrow.fs as fs


def open_path(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file; a bare path is local."""
    if not urlsplit(uri).scheme:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri if "://" in uri else uri.replace(":", "://", 1))


def new_file(folder: str, ending: str) -> str:
    """A name that no other attempt of the same task uses.

    Readers go by the table of written files, so what a failed attempt leaves
    behind is never read.
    """
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{ending}"
