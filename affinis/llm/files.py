"""Binary files that tasks write to, and read from, the cluster's shared storage.

Spark has no writer for a file format of one's own, so tasks open files through
``pyarrow.fs``, which resolves the same URIs as Spark does (``file:``, ``hdfs:``,
``s3a:``, ``gs:``). A task writes under a name no other attempt uses and returns
that name in its rows. Only files named in the finished result count, so a
repeated or speculative attempt leaves an orphan at worst, never a wrong read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI or plain path, and the path within it."""
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def fresh_name(stem: str, suffix: str) -> str:
    """A file name that no other task attempt uses."""
    return f"{stem}-{uuid.uuid4().hex}{suffix}"
