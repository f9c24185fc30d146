"""Build URIs for input folders."""

import os
import re

LOCAL = "local"
HDFS = "hdfs"

_URI_SCHEME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:/")


def build_folder_uri(source_type: str, folder: str, server: str | None = None) -> str:
    """Return the fully qualified URI of a local or HDFS folder.

    A local folder gets the ``file:`` scheme, because a bare path resolves to HDFS on a cluster. An existing
    scheme, such as ``s3a://``, is preserved. ``server`` is ``host:port``, with or without a scheme.
    """
    match source_type.lower():
        case "local":
            return (
                folder
                if _URI_SCHEME_PATTERN.match(folder)
                else f"file://{os.path.abspath(folder)}"
            )
        case "hdfs":
            if not server:
                raise ValueError("An HDFS source needs the address of its server")
            server_uri = server if "://" in server else f"hdfs://{server}"
            return f"{server_uri.removesuffix('/')}/{folder.lstrip('/')}"
    raise ValueError(f"Unknown source kind {source_type!r}; use {LOCAL!r} or {HDFS!r}")
