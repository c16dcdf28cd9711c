"""File access from executor tasks, for the few cases that Spark's readers and writers do not cover."""

import re
import sys
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle

# Maps each supported Hadoop URI scheme to its Arrow equivalent.
_SCHEMES = {
    name: name for name in ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
} | {"s3a": "s3"}

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def reachable(path: str) -> bool:
    """Return whether :func:`locate` supports the path's URI scheme."""
    return path.partition(":")[0] in _SCHEMES


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and the path within it. ``path`` must have a scheme and not be URI-encoded."""
    scheme, authority, file_path = re.fullmatch(
        r"([\w+.-]+):(//[^/]*|)(.*)", path, re.DOTALL
    ).groups()
    return fs.FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}:{authority or '//'}{quote(file_path)}"
    )
