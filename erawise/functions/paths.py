"""Path expressions: file-name globs and path segments."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DATA_FILE_GLOB = "*_data.csv"


def glob_regex(glob: str) -> str:
    """Java regex for a file-name glob: ``*`` and ``?`` never cross a slash."""
    out = []
    for part in re.split(r"([*?])", glob):
        if part == "*":
            out.append("[^/]*")
        elif part == "?":
            out.append("[^/]")
        elif part:
            out.append("\\Q" + part.replace("\\E", "\\E\\\\E\\Q") + "\\E")
    return "^" + "".join(out) + r"\z"


def file_name(path: Column) -> Column:
    """The last segment of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def name_matches(path: Column, glob: str = DATA_FILE_GLOB) -> Column:
    """True where the last segment of ``path`` matches ``glob`` (case-sensitive).

    A plain suffix such as ``*_data.csv`` becomes a test that Parquet scans can apply themselves.
    """
    if glob.startswith("*") and not re.search(r"[*?/]", glob[1:]):
        return path.endswith(glob[1:])
    return file_name(path).rlike(glob_regex(glob))


def middle_segments(path: Column) -> Column:
    """The part of ``path`` between its first and last slash ('' if none)."""
    return F.regexp_extract(path, r"^[^/]*/(.*)/[^/]*\z", 1)
