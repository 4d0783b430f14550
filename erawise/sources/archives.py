"""Zipped dataset drops expanded into lines, in parallel across archives.

Spark has no zip reader, so one Arrow-batched Python step opens each archive
inside the task that holds it and emits its members' lines in bounded batches;
everything after that (parsing, counting, averaging) is Spark SQL.  An
archive that does not open as a zip yields no lines and is listed as
unreadable.  Source archives are only read.

Memory stays bounded: Spark hands the Python step its input in Arrow batches
capped by ``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MiB by default,
at least one archive), and lines leave in batches of ``BATCH_LINES``.
``binaryFile`` reads archives up to 2 GiB each.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The Arrow functions below run on executors; shipping them by value means
# executors need pyarrow but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Lines per emitted Arrow batch, so a large member never becomes one huge batch.
BATCH_LINES = 65536

EXAMPLE_PREFIX = "example"

# Cut off or damaged data, a wrong checksum, encryption, or an unknown zip version or method.
UNREADABLE_ZIP = (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, RuntimeError, NotImplementedError)


def _member_lines(stream, keep_cr: bool = False) -> Iterator[str]:
    """Lines of a member, read as a stream: UTF-8 text split at LF, one CR before LF removed
    unless ``keep_cr``.

    A last line without LF is kept; nothing follows a final LF; an empty
    member has no lines.  Splitting bytes at LF before decoding is exact for
    UTF-8, whose multi-byte sequences never contain that byte, so memory stays
    at one line however large the member.
    """
    for raw in stream:
        if raw.endswith(b"\n"):
            raw = raw[:-2] if raw.endswith(b"\r\n") and not keep_cr else raw[:-1]
        yield raw.decode("utf-8", errors="replace")


def _open(content: bytes) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except UNREADABLE_ZIP:
        return None


def _sound(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> bool:
    """Whether a member reads to its end with the right checksum, in bounded memory."""
    try:
        with archive.open(info) as member:
            while member.read(1 << 20):
                pass
    except UNREADABLE_ZIP:
        return False
    return True


def _keep_member(name: str) -> bool:
    base = name.rsplit("/", 1)[-1]
    return not base.startswith(EXAMPLE_PREFIX)


ENTRY_SCHEMA = "kind string, archive string, member string, line_no bigint, value string, size bigint"

_ENTRY_ARROW = pa.schema([("kind", pa.string()), ("archive", pa.string()), ("member", pa.string()),
                          ("line_no", pa.int64()), ("value", pa.string()), ("size", pa.int64())])

# Entry kinds: a line of a member, a member listing, a member that can't be read whole, and an
# archive that is not a zip.
LINE, MEMBER, DAMAGED, UNREADABLE = "line", "member", "damaged", "unreadable"


def _entries(batches: Iterator[pa.RecordBatch], with_lines: bool = True, keep_cr: bool = False
             ) -> Iterator[pa.RecordBatch]:
    out: dict[str, list] = {name: [] for name in _ENTRY_ARROW.names}

    def add(kind, archive, member=None, line_no=None, value=None, size=None) -> None:
        out["kind"].append(kind)
        out["archive"].append(archive)
        out["member"].append(member)
        out["line_no"].append(line_no)
        out["value"].append(value)
        out["size"].append(size)

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict(out, schema=_ENTRY_ARROW)
        for column in out.values():
            column.clear()
        return batch

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for row, path in enumerate(paths):
            archive = _open(contents[row].as_py())
            if archive is None:
                add(UNREADABLE, path)
                continue
            with archive:
                for info in archive.infolist():
                    if info.is_dir() or not _keep_member(info.filename):
                        continue
                    add(MEMBER, path, info.filename, size=info.file_size)
                    if not with_lines:
                        continue
                    # A member gives all of its lines or none, so it is read through first.
                    if not _sound(archive, info):
                        add(DAMAGED, path, info.filename)
                        continue
                    with archive.open(info) as member:
                        for number, line in enumerate(_member_lines(member, keep_cr), start=1):
                            add(LINE, path, info.filename, number, line)
                            if len(out["kind"]) >= BATCH_LINES:
                                yield flush()
            if len(out["kind"]) >= BATCH_LINES:
                yield flush()
    if out["kind"]:
        yield flush()


def _listing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _entries(batches, with_lines=False)


def archive_entries(drops: DataFrame, keep_cr: bool = False) -> DataFrame:
    """Everything in the archives, in one pass: ``kind, archive, member, line_no, value, size``.

    ``kind`` is ``line`` for each line of a non-example member (``line_no``
    from 1, ``value``), ``member`` for each non-example file entry (with its
    ``size``; empty members have no lines but are listed), ``damaged`` for a
    member that can't be read whole and so gives no lines, and ``unreadable``
    for an archive whose content does not open as a zip.
    ``drops`` has ``path`` and ``content`` (a binary file listing, as
    ``spark.read.format("binaryFile")`` or a table of downloads gives).  Each
    archive is read once, in the task that holds it, and its lines leave in
    bounded batches.  With ``keep_cr`` lines end at LF alone and keep a CR before it, so the
    text can be written back as it was.
    """
    return drops.select("path", "content").mapInArrow(partial(_entries, keep_cr=keep_cr), ENTRY_SCHEMA)


def archive_lines(drops: DataFrame) -> DataFrame:
    """Lines of every non-example member of readable archives: ``archive, member, line_no, value``.

    A copy of an archive under another path gives its own rows.  Jobs that
    also need the member listing or the unreadable archives should write
    ``archive_entries`` once instead, so each archive is decompressed once.
    """
    return archive_entries(drops).where(F.col("kind") == LINE) \
        .select("archive", "member", "line_no", "value")


def archive_members(drops: DataFrame) -> DataFrame:
    """Non-example file entries of readable archives: ``archive, member, size``.

    Reads only each zip's directory, so it is cheap next to ``archive_lines``.
    """
    listing = drops.select("path", "content").mapInArrow(_listing, ENTRY_SCHEMA)
    return listing.where(F.col("kind") == MEMBER).select("archive", "member", "size")


def unreadable_archives(drops: DataFrame) -> DataFrame:
    """Paths of archives whose content does not open as a zip: ``archive``."""
    listing = drops.select("path", "content").mapInArrow(_listing, ENTRY_SCHEMA)
    return listing.where(F.col("kind") == UNREADABLE).select("archive")


def read_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Archives matching ``pattern`` as ``path, modification_time, length, content``."""
    return spark.read.format("binaryFile").load(pattern)


def is_data_member(member_col: str = "member", suffix: str = "_data.csv"):
    """True where the member's base name ends in ``suffix``."""
    return F.col(member_col).endswith(suffix)
