"""ZIP archives of station files to numbered text lines.

Each archive is one binary file, expanded in one Python task; members are chosen by name
before they are decoded, and lines stream out member by member.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame

LINES_SCHEMA = "archive string, member string, line_no int, line string"
#: Lines that are handed on at a time, so that memory does not grow with the number of archives.
_LINES_AT_ONCE = 20_000


def archive_lines(
    content: bytes, member_patterns: Sequence[str] = (), encoding: str = "latin-1"
) -> Iterator[tuple[str, int, str]]:
    """(member, line_no from 1, line) of every member whose name contains any pattern."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        for info in z.infolist():
            if info.is_dir():
                continue
            if member_patterns and not any(p in info.filename for p in member_patterns):
                continue
            text = z.read(info).decode(encoding)
            for i, line in enumerate(text.splitlines(), start=1):
                yield info.filename, i, line


def _expand(member_patterns: Sequence[str], encoding: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = (
                (path.rstrip("/").rsplit("/", 1)[-1], *line)
                for path, content in zip(pdf["path"], pdf["content"])
                for line in archive_lines(bytes(content), member_patterns, encoding)
            )
            while rows := list(islice(found, _LINES_AT_ONCE)):
                yield pd.DataFrame(rows, columns=["archive", "member", "line_no", "line"])

    return run


def expand_archives(files: DataFrame, member_patterns: Sequence[str] = (), encoding: str = "latin-1") -> DataFrame:
    """Numbered text lines of the chosen members of many ZIP archives (a `binaryFile` read)."""
    return files.select("path", "content").mapInPandas(_expand(tuple(member_patterns), encoding), LINES_SCHEMA)


def lines_to_zip(members: pd.DataFrame, encoding: str = "latin-1") -> bytes:
    """One ZIP archive from (member, line_no, line) rows, each member's lines in order."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for member, part in members.sort_values(["member", "line_no"]).groupby("member", sort=True):
            z.writestr(member, ("\n".join(part["line"]) + "\n").encode(encoding))
    return buf.getvalue()
