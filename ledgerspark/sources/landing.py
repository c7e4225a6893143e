"""Landing tables and files: the raw inputs as they arrive."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_landing(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read landing table `name` from `source_dir` (a folder holding `<name>.parquet`)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _any_case(ext: str) -> str:
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in ext)


def scan_files(spark: SparkSession, path: str, extensions: Sequence[str]) -> DataFrame:
    """Binary files (`binaryFile` rows: path, modificationTime, length, content) of one file, or
    of the files directly inside a folder (not its subfolders), whose extension is one of
    `extensions` in any letter case. Raises FileNotFoundError when nothing matches.

    The extensions become a path glob, so files are chosen while listing, before any content
    is read.
    """
    exts = [e.lstrip(".") for e in extensions]
    p = path.rstrip("/")
    if re.search(r"(?i)\.(" + "|".join(re.escape(e) for e in exts) + r")$", p):
        target = p
    else:
        target = f"{p}/*.{{{','.join(_any_case(e) for e in exts)}}}"
    try:
        files = spark.read.format("binaryFile").load(target)
        empty = files.select("path").limit(1).count() == 0
    except AnalysisException as exc:
        raise FileNotFoundError(f"no {'/'.join(exts)} files at {path}") from exc
    if empty:
        raise FileNotFoundError(f"no {'/'.join(exts)} files at {path}")
    return files
