"""Line-oriented text: reading files as lines and writing ``key<TAB>value`` outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.sources.commits import hadoop_fs

# A path component starting with "_" or "." marks files that are not committed
# output: attempt folders, markers and hidden files.
UNCOMMITTED_PATH = r"(^|/)[_.]"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a text file or folder, one row per line: ``(file_name, value)``.

    Files in subfolders are read too. Spark's text source splits on LF, CR and CRLF and skips ``_*`` and ``.*``
    files. Line numbers are not known to a split reader, so none are given.
    ``file_name`` is relative to ``path``, or the bare name if ``path`` is a file.
    """
    fs, root = hadoop_fs(spark, path)
    root = fs.makeQualified(root).toUri().getRawPath().rstrip("/")
    name = F.input_file_name()
    below = F.regexp_replace(name, rf"^.*?\Q{root}\E/+", "")
    relative = F.when(name.endswith(root), F.substring_index(name, "/", -1)).otherwise(below)
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(relative.alias("file_name"), "value")
    return committed(lines)


def committed(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Keep rows of committed files: no path component may start with ``_`` or ``.``."""
    return lines.where(~F.col(file_col).rlike(UNCOMMITTED_PATH))


def key_value_line(key: Column | str, value: Column | str) -> Column:
    """``key<TAB>value``, the key cast to text."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(k.cast("string"), F.lit("\t"), v.cast("string"))


def write_lines(df: DataFrame, path: str, line: str = "line", order_by: list[Column] | None = None) -> None:
    """Write one text line per row to ``path``, which must not exist yet.

    With ``order_by`` the rows are range-partitioned and sorted, so part files
    hold consecutive key ranges and concatenating them in name order gives the
    ordered file. Without it, each task writes its rows as they come.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    out.select(F.col(line).alias("value")).write.mode("errorifexists").text(path)


def write_key_value(
    df: DataFrame, key: str, value: Column | str, path: str, ordered: bool = False
) -> None:
    """Write ``key<TAB>value`` lines to ``path``, which must not exist.

    With ``ordered=True`` the lines are sorted by the typed key: numbers
    numerically, text by its UTF-8 bytes.
    """
    lines = df.select(F.col(key), key_value_line(key, value).alias("line"))
    write_lines(lines, path, order_by=[F.col(key)] if ordered else None)


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back lines written by :func:`write_lines`, in file order within each part."""
    return spark.read.text(path)
