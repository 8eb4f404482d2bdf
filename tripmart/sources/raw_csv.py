"""Raw zone readers. Each dataset is a directory of ``;``-delimited CSV files with headers.

A raw file is either a single ``<name>.csv`` or a directory of that name whose part files each
repeat the header, which is how Spark writes large outputs.

Spark ignores names that start with ``_`` or ``.``, so such files raise an error to prevent silent
data loss. A file escaped with a leading percent sign, as in ``%_late.csv``, is read, sorted and
reported under its unescaped name.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripmart.functions.csv_text import (
    BYTE_ORDER_MARK,
    SEPARATOR,
    is_blank,
    normalize_header,
    split_fields,
)
from tripmart.operators.columns import normalize_columns, union_all
from tripmart.operators.lookup import lookup
from tripmart.runtime import materialize
from tripmart.sources.storage import (
    GLOB_CHARACTER,
    STREAM_OPTIONS,
    StoragePath,
    relative_path_parts,
)

CSV_SUFFIX = ".csv"
UTF_8 = "UTF-8"
_CSV_GLOB = f"*{CSV_SUFFIX}"
_ESCAPE_PREFIX_PATTERN = "^%(?=[_.%])"

# Takes a function that configures a reader and uses that reader to load a set of files.
_Loader = Callable[[Callable], DataFrame]


class HiddenRawFileError(ValueError):
    """Raised when a raw file has a name that Spark treats as hidden and would skip."""


def escape_hidden_name(name: str) -> str:
    """Escape a file or directory name, if needed, so that Spark can read it in the raw zone."""
    return f"%{name}" if re.match(_ESCAPE_PREFIX_PATTERN, f"%{name}") else name


def first_line() -> Column:
    """Aggregate a file's lines to its header, as a struct of ``line_no`` and ``line_text``."""
    return F.min(
        F.when(~is_blank(F.col("line_text")), F.struct("line_no", "line_text"))
    )


def read_lines(raw_root: StoragePath, encoding: str = UTF_8) -> DataFrame:
    """Read all raw lines as ``dataset``, ``file_name``, ``part``, ``line_no`` and ``line_text``.

    ``part`` identifies the part file when the raw file is a directory. ``line_no`` is a sort key
    within a part, not a consecutive number, so that a large file can be read in parallel.
    """
    _list_raw_files(raw_root, "*/")
    lines_df = _scan_lines(_folder_loader(raw_root, "*/"), encoding)
    path_parts = relative_path_parts(raw_root, F.col("file_path"))
    return lines_df.select(
        _unescape_name(path_parts[0]).alias("dataset"),
        _unescape_name(path_parts[1]).alias("file_name"),
        F.col("file_path").alias("part"),
        "line_no",
        "line_text",
    )


def read_headers(raw_root: StoragePath, encoding: str = UTF_8) -> DataFrame:
    """Return the headers from :func:`read_lines`, restoring the byte order marks Spark strips.

    A BOM is detected when the file size exceeds the total size of its lines and line feeds.
    """
    lines_by_part = read_lines(raw_root, encoding).groupBy(
        "dataset", "file_name", "part"
    )
    headers_df = lines_by_part.agg(first_line().alias("header")).dropna()
    load = _folder_loader(raw_root, "*/")
    lf_lines_df = load(lambda reader: reader.format("text").option("lineSep", "\n"))
    skipped_bytes = F.max("_metadata.file_size") - F.sum(F.octet_length("value") + 1)
    boms = lf_lines_df.groupBy(F.col("_metadata.file_path").alias("part"))
    boms = boms.agg(
        F.when(skipped_bytes > 0, BYTE_ORDER_MARK).otherwise("").alias("mark")
    )
    header_text = F.concat("mark", "header.line_text").alias("line_text")
    joined_df = headers_df.join(boms, "part")
    return joined_df.select(
        "dataset", "file_name", "part", "header.line_no", header_text
    )


@dataclass(frozen=True)
class CsvFolder:
    """Reader for the raw CSV files of one dataset.

    Fields are read as untrimmed strings, and empty fields as null. Blank lines are skipped, short
    rows are padded with nulls and extra fields are dropped.
    """

    folder: StoragePath
    encoding: str = UTF_8

    def check_names(self) -> None:
        """Raise :class:`HiddenRawFileError` if Spark would skip a raw file as hidden."""
        _reject_hidden_files(self.folder, self.folder.glob(_CSV_GLOB))

    def read(self) -> DataFrame:
        """Read all rows by position, with column names from the first header in file-name order."""
        header = self._first_header(_list_raw_files(self.folder))
        df = self._scan(_folder_loader(self.folder), len(header))
        return normalize_columns(df.drop("origin").toDF(*header))

    def read_by_header(self, columns: Sequence[str]) -> DataFrame:
        """Read all rows with their ``file_name``, resolving columns from each file's own header.

        Missing columns are null, and duplicate names resolve to the first occurrence. One pass
        finds the headers and another reads the rows, regardless of the number of layouts.
        """
        _list_raw_files(self.folder)
        load = _folder_loader(self.folder)
        layouts_df = materialize(self._layouts(load, columns), "csv-layouts")
        width = layouts_df.agg(F.max(F.array_max("positions"))).first()[0] or 1
        df = self._scan(load, width)
        df = df.select("origin.file_path", F.array(*df.columns[1:]).alias("fields"))
        value_cols = (
            F.get("fields", F.col("positions")[index] - 1).alias(name)
            for index, name in enumerate(columns)
        )
        return lookup(df, layouts_df, ["file_path"]).select("file_name", *value_cols)

    def stream(self, columns: Sequence[str]) -> DataFrame:
        """Stream rows from incoming files, mapped by position, with ``file_name`` and ``origin``.

        Pass each micro-batch, including these two columns, through :meth:`once_per_file`.
        """

        def load_stream(configure: Callable) -> DataFrame:
            reader = configure(self.folder.spark.readStream).options(**STREAM_OPTIONS)
            return reader.load(f"{self.folder.pattern}/{_CSV_GLOB}")

        self.check_names()
        return self._named(self._scan(load_stream, len(columns)), columns)

    def once_per_file(self, batch_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Remove duplicate file reads from a micro-batch of ``stream(columns)``.

        Spark 4.1 rereads the whole micro-batch for every path in it that looks like a glob, such
        as ``trips [1].csv``. If the directory contains such a path, the batch's files are reloaded.
        """
        self.check_names()
        glob_like = f"*{GLOB_CHARACTER}*"
        if not (
            self.folder.glob(glob_like) or self.folder.glob(f"{_CSV_GLOB}/{glob_like}")
        ):
            return batch_df
        file_groups = (
            batch_df.groupBy("origin.parsed")
            .agg(F.collect_set("origin.file_path"))
            .collect()
        )
        scans = []
        for parsed, paths in file_groups:
            load = _file_loader(
                [StoragePath(self.folder.spark, unquote(path)) for path in paths]
            )
            scans.append(
                (self._parsed_lines if parsed else _scan_control_char_lines)(
                    load, len(columns)
                )
            )
        return (
            self._named(union_all(scans), columns).select(*batch_df.columns)
            if scans
            else batch_df
        )

    def _first_header(self, raw_files: Sequence[StoragePath]) -> list[str]:
        text = F.col("line_text")
        for raw_file in raw_files:
            lines_df = _scan_lines(_file_loader([raw_file]), self.encoding)
            header_row = (
                lines_df.filter(~is_blank(text)).select(split_fields(text)).first()
            )
            if header_row:
                return header_row[0]
        raise ValueError(f"None of the files in {self.folder} has a header")

    def _layouts(self, load: _Loader, columns: Sequence[str]) -> DataFrame:
        """Return each column's 1-based position in each file's header, or 0 if it is missing."""
        lines_df = _scan_lines(load, self.encoding)
        headers_df = lines_df.groupBy("file_path").agg(
            first_line()["line_text"].alias("header")
        )
        names = F.transform(split_fields(F.col("header")), normalize_header)
        positions = F.array(
            *(F.array_position("names", name).cast("int") for name in columns)
        )
        return headers_df.withColumn("names", names).select(
            "file_path",
            self._file_name(F.col("file_path")),
            positions.alias("positions"),
        )

    def _scan(self, load: _Loader, width: int) -> DataFrame:
        """Read the ``origin`` and the first ``width`` fields of each data line."""
        return self._parsed_lines(load, width).unionByName(
            _scan_control_char_lines(load, width)
        )

    def _parsed_lines(self, load: _Loader, width: int) -> DataFrame:
        options = {
            "header": True,
            "sep": SEPARATOR,
            "escape": '"',
            "encoding": self.encoding,
        }
        schema = StructType(
            [StructField(name, StringType()) for name in _field_names(width)]
        )
        df = load(lambda reader: reader.format("csv").options(**options).schema(schema))
        return df.select(_origin(parsed=True), "*")

    def _named(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return df.toDF("origin", *columns).select(
            self._file_name(F.col("origin.file_path")), "*"
        )

    def _file_name(self, file_path: Column) -> Column:
        return _unescape_name(relative_path_parts(self.folder, file_path)[0]).alias(
            "file_name"
        )


def _list_raw_files(directory: StoragePath, subdir_glob: str = "") -> list[StoragePath]:
    """List the raw files in ``directory``, or in its ``subdir_glob``, sorted by unescaped name."""
    raw_files = directory.glob(subdir_glob + _CSV_GLOB)
    if not raw_files:
        raise FileNotFoundError(f"No {CSV_SUFFIX} file in {directory}")
    _reject_hidden_files(directory, raw_files)
    return sorted(
        raw_files, key=lambda path: re.sub(_ESCAPE_PREFIX_PATTERN, "", path.name)
    )


def _reject_hidden_files(
    directory: StoragePath, raw_files: Sequence[StoragePath]
) -> None:
    hidden_names = [path.name for path in raw_files if path.name.startswith(("_", "."))]
    if hidden_names:
        raise HiddenRawFileError(
            f"Spark cannot read {hidden_names[:10]} in {directory}, as the names start with '_' or '.'. "
            f"Rename them, for example to {escape_hidden_name(hidden_names[0])!r}"
        )


def _unescape_name(escaped_name: Column) -> Column:
    return F.regexp_replace(escaped_name, _ESCAPE_PREFIX_PATTERN, "")


def _folder_loader(directory: StoragePath, subdir_glob: str = "") -> _Loader:
    """Build a loader with ``directory`` as its only root, as Spark lists each root separately."""
    is_flat = not subdir_glob and not directory.glob("*/*")
    parent_depth = directory.depth + subdir_glob.count("/")
    raw_file_pattern = (
        rf"\A/*(?:[^/]++/++){{{parent_depth}}}[^/]*\{CSV_SUFFIX}(?:/[^/]+)?\z"
    )

    def load(configure: Callable[[DataFrameReader], DataFrameReader]) -> DataFrame:
        reader = configure(directory.spark.read).option("recursiveFileLookup", True)
        if is_flat:
            return reader.option("pathGlobFilter", _CSV_GLOB).load(directory.pattern)
        return reader.load(directory.pattern).filter(
            F.col("_metadata.file_path").rlike(raw_file_pattern)
        )

    return load


def _file_loader(files: Sequence[StoragePath]) -> _Loader:
    return lambda configure: configure(files[0].spark.read).load(
        [file.pattern for file in files]
    )


def _scan_lines(load: _Loader, encoding: str) -> DataFrame:
    text = F.col("value")
    if encoding.upper() != UTF_8:
        text = F.decode(text.cast("binary"), encoding)
    # A split is always read in full and in order, so this ordering is stable across task retries.
    sort_key = F.struct(
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )
    lines_df = load(lambda reader: reader.format("text"))
    return lines_df.select(
        "_metadata.file_path", sort_key.alias("line_no"), text.alias("line_text")
    )


def _scan_control_char_lines(load: _Loader, width: int) -> DataFrame:
    """Read lines containing only control characters, which Spark's CSV reader skips as blank.

    The scan does no CSV parsing and filters out nearly every line on its first byte.
    """
    line = F.col("value")
    lines_df = load(lambda reader: reader.format("text"))
    lines_df = lines_df.filter(
        (line < "!") & line.rlike(r"\A[\x00-\x20]*\z") & ~is_blank(line)
    )
    fields = [line, *[F.lit(None).cast("string")] * (width - 1)]
    return lines_df.select(_origin(parsed=False), *fields).toDF(
        "origin", *_field_names(width)
    )


def _origin(parsed: bool) -> Column:
    return F.struct("_metadata.file_path", F.lit(parsed).alias("parsed")).alias(
        "origin"
    )


def _field_names(width: int) -> list[str]:
    return [f"field_{position}" for position in range(width)]
