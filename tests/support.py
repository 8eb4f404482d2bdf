"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart import layout
from tripmart.functions import trip
from tripmart.sources.lake import Lake

NOW = datetime(2026, 2, 20, 12, tzinfo=timezone.utc)
RUN_ID = "2026-02-20T12-00-00Z"

# Small synthetic raw files with one example of each common data quality issue.
RAW_FILES = {
    layout.COMPANY_LIST: (
        "\ufeffTipo de Dia;Descricao\n1;Alfa\n2;Beta Filial\n2;Beta\n07;Gama\nx;Sem\n"
    ),
    layout.CAUSE_LIST: (
        "Codigo Evento;Codigo Viagem;Descricao\n1;VN;Pane\n2;VI;Obra\n3;vn;Outro\nx;;\n"
    ),
    layout.DAY_TYPE_LIST: "Tipo de Dia;Descricao\n08;Dia útil\n1.9;Domingo\n2147483648;Feriado\n",
    layout.TRIP_LOG: (
        "Viagem;Linha;Empresa Operadora;Tipo Dia;Extra\n"
        "02/01/2025;100;1;8;a\n"
        "02/01/2025;100;1;8;a\n"
        "29/02/2024;010A;7;8;a\n"
        "03/01/2025;100;07;8;a\n"
        "03/01/2025;100;99;8;a\n"
        "03/01/2025;100;;8;a\n"
        "31/02/2025;100;2;8;a\n"
        "04/01/2025;200\n"
    ),
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def hash_key(code: str) -> int:
    """Compute a surrogate key using an XXH64 implementation independent of Spark's."""
    return int.from_bytes(
        xxhash.xxh64(code.encode(), seed=42).digest(), "big", signed=True
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_trip_log_df(
    spark: SparkSession, trips: Iterable[Mapping[str, str | None]]
) -> DataFrame:
    """Create a trip log DataFrame, filling unspecified columns with nulls."""
    schema = ", ".join(f"{name} string" for name in trip.COLUMNS)
    return make_df(spark, schema, [tuple(map(row.get, trip.COLUMNS)) for row in trips])


def make_company_df(
    spark: SparkSession, *rows: tuple[str | None, str | None]
) -> DataFrame:
    return make_df(spark, "tipo_de_dia string, descricao string", rows)


def with_failing_column(df: DataFrame) -> DataFrame:
    """Replace the first column of ``df`` with one that raises when a task evaluates it."""
    name, dtype = df.dtypes[0]
    error_expr = F.when(
        F.spark_partition_id() >= 0, F.raise_error(F.lit("stopped on purpose"))
    )
    return df.repartition(2).withColumn(name, error_expr.cast(dtype))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Collect rows as a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (tuple(record.values()) for record in collect_dicts(rows))
    return Counter(rows)


def write_raw(
    lake: Lake, dataset: str, files: Mapping[str, str], encoding: str = "utf-8"
) -> None:
    for name, text in files.items():
        path = Path(lake.root, "raw", dataset, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode(encoding))


def write_raw_datasets(lake: Lake, **overrides: str) -> None:
    """Write ``RAW_FILES`` to the raw zone, with optional per-dataset content overrides."""
    for dataset, text in {**RAW_FILES, **overrides}.items():
        write_raw(lake, dataset, {"delivery.csv": text})


def get_file_mtimes(lake: Lake, zone: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file in a lake zone."""
    paths = Path(lake.root, zone).rglob("*")
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def open_export_database(export_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each exported Parquet table."""
    conn = duckdb.connect()
    for table_path in export_dir.glob("*.parquet"):
        conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return conn


def assert_matches_sql(actual_df: DataFrame, query: str, export_dir: Path) -> None:
    """Assert that ``actual_df`` matches the DuckDB query's schema and rows, ignoring row order."""
    with open_export_database(export_dir) as conn:
        conn.register("actual", actual_df.toArrow())
        conn.execute(f"CREATE TABLE expected AS {query}")

        def get_schema(table: str) -> list[tuple[str, str]]:
            columns = conn.execute(f"DESCRIBE {table}").fetchall()
            return [
                (name, dtype.removesuffix(" WITH TIME ZONE"))
                for name, dtype, *_ in columns
            ]

        assert get_schema("actual") == get_schema("expected")
        expr_templates = {"double": 'round("{}", 8)', "timestamp": 'epoch_us("{}")'}
        select_list = ", ".join(
            expr_templates.get(dtype, '"{}"').format(name)
            for name, dtype in actual_df.dtypes
        )
        for left, right in (("actual", "expected"), ("expected", "actual")):
            diff_query = f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right}"
            assert (
                conn.execute(diff_query).fetchall() == []
            ), f"rows only in the {left} result"
