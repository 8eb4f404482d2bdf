"""Register Parquet files as external tables in the Spark catalog."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tripmart.sources.storage import StoragePath

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Guards table registration and lookup, which streaming queries perform from their own threads.
LOCK = threading.RLock()


def is_registered_at(spark: SparkSession, table_name: str, folder: StoragePath) -> bool:
    """Return whether the last :func:`register` call for ``table_name`` used ``folder``."""
    catalog = spark.catalog
    return catalog.tableExists(table_name) and catalog.getTable(
        table_name
    ).description == _table_comment(folder)


def has_only_scratch_tables(
    spark: SparkSession, database: str, scratch_marker: str
) -> bool:
    """Return whether the location of every table in ``database`` contains ``scratch_marker``."""
    if not spark.catalog.databaseExists(database):
        return True
    with LOCK:
        tables = spark.sql(f"SHOW TABLE EXTENDED IN {database} LIKE '*'").collect()
    return all(
        table.isTemporary or scratch_marker in table.information for table in tables
    )


def register(
    spark: SparkSession,
    table_name: str,
    folder: StoragePath,
    schema: StructType,
    partition_by: str | None = None,
    partitions: Sequence[StoragePath] = (),
) -> None:
    """Register ``table_name`` as an external table at ``folder``, creating its database if needed.

    The table is created under a staging name and then swapped in, so readers never see an
    incomplete set of partitions. ``partitions`` may be located outside ``folder``.
    """
    staging_table = f"{table_name}_{uuid.uuid4().hex}"
    partitioned_by_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    with LOCK:
        if (
            spark.catalog.tableExists(table_name)
            and spark.catalog.getTable(table_name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{table_name} is not an external table; replacing it would lose its data"
            )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table_name.rpartition('.')[0]}")
        spark.sql(
            f"CREATE TABLE {staging_table} ({schema.toNullable().toDDL()}) USING parquet {partitioned_by_clause} "
            f"COMMENT {_sql_string_literal(_table_comment(folder))} LOCATION {_sql_string_literal(folder.uri)}"
        )
        if partitions:
            spark.sql(
                f"ALTER TABLE {staging_table} ADD {' '.join(map(_partition_clause, partitions))}"
            )
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table_name}")


def _table_comment(folder: StoragePath) -> str:
    return f"Published from {folder}"


def _partition_clause(folder: StoragePath) -> str:
    column, _, value = folder.name.partition("=")
    literal = "null" if value == NULL_PARTITION else _sql_string_literal(unquote(value))
    return (
        f"PARTITION ({column} = {literal}) LOCATION {_sql_string_literal(folder.uri)}"
    )


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
