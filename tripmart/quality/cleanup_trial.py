"""Simulate retention on placeholder files to show which files a cleanup would keep.

tripmart only deletes files that it created in the same run. The simulation therefore takes a file
listing rather than a path, and creates and cleans up its own scratch zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.runs import (
    RUN_KEYS,
    Retention,
    catalog_runs,
    decide_retention,
    get_expired_files,
)
from tripmart.runtime import materialize
from tripmart.sources.scratch import ScratchFolder

FILES_PER_SHARD = 20_000
_PLACEHOLDER_SCHEMA = (
    "dataset string, run_id string, file_name string, size_bytes bigint"
)
_MAX_FILE_NAME_LENGTH = 240


def simulate_cleanup(
    listing: DataFrame,
    clock: datetime,
    retention: Retention,
    files_per_shard: int = FILES_PER_SHARD,
) -> DataFrame:
    """Return the rows of ``listing`` whose placeholder files remain after deleting expired runs.

    Each run gets a folder with one file per row. Folder names are hashed so that names in the
    listing cannot redirect a deletion. Folders are split into shards of about ``files_per_shard``
    files, and each task creates, lists or cleans one shard. Both the runs and the result are read
    back from storage.
    """
    spark = listing.sparkSession
    zone = ScratchFolder(spark, "trial-zone")
    num_shards = listing.count() // files_per_shard + 1
    zone.create_files(_build_placeholder_files(listing, num_shards))

    def list_placeholders() -> DataFrame:
        shard_path = F.format_string("shard=%s", "id").alias("path")
        return _decode_placeholder_files(
            zone.list_files(
                spark.range(num_shards, numPartitions=num_shards).select(shard_path)
            )
        )

    stored_files = materialize(list_placeholders(), "zone-listing")
    decisions = decide_retention(
        materialize(catalog_runs(stored_files), "runs"), clock, retention
    )
    expired_files = get_expired_files(stored_files, decisions).repartitionById(
        num_shards, "shard"
    )
    zone.remove_folders(
        expired_files.select("shard", F.col("folder").alias("path")).distinct()
    )

    # Write each shard's listing of remaining files next to its run folders.
    remaining_files = (
        list_placeholders().drop("folder").withColumn("listing", F.lit("left"))
    )
    remaining_files.write.mode("append").partitionBy("shard", "listing").parquet(
        zone.path.uri
    )
    return zone.read("shard=*/listing=left", _PLACEHOLDER_SCHEMA)


def _build_placeholder_files(listing: DataFrame, num_shards: int) -> DataFrame:
    """Return a placeholder file's ``path`` and ``text`` for each row, with one partition per shard.

    The row is encoded in the file name, so the file is empty and need not be opened. Only rows too
    long for a file name are written as content. A row number distinguishes duplicate rows.
    """
    run_hash = F.sha2(F.to_json(F.array(*RUN_KEYS)), 256)
    with_shard = listing.withColumn("run", run_hash).withColumn(
        "shard", F.pmod(F.hash("run"), num_shards)
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "run").orderBy("file_name", "size_bytes")
    )
    row = F.array(
        *RUN_KEYS,
        "file_name",
        F.col("size_bytes").cast("string"),
        row_number.cast("string"),
    )
    sharded = with_shard.repartitionById(num_shards, "shard")
    encoded = sharded.withColumn("row", F.url_encode(F.to_json(row)))
    fits_in_name = F.length("row") <= _MAX_FILE_NAME_LENGTH
    file_name = F.when(fits_in_name, F.col("row")).otherwise(F.sha2("row", 256))
    return encoded.select(
        F.format_string("shard=%s/run=%s/%s", "shard", "run", file_name).alias("path"),
        F.when(fits_in_name, "").otherwise(F.col("row")).alias("text"),
    )


def _decode_placeholder_files(files: DataFrame) -> DataFrame:
    """Decode each placeholder file into its listing row, ``shard`` and run ``folder``."""
    path = F.col("path")
    text = F.col("text")
    row = F.col("row")
    encoded_row = F.when(text == "", F.substring_index(path, "/", -1)).otherwise(text)
    placeholders = files.filter(path.contains("/run="))
    return placeholders.withColumn(
        "row", F.from_json(F.url_decode(encoded_row), "array<string>")
    ).select(
        *(
            row[index].alias(name)
            for index, name in enumerate([*RUN_KEYS, "file_name"])
        ),
        row[3].cast("bigint").alias("size_bytes"),
        F.regexp_extract(path, r"\Ashard=([0-9]+)", 1).cast("int").alias("shard"),
        F.substring_index(path, "/", 2).alias("folder"),
    )
