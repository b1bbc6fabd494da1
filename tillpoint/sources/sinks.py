"""Writing tables: facts are appended as new files of a batch's own folder,
snapshots are replaced, and exports keep null fields explicit.

A batch job writes every output under its own target folder with
deterministic ids, so a rerun of the same batch overwrites exactly what the
first run wrote and never duplicates rows. No job overwrites a path it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_table(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``target`` (a batch's own folder or a snapshot);
    with ``partition_by`` only the partitions being written are replaced."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.parquet(target)


def export_json(df: DataFrame, target: str) -> None:
    """JSON lines with nested records, NULL fields written as explicit nulls
    and timestamps with their microseconds."""
    (df.write.mode("overwrite").option("ignoreNullFields", "false")
     .option("timestampNTZFormat", JSON_TIMESTAMP).json(target))


def write_outputs(outputs: dict[str, DataFrame | None], target: str) -> None:
    """Write each named output of a batch to ``<target>/<name>``."""
    for name, df in outputs.items():
        if df is not None:
            write_table(df, f"{target.rstrip('/')}/{name}")
