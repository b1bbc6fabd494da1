"""Typed scans of the back-office tables, schema checks, and conforming tables
written under older schema versions to the canonical one."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.sources.schemas import DEFAULTS, RETIRED, SCHEMAS, VERSIONS


class SchemaDriftError(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    """Names and types. Whole numbers may be stored wider than declared, as
    jobs write balances that outgrow an int."""
    return [(f.name, f.dataType.simpleString().replace("bigint", "int")) for f in schema.fields]


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    With ``check`` a file whose column names or types differ from the
    declaration raises :class:`SchemaDriftError` naming the table, instead of
    silently coercing values.
    """
    declared = SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    if check:
        found = _shape(df.schema)
        want = _shape(declared)
        if sorted(found) != sorted(want):
            missing = sorted(set(want) - set(found))
            extra = sorted(set(found) - set(want))
            raise SchemaDriftError(f"table {name}: schema drift; expected but missing {missing}; unexpected {extra}")
    return df.select(*declared.fieldNames())


def load_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Read every table with its declared schema (failing on drift) and report
    ``table_name, row_count``. Counts come from one aggregate per table."""
    names = names or list(SCHEMAS)
    parts = [
        read_table(spark, root, n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def schema_version(name: str, columns: Sequence[str]) -> str:
    """The version in which a table with ``columns`` was written: ``present``,
    one of ``VERSIONS``, or ``unknown``, if it lacks or has others."""
    declared, found = set(SCHEMAS[name].fieldNames()), {c.lower() for c in columns} - RETIRED.get(name, set())
    versions = {"present": {}, **VERSIONS.get(name, {})}
    return next((version for version, lacking in versions.items() if found == declared - set(lacking)), "unknown")


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the columns and types of the present version, and ``failed``,
    the columns whose value doesn't fit its type and is NULL instead, with the
    row as it was ``stored``, in JSON, if there are any.

    Missing columns get their default or NULL, retired and unknown ones are
    dropped; the case of names doesn't matter."""
    present = {c.lower(): F.col(f"`{c}`") for c in df.columns}
    defaults = DEFAULTS.get(name, {})
    columns, failed = [], []
    for field in SCHEMAS[name].fields:
        source = present.get(field.name.lower())
        if source is None:
            columns.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
            continue
        value = source.try_cast(field.dataType)
        columns.append(value.alias(field.name))
        failed.append(F.when(source.isNotNull() & value.isNull(), F.lit(field.name)))
    wrong = F.array_compact(F.array(*failed)).cast("array<string>")
    return df.select(*columns, wrong.alias("failed"), F.when(F.size(wrong) > 0, F.to_json(F.struct(*present.values()))).alias("stored"))


def conform_files(spark: SparkSession, name: str, paths: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of table ``name`` from folders of any version, with the
    ``schema_version`` of theirs; and rejects, the stored rows with a value that
    doesn't fit and the columns that ``failed``."""
    read = []
    for path in paths:
        df = spark.read.parquet(path)
        read.append(conform_table(df, name).withColumn("schema_version", F.lit(schema_version(name, df.columns))))
    every = reduce(DataFrame.unionByName, read)
    good = F.size("failed") == 0
    return every.where(good).drop("failed", "stored"), every.where(~good).select("schema_version", "failed", "stored")
