"""Small tables built by the tests. All names, e-mails and amounts are made up."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from tillpoint.sources.schemas import SCHEMAS


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    money = {f.name for f in schema.fields if f.dataType.simpleString().startswith("decimal")}
    full = []
    for r in rows:
        row = {f: None for f in schema.fieldNames()}
        for k, v in r.items():
            row[k] = Decimal(str(v)) if k in money and v is not None else v
        full.append(row)
    return spark.createDataFrame(full, schema)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)
