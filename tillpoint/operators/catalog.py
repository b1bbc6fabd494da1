"""Catalogue changes and alert acknowledgements as bulk jobs: create, patch
and deactivate products, acknowledge reorder alerts.

Each job takes the current tables and a request table and returns the
decision per request plus the new rows, updated snapshots, audit rows and
rejects. Requests are decided in ``seq`` order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions import json as J
from tillpoint.functions.columns import is_true, stable_id, trim_space
from tillpoint.functions.ordering import materialized
from tillpoint.operators.claims import refused_claims
from tillpoint.operators.validation import distinct_requests, new_product_errors
from tillpoint.sources.schemas import AUDIT_TRAIL, PRODUCTS, REORDER_ALERTS, STOCK_LEDGER

PATCH_FIELDS = ["name", "sku", "description", "category", "unit_price", "cost_price", "minimum_stock",
                "maximum_stock", "location"]
TEXT_FIELDS = {"name", "sku", "description", "category", "location"}


@dataclass
class ChangeBatch:
    """Decisions and every table a batch of changes produces."""

    result: DataFrame
    tables: dict[str, DataFrame]
    audit: DataFrame
    rejects: DataFrame


def _requests(requests: DataFrame, *kinds: str) -> DataFrame:
    r = distinct_requests(requests.where(F.col("kind").isin(*kinds)))
    return r.withColumn("_v", J.parse(F.col("body"))).withColumn("_obj", J.is_object(F.col("_v")))


def audit_records(df: DataFrame, action: str | Column, entity_type: str, entity_id: Column, old: Column | None,
               new: Column | None, kind: str = "change") -> DataFrame:
    """Audit rows for accepted requests (``seq, actor_id, ts, ip`` present).
    ``action`` is a fixed name or a column choosing it per row."""
    none = F.lit(None).cast("string")
    label = kind if not isinstance(action, str) else action
    return df.select(
        stable_id(f"audit-{label}", F.col("seq")).alias("id"),
        F.col("actor_id").alias("user_id"),
        (F.lit(action) if isinstance(action, str) else action).alias("action"),
        F.lit(entity_type).alias("entity_type"),
        entity_id.cast("string").alias("entity_id"),
        (old if old is not None else none).alias("old_values"),
        (new if new is not None else none).alias("new_values"),
        F.col("ip").alias("ip_address"),
        none.alias("user_agent"),
        F.col("ts").alias("created_at"),
    ).select(*AUDIT_TRAIL.fieldNames())


def _row_json(df: DataFrame, cols: list[str], prefix: str = "") -> Column:
    return F.to_json(F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in cols]), {"ignoreNullFields": "false"})


def _too_large(v: Column) -> Column:
    """A number of the body exceeds what its column can store."""
    def exceeds(value: Column, kind: str) -> Column:
        return value.isNotNull() & value.try_cast(kind).isNull()

    prices = [exceeds(J.numeric_value(J.field(v, f)), "decimal(10,2)") for f in ("unit_price", "cost_price")]
    counts = [exceeds(J.whole_value(J.field(v, f)), "int") for f in ("current_stock", "minimum_stock", "maximum_stock")]
    return reduce(Column.__or__, prices + counts)


# ---------------------------------------------------------------------------
# Create
# ---------------------------------------------------------------------------


def create_products(products: DataFrame, requests: DataFrame) -> ChangeBatch:
    """Reasons, first that applies: malformed, invalid (numbers too large to
    store included), duplicate_sku (a SKU
    stored on any product, or claimed by an earlier accepted request).
    Defaults: stock 0, minimum 10; a zero cost is stored as NULL. A maximum
    stock is set by later edits only."""
    r = _requests(requests, "create_product")
    v = F.col("_v")
    sku = trim_space(J.text_of(J.field(v, "sku")))
    r = r.withColumn("_sku", sku)
    stored = products.select(F.col("sku").alias("_stored")).where(F.col("_stored").isNotNull()).distinct()
    r = r.join(stored, F.col("_sku") == F.col("_stored"), "left")
    reason0 = (
        F.when(~F.col("_obj"), "malformed")
        .when((F.size(new_product_errors(v)) > 0) | _too_large(v), "invalid")
        .when(F.col("_stored").isNotNull(), "duplicate_sku")
    )
    r = r.withColumn("_reason0", reason0)
    first = r.where(F.col("_reason0").isNull()).groupBy(F.col("_sku").alias("_fs")).agg(F.min("seq").alias("_first"))
    r = r.join(first, F.col("_sku") == F.col("_fs"), "left")
    reason = F.coalesce(F.col("_reason0"), F.when(F.col("seq") != F.col("_first"), F.lit("duplicate_sku")))
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    stock = F.coalesce(J.whole_value(J.field(v, "current_stock")).try_cast("int"), F.lit(0))
    minimum = F.coalesce(J.whole_value(J.field(v, "minimum_stock")).try_cast("int"), F.lit(10))
    cost = J.numeric_value(J.field(v, "cost_price")).try_cast("decimal(10,2)")
    cost = F.when(cost != 0, cost)
    r = r.withColumn("_stock", stock).withColumn("_min", minimum).withColumn("_cost", cost)
    result = r.select(
        "seq", "accepted", "reason",
        F.when(F.col("accepted"), F.col("_sku")).alias("sku"),
        F.when(F.col("accepted"), F.col("_stock")).alias("current_stock"),
        F.when(F.col("accepted"), F.col("_min")).alias("minimum_stock"),
        F.when(F.col("accepted"), F.col("_cost")).alias("cost_price"),
    )
    acc = r.where(F.col("accepted"))

    def text(k: str) -> Column:
        return trim_space(J.text_of(J.field(v, k)))

    new_rows = acc.select(
        stable_id("product", F.col("seq")).alias("id"),
        F.col("_sku").alias("sku"),
        text("name").alias("name"),
        text("description").alias("description"),
        text("category").alias("category"),
        J.numeric_value(J.field(v, "unit_price")).try_cast("decimal(10,2)").alias("unit_price"),
        F.col("_cost").alias("cost_price"),
        F.col("_stock").alias("current_stock"),
        F.col("_min").alias("minimum_stock"),
        F.lit(None).cast("int").alias("maximum_stock"),
        text("location").alias("location"),
        F.lit(True).alias("is_active"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
        F.col("actor_id").alias("created_by"),
        "seq", "actor_id", "ts", "ip",
    )
    ledger = new_rows.where(F.col("current_stock") > 0).select(
        stable_id("initial-stock", F.col("seq")).alias("id"), F.col("id").alias("product_id"),
        F.lit("inward").alias("transaction_type"), F.col("current_stock").alias("quantity"),
        F.lit(0).alias("previous_stock"), F.col("current_stock").alias("new_stock"),
        F.lit("initial_stock").alias("reference_type"), F.lit(None).cast("string").alias("reference_id"),
        F.lit("Opening stock of a new product").alias("notes"), F.col("actor_id").alias("created_by"),
        F.col("ts").alias("created_at"),
    ).select(*STOCK_LEDGER.fieldNames())
    audit = audit_records(new_rows, "CREATE_PRODUCT", "product", F.col("id"), None, _row_json(new_rows, PRODUCTS.fieldNames()))
    rejects = r.where(~F.col("accepted")).select("seq", "reason")
    return ChangeBatch(result, {"products": products.unionByName(new_rows.select(*PRODUCTS.fieldNames())),
                                "new_products": new_rows.select(*PRODUCTS.fieldNames()), "stock_ledger": ledger},
                       audit, rejects)


# ---------------------------------------------------------------------------
# Patch
# ---------------------------------------------------------------------------


def _patch_value(v: Column, f: str) -> Column:
    x = J.field(v, f)
    if f in TEXT_FIELDS:
        return J.text_of(x)
    if f in ("unit_price", "cost_price"):
        return J.numeric_value(x).try_cast("decimal(10,2)")
    return J.whole_value(x).try_cast("int")


def _patch_invalid(v: Column) -> Column:
    def f(k: str) -> Column:
        return J.field(v, k)

    def blank(x: Column) -> Column:
        return J.is_null_value(x) | (trim_space(J.text_of(x)) == "")

    def not_num(x: Column) -> Column:
        n = J.numeric_value(x)
        return n.isNull() | (n < 0)

    def not_whole(x: Column) -> Column:
        n = J.whole_value(x)
        return n.isNull() | (n < 0)

    return F.coalesce(
        (J.present(f("name")) & blank(f("name")))
        | (J.present(f("sku")) & blank(f("sku")))
        | (J.present(f("unit_price")) & not_num(f("unit_price")))
        | (J.present(f("cost_price")) & ~J.is_null_value(f("cost_price")) & not_num(f("cost_price")))
        | (J.present(f("minimum_stock")) & not_whole(f("minimum_stock"))),
        F.lit(False),
    )


def _edited_rows(products: DataFrame, accepted: DataFrame) -> DataFrame:
    """Accepted edits with the product's row before and after each, as JSON:
    every field has the value of the latest edit that supplied it."""
    stored = products.select(F.col("id").alias("_id"), F.struct(*products.columns).alias("_stored"))
    edits = accepted.join(stored, F.col("target_id") == F.col("_id"))
    so_far = Window.partitionBy("target_id").orderBy("seq")

    def row(last_edit: int) -> Column:
        w = so_far.rowsBetween(Window.unboundedPreceding, last_edit)

        def value(c: str) -> Column:
            if c == "updated_at":
                return F.coalesce(F.max("ts").over(w), F.col("_stored.updated_at"))
            if c not in PATCH_FIELDS:
                return F.col(f"_stored.{c}")
            latest = F.last(F.when(F.col(f"_has_{c}"), F.struct(F.col(f"_val_{c}").alias("v"))), ignorenulls=True).over(w)
            return F.when(latest.isNotNull(), latest["v"]).otherwise(F.col(f"_stored.{c}"))

        return F.to_json(F.struct(*[value(c).alias(c) for c in products.columns]), {"ignoreNullFields": "false"})

    return edits.withColumns({"_before": row(-1), "_after": row(0)})


def patch_products(products: DataFrame, requests: DataFrame) -> ChangeBatch:
    """Apply partial product edits in seq order; only supplied fields change
    and an explicit JSON null clears a field. Reasons, first that applies:
    malformed, not_found, empty, invalid, duplicate_sku (the new SKU is held
    by another product at that point)."""
    r = _requests(requests, "update_product")
    v = F.col("_v")
    for f in PATCH_FIELDS:
        r = r.withColumn(f"_has_{f}", F.coalesce(J.present(J.field(v, f)), F.lit(False)))
    supplied = F.lit(False)
    for f in PATCH_FIELDS:
        supplied = supplied | F.col(f"_has_{f}")
    p = products.select(F.col("id").alias("_pid0"))
    r = r.join(p, F.col("target_id") == F.col("_pid0"), "left")
    reason0 = (
        F.when(~F.col("_obj"), "malformed")
        .when(F.col("_pid0").isNull(), "not_found")
        .when(~supplied, "empty")
        .when(_patch_invalid(v) | _too_large(v), "invalid")
    )
    r = r.withColumn("_reason0", reason0).withColumn("_sku", J.text_of(J.field(v, "sku")))
    r = materialized(r)
    claims = r.where(F.col("_reason0").isNull() & F.col("_has_sku"))
    wanted = claims.select("seq", F.col("target_id").alias("owner"), F.col("_sku").alias("sku"))
    r = r.join(refused_claims(wanted, products.select(F.col("id").alias("owner"), "sku"), ["sku"]), "seq", "left")
    reason = F.coalesce(F.col("_reason0"), F.when(F.col("claim").isNotNull(), F.lit("duplicate_sku")))
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    acc = r.where(F.col("accepted"))
    for f in PATCH_FIELDS:
        acc = acc.withColumn(f"_val_{f}", _patch_value(v, f))
    last = acc.groupBy(F.col("target_id").alias("_pid1")).agg(
        F.count(F.lit(1)).alias("edits"),
        F.max("ts").alias("_ts"),
        *[F.max_by(F.struct(F.col(f"_val_{f}").alias("v")), F.when(F.col(f"_has_{f}"), F.col("seq"))).alias(f"_last_{f}")
          for f in PATCH_FIELDS],
    )
    j = products.join(last, products.id == last._pid1, "inner")
    final = {f: F.when(F.col(f"_last_{f}").isNotNull(), F.col(f"_last_{f}.v")).otherwise(F.col(f)) for f in PATCH_FIELDS}
    result = j.select("id", *[final[f].alias(f) for f in PATCH_FIELDS], "edits")
    updated = products.join(last, products.id == last._pid1, "left").select(*[
        (final[c].alias(c) if c in final else
         F.coalesce(F.col("_ts"), F.col("updated_at")).alias("updated_at") if c == "updated_at" else F.col(c))
        for c in products.columns
    ])
    audit = audit_records(_edited_rows(products, acc), "UPDATE_PRODUCT", "product", F.col("target_id"), F.col("_before"), F.col("_after"))
    rejects = r.where(~F.col("accepted")).select("seq", "reason")
    return ChangeBatch(result, {"products": updated}, audit, rejects)


# ---------------------------------------------------------------------------
# Deactivate and acknowledge
# ---------------------------------------------------------------------------


def deactivate_products(products: DataFrame, requests: DataFrame, order: Sequence[str] = ("seq",)) -> ChangeBatch:
    """Soft-delete products, requests applying in ``order``. Reasons: not_found (unknown or NULL id),
    already_inactive (inactive or NULL flag at that point, which covers a
    second request for the same product)."""
    r = distinct_requests(requests.where(F.col("kind") == "delete_product"))
    p = products.select(F.col("id").alias("_pid"), F.col("is_active").alias("_active"))
    r = r.join(p, F.col("target_id") == F.col("_pid"), "left")
    first = r.where(F.col("_pid").isNotNull()).groupBy(F.col("target_id").alias("_ft")).agg(F.min(F.struct(*order)).alias("_first"))
    r = r.join(first, F.col("target_id") == F.col("_ft"), "left")
    reason = F.when(F.col("_pid").isNull(), "not_found").when(
        ~is_true(F.col("_active")) | (F.struct(*order) != F.col("_first")), "already_inactive"
    )
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    result = r.select("seq", F.col("target_id").alias("product_id"), "accepted", "reason")
    acc = r.where(F.col("accepted"))
    done = acc.select(F.col("target_id").alias("_d"), F.col("ts").alias("_dts"))
    updated = products.join(done, products.id == F.col("_d"), "left").select(*[
        F.when(F.col("_d").isNotNull(), F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_active"
        else F.coalesce(F.col("_dts"), F.col(c)).alias(c) if c == "updated_at" else F.col(c)
        for c in products.columns
    ])
    old = products.select(*[F.col(c).alias(f"_o_{c}") for c in products.columns])
    aj = acc.join(old, F.col("target_id") == F.col("_o_id"), "left")
    audit = audit_records(aj, "DELETE_PRODUCT", "product", F.col("target_id"), _row_json(aj, products.columns, "_o_"), None)
    rejects = r.where(~F.col("accepted")).select("seq", "reason")
    return ChangeBatch(result, {"products": updated}, audit, rejects)


def acknowledge_alerts(alerts: DataFrame, requests: DataFrame) -> ChangeBatch:
    """Set alerts acknowledged by the requesting staff member at the request
    time, whatever their prior status; the latest request per alert wins.
    Unknown alert ids are rejected as not_found."""
    r = distinct_requests(requests.where(F.col("kind") == "acknowledge_alert"))
    a = alerts.select(F.col("id").alias("_aid"))
    r = r.join(a, F.col("target_id") == F.col("_aid"), "left")
    r = r.withColumn("reason", F.when(F.col("_aid").isNull(), "not_found")).withColumn("accepted", F.col("reason").isNull())
    last = r.where(F.col("accepted")).groupBy(F.col("target_id").alias("_la")).agg(
        F.max_by(F.struct(F.col("actor_id").alias("by"), F.col("ts").alias("at")), F.col("seq")).alias("_ack")
    )
    j = alerts.join(last, alerts.id == last._la, "left")
    hit = F.col("_ack").isNotNull()
    updated = j.select(*[
        F.when(hit, F.lit("acknowledged")).otherwise(F.col(c)).alias(c) if c == "status"
        else F.when(hit, F.col("_ack.by")).otherwise(F.col(c)).alias(c) if c == "acknowledged_by"
        else F.when(hit, F.col("_ack.at")).otherwise(F.col(c)).alias(c) if c == "acknowledged_at"
        else F.col(c)
        for c in REORDER_ALERTS.fieldNames()
    ])
    result = updated
    rejects = r.where(~F.col("accepted")).select("seq", "reason")
    empty_audit = r.limit(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in AUDIT_TRAIL.fields])
    return ChangeBatch(result, {"reorder_alerts": updated}, empty_audit, rejects)
