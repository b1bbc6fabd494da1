"""Staff directory changes as bulk jobs (register, patch, deactivate or
toggle accounts) and column protection with AES-GCM.

Uniqueness of e-mail addresses and usernames couples requests: a request
that loses its claim frees the other value it asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions import json as J
from tillpoint.functions.columns import email_ok, stable_id, trim_space
from tillpoint.functions.ordering import materialized
from tillpoint.operators.catalog import ChangeBatch, audit_records
from tillpoint.operators.claims import refused_claims
from tillpoint.operators.validation import distinct_requests, new_user_errors
from tillpoint.sources.schemas import ROLES, STAFF

USER_FIELDS = ["email", "username", "role"]


def _requests(requests: DataFrame, *kinds: str) -> DataFrame:
    r = distinct_requests(requests.where(F.col("kind").isin(*kinds)))
    return r.withColumn("_v", J.parse(F.col("body"))).withColumn("_obj", J.is_object(F.col("_v")))


def register_users(staff: DataFrame, requests: DataFrame) -> ChangeBatch:
    """Register accounts. E-mail is trimmed and lower-cased, username trimmed.
    Reasons, first that applies: malformed, invalid, duplicate (e-mail or
    username of a stored account, or of an earlier accepted request)."""
    r = _requests(requests, "register_user")
    v = F.col("_v")
    email = F.lower(trim_space(J.text_of(J.field(v, "email"))))
    name = trim_space(J.text_of(J.field(v, "username")))
    role = F.coalesce(J.as_string(J.field(v, "role")), F.lit("sales_staff"))
    r = r.withColumn("_email", email).withColumn("_username", name).withColumn("_role_new", role)
    taken_e = staff.select(F.lower(F.col("email")).alias("_te")).distinct()
    taken_u = staff.select(F.col("username").alias("_tu")).distinct()
    r = r.join(taken_e, F.col("_email") == F.col("_te"), "left").join(taken_u, F.col("_username") == F.col("_tu"), "left")
    reason0 = (
        F.when(~F.col("_obj"), "malformed")
        .when(F.size(new_user_errors(v)) > 0, "invalid")
        .when(F.col("_te").isNotNull() | F.col("_tu").isNotNull(), "duplicate")
    )
    r = materialized(r.withColumn("_reason0", reason0))
    wanted = r.where(F.col("_reason0").isNull()).select(
        "seq", stable_id("staff", F.col("seq")).alias("owner"), F.col("_email").alias("email"), F.col("_username").alias("username"))
    r = r.join(refused_claims(wanted, wanted.drop("seq").limit(0), ["email", "username"]), "seq", "left")
    r = r.withColumn("reason", F.coalesce(F.col("_reason0"), F.col("claim"))).withColumn("accepted", F.col("reason").isNull())
    result = r.select(
        "seq", "accepted", "reason",
        F.when(F.col("accepted"), F.col("_email")).alias("email"),
        F.when(F.col("accepted"), F.col("_username")).alias("username"),
        F.when(F.col("accepted"), F.col("_role_new")).alias("role"),
    )
    acc = r.where(F.col("accepted"))
    new_rows = acc.select(
        stable_id("staff", F.col("seq")).alias("id"), F.col("_email").alias("email"), F.col("_username").alias("username"),
        F.col("_role_new").alias("role"), F.lit(False).alias("two_factor_enabled"), F.lit(0).alias("failed_attempts"),
        F.lit(None).cast("timestamp_ntz").alias("locked_until"), F.lit(None).cast("timestamp_ntz").alias("last_login"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"), F.lit(True).alias("is_active"),
        "seq", "actor_id", "ts", "ip",
    )
    audit = audit_records(new_rows, "REGISTER", "user", F.col("id"), None,
                       F.to_json(F.struct("email", "username", "role")))
    rejects = r.where(~F.col("accepted")).select("seq", "reason")
    return ChangeBatch(result, {"staff": staff.unionByName(new_rows.select(*STAFF.fieldNames()))}, audit, rejects)


def _given(x: Column) -> Column:
    t = J.text_of(x)
    return F.when(t != "", t)


def patch_users(staff: DataFrame, requests: DataFrame) -> ChangeBatch:
    """Apply account edits (kind update_user, targeting ``target_id``) and
    profile edits (update_profile, targeting the actor, role ignored) in seq
    order. A field applies only when present, non-null and non-empty; e-mail
    is lower-cased. Reasons, first that applies: malformed, not_found,
    invalid, self_demotion, duplicate (value held by another account at that
    point)."""
    r = _requests(requests, "update_user", "update_profile")
    v = F.col("_v")
    profile = F.col("kind") == "update_profile"
    r = r.withColumn("_uid", F.when(profile, F.col("actor_id")).otherwise(F.col("target_id")))
    r = r.withColumn("_email", F.lower(_given(J.field(v, "email"))))
    r = r.withColumn("_username", _given(J.field(v, "username")))
    r = r.withColumn("_role", F.when(~profile, _given(J.field(v, "role"))))
    ids = staff.select(F.col("id").alias("_sid"))
    r = r.join(ids, F.col("_uid") == F.col("_sid"), "left")
    bad_name = (F.length("_username") < 3) | (F.length("_username") > 50)
    invalid = (
        (F.col("_email").isNotNull() & ~F.coalesce(email_ok(F.col("_email")), F.lit(False)))
        | F.coalesce(bad_name, F.lit(False))
        | (F.col("_role").isNotNull() & ~F.col("_role").isin(*ROLES))
    )
    reason0 = (
        F.when(~F.col("_obj"), "malformed")
        .when(F.col("_sid").isNull(), "not_found")
        .when(invalid, "invalid")
    )
    r = materialized(r.withColumn("_reason0", reason0).withColumn(
        "_self_role", ~profile & (F.col("actor_id") == F.col("_uid")) & F.col("_role").isNotNull()
    ))
    wanted = r.where(F.col("_reason0").isNull()).select(
        "seq", F.col("_uid").alias("owner"), *(F.col(f"_{f}").alias(f) for f in USER_FIELDS), F.coalesce("_self_role", F.lit(False)).alias("own_role"))
    held = staff.select(F.col("id").alias("owner"), F.lower("email").alias("email"), "username", "role")
    r = r.join(refused_claims(wanted, held, ["email", "username"], guarded=True), "seq", "left")
    r = r.withColumn("reason", F.coalesce(F.col("_reason0"), F.col("claim"))).withColumn("accepted", F.col("reason").isNull())
    acc = r.where(F.col("accepted"))
    last = acc.groupBy(F.col("_uid").alias("_lu")).agg(
        F.count(F.lit(1)).alias("edits"), F.max("ts").alias("_ts"),
        *[F.max_by(F.col(f"_{f}"), F.when(F.col(f"_{f}").isNotNull(), F.col("seq"))).alias(f"_last_{f}") for f in USER_FIELDS],
    )
    j = staff.join(last, staff.id == last._lu, "left")
    final = {f: F.coalesce(F.col(f"_last_{f}"), F.col(f)) for f in USER_FIELDS}
    result = j.where(F.col("_lu").isNotNull()).select("id", *[final[f].alias(f) for f in USER_FIELDS], "edits")
    updated = j.select(*[
        final[c].alias(c) if c in final else F.coalesce(F.col("_ts"), F.col(c)).alias(c) if c == "updated_at" else F.col(c)
        for c in staff.columns
    ])
    action = F.when(F.col("kind") == "update_profile", "UPDATE_PROFILE").otherwise("UPDATE_USER")
    supplied = F.to_json(F.struct(F.col("_email").alias("email"), F.col("_username").alias("username"),
                                  F.col("_role").alias("role")))
    audit = audit_records(acc, action, "user", F.col("_uid"), None, supplied, kind="user-patch")
    rejects = r.where(~F.col("accepted")).select("seq", "reason")
    return ChangeBatch(result, {"staff": updated}, audit, rejects)


def set_user_status(staff: DataFrame, requests: DataFrame) -> ChangeBatch:
    """Deactivate (delete_user) or toggle (toggle_user_status) accounts, never
    one's own. Reasons: self, not_found (a toggle of an unknown id; a delete of
    an unknown id is accepted and changes nothing). The final flag follows
    from the last accepted delete and the parity of later toggles, so no
    ordered replay is needed; a NULL flag toggles to NULL."""
    r = distinct_requests(requests.where(F.col("kind").isin("delete_user", "toggle_user_status")))
    ids = staff.select(F.col("id").alias("_sid"), F.col("is_active").alias("_orig"))
    r = r.join(ids, F.col("target_id") == F.col("_sid"), "left")
    toggle = F.col("kind") == "toggle_user_status"
    reason = F.when(F.col("target_id").eqNullSafe(F.col("actor_id")), "self").when(toggle & F.col("_sid").isNull(), "not_found")
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    acc = r.where(F.col("accepted") & F.col("_sid").isNotNull())
    last_delete = acc.where(~toggle).groupBy(F.col("target_id").alias("_ld")).agg(F.max("seq").alias("_dseq"))
    a = acc.join(last_delete, F.col("target_id") == F.col("_ld"), "left")
    per = a.groupBy(F.col("target_id").alias("_t")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.max("_dseq").alias("_dseq"),
        F.count_if(toggle & (F.col("_dseq").isNull() | (F.col("seq") > F.col("_dseq")))).alias("_flips"),
        F.max("ts").alias("_ts"),
    )
    j = staff.join(per, staff.id == per._t, "left")
    odd = (F.col("_flips") % 2) == 1
    after = (
        F.when(F.col("_t").isNull(), F.col("is_active"))
        .when(F.col("_dseq").isNotNull(), odd)
        .when(F.col("is_active").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("is_active") != odd)
    )
    result = j.where(F.col("_t").isNotNull()).select("id", after.alias("is_active"), "changes")
    updated = j.select(*[
        after.alias(c) if c == "is_active" else F.coalesce(F.col("_ts"), F.col(c)).alias(c) if c == "updated_at" else F.col(c)
        for c in staff.columns
    ])
    # The flag each accepted request leaves: toggles since the last earlier delete decide it.
    w = Window.partitionBy("target_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    s = r.where("accepted").withColumn("_del_upto", F.max(F.when(~toggle, F.col("seq"))).over(w))
    s = s.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("target_id", "_del_upto").orderBy("seq")
                                                  .rowsBetween(Window.unboundedPreceding, 0)))
    flag = F.when(~toggle, F.lit(False)).when(F.col("_del_upto").isNotNull(), (F.col("_n") - 1) % 2 == 1).otherwise(
        F.when(F.col("_orig").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("_orig") != (F.col("_n") % 2 == 1))
    )
    action = F.when(~toggle, "DELETE_USER").when(flag, "ENABLE_USER").otherwise("DISABLE_USER")
    left = F.when(toggle, F.to_json(F.struct(flag.alias("is_active")), {"ignoreNullFields": "false"}))
    audit = audit_records(s, action, "user", F.col("target_id"), None, left, kind="user-status")
    rejects = r.where(~F.col("accepted")).select("seq", "reason")
    return ChangeBatch(result, {"staff": updated}, audit, rejects)


# ---------------------------------------------------------------------------
# Column protection
# ---------------------------------------------------------------------------


def protect_columns(df: DataFrame, columns: list[str], key: bytes | str) -> DataFrame:
    """Replace ``columns`` by base64 text of their AES-256-GCM encryption
    under ``key`` (32 bytes; a fresh random nonce per value). NULL stays NULL."""
    k = F.lit(key if isinstance(key, bytes) else key.encode("utf-8"))
    return df.select(*[
        F.base64(F.aes_encrypt(F.col(c).cast("binary"), k, F.lit("GCM"))).alias(c) if c in columns else F.col(c)
        for c in df.columns
    ])


def unprotect_columns(df: DataFrame, columns: list[str], key: bytes | str) -> DataFrame:
    """Decrypt protected ``columns`` back to text; a value that fails to
    decrypt (wrong key, damaged text) becomes NULL."""
    k = F.lit(key if isinstance(key, bytes) else key.encode("utf-8"))
    return df.select(*[
        F.try_aes_decrypt(F.try_to_binary(F.col(c), F.lit("base64")), k, F.lit("GCM")).cast("string").alias(c)
        if c in columns else F.col(c)
        for c in df.columns
    ])

