"""Jobs over event logs: request-rate windows, access decisions, login
lockout replay and daily sales totals net of refunds.

These are the batch forms; the streaming jobs in ``tillpoint.streaming`` keep
the same results current and must equal them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions import json as J
from tillpoint.functions.columns import completed, is_true, minutes_floor, stable_id
from tillpoint.functions.fold import ordered_fold
from tillpoint.functions.ordering import BUCKET, with_order_buckets
from tillpoint.operators.validation import distinct_requests, refund_errors

WINDOW_MINUTES = 15
# Request caps per client address and 15-minute window: every API request, and authentication routes.
GENERAL_CAP = 100
AUTH_CAP = 10
LOCK_AFTER_FAILURES = 5
LOCK_MINUTES = 15


def rate_limit_breaches(requests: DataFrame, cap: int = GENERAL_CAP, resource: str | None = None,
                        minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Hits per client address and fixed window (aligned to midnight), the
    requests beyond ``cap`` and whether the cap was exceeded. Copies of one
    ``seq`` count once; a busy address is pre-aggregated in every task."""
    r = requests if resource is None else requests.where(F.col("resource") == F.lit(resource))
    r = distinct_requests(r.select("seq", "ip", "ts"))
    g = r.groupBy("ip", minutes_floor(F.col("ts"), minutes).alias("window_start")).agg(
        F.count(F.lit(1)).alias("hits")
    )
    return with_cap(g, cap)


def with_cap(counts: DataFrame, cap: int) -> DataFrame:
    return counts.select(
        "ip", "window_start", "hits",
        F.greatest(F.col("hits") - F.lit(cap), F.lit(0)).cast("bigint").alias("refused"),
        (F.col("hits") > F.lit(cap)).alias("over_limit"),
    )


def grant_table(grants: DataFrame) -> DataFrame:
    """Permission rows merged per (role, resource): any granting row allows."""
    return grants.groupBy(F.col("role").alias("_grole"), F.col("resource").alias("_gresource")).agg(
        F.array_distinct(F.flatten(F.collect_list("actions"))).alias("_actions")
    )


def decide_access(requests: DataFrame, staff: DataFrame, grants: DataFrame) -> DataFrame:
    """Label requests allowed or denied with the first failing check:
    unauthenticated, unknown_user, inactive, locked, unknown_role,
    no_resource, no_action. Authentication routes are public.

    Requests without a user never meet the staff join: they are labelled on
    their own side, so NULL keys cannot pile up in one join partition.
    """
    g = grant_table(grants)
    roles = grants.select(F.col("role").alias("_role")).distinct().withColumn("_role_known", F.lit(True))
    public = F.col("resource") == F.lit("auth")
    anon = requests.where(public | F.col("user_id").isNull()).select(
        "seq", F.when(public, F.lit(True)).otherwise(F.lit(False)).alias("allowed"),
        F.when(public, F.lit(None).cast("string")).otherwise(F.lit("unauthenticated")).alias("reason"),
    )
    known = requests.where(~public & F.col("user_id").isNotNull())
    u = staff.select(F.col("id").alias("_uid"), F.col("role").alias("_urole"), F.col("is_active").alias("_active"),
                     F.col("locked_until").alias("_locked_until"))
    j = (
        known.join(u, F.col("user_id") == F.col("_uid"), "left")
        .join(roles, F.col("_urole") == F.col("_role"), "left")
        .join(g, (F.col("_urole") == F.col("_grole")) & (F.col("resource") == F.col("_gresource")), "left")
    )
    reason = (
        F.when(F.col("_uid").isNull(), "unknown_user")
        .when(~is_true(F.col("_active")), "inactive")
        .when(F.coalesce(F.col("_locked_until") > F.col("ts"), F.lit(False)), "locked")
        .when(F.col("_role_known").isNull(), "unknown_role")
        .when(F.col("_actions").isNull(), "no_resource")
        .when(~(F.array_contains("_actions", F.col("action")) | F.array_contains("_actions", F.lit("*"))), "no_action")
    )
    decided = j.select("seq", reason.isNull().alias("allowed"), reason.alias("reason"))
    return anon.unionByName(decided)


def access_decisions(requests: DataFrame, staff: DataFrame, grants: DataFrame) -> DataFrame:
    """One decision per distinct ``seq`` of the access log."""
    return decide_access(distinct_requests(requests), staff, grants)


# ---------------------------------------------------------------------------
# Login lockout replay
# ---------------------------------------------------------------------------

LOCKOUT_SCHEMA = (
    "seq bigint, user_id bigint, outcome string, failed_attempts int, locked_until timestamp_ntz, "
    "last_login timestamp_ntz, ts timestamp_ntz"
)


def login_attempts(requests: DataFrame) -> DataFrame:
    """Login attempts of known user ids: ``seq, ts, user_id, kind``."""
    return distinct_requests(
        requests.where(
            (F.col("resource") == "auth") & (F.col("action") == "login")
            & F.col("user_id").isNotNull() & F.col("login_outcome").isNotNull()
        ).select("seq", "ts", "user_id", F.col("login_outcome").alias("kind"))
    )


LOCK_MICROS = LOCK_MINUTES * 60 * 1_000_000
NAT = np.iinfo("int64").min


def lockout_transition(failed: int, locked: int | None, last: int | None, ts: int, kind: str,
                       active: bool) -> tuple[str, int, int | None, int | None]:
    """One login attempt at ``ts`` (micros) against the account state
    (failure counter, lock end and last login in micros or None). Returns the
    outcome and the new state."""
    if locked is not None and locked > ts and kind != "unlock":
        return "refused", failed, locked, last
    if kind == "success":
        return "success", 0, None, ts
    if kind == "bad_password":
        failed += 1
        if failed >= LOCK_AFTER_FAILURES:
            return "locked", failed, ts + LOCK_MICROS, last
        return "failed", failed, locked, last
    if kind == "bad_second_factor":
        return "second_factor_failed", failed, locked, last
    if kind == "unlock" and active:
        return "unlocked", 0, None, ts
    return "refused", failed, locked, last


def micros(values) -> np.ndarray:
    """Timestamps (pandas or numpy) as int64 micros, NaT as ``NAT``."""
    return pd.to_datetime(pd.Series(values)).to_numpy().astype("datetime64[us]").astype("int64")


def from_micros(values: list) -> pd.Series:
    arr = np.array([NAT if v is None else v for v in values], dtype="int64").astype("datetime64[us]")
    return pd.Series(arr)


def _opt(v: int) -> int | None:
    return None if v == NAT else int(v)


def _lockout_step():
    """State machine over attempts sorted by (user_id, segment, ts, seq). A
    segment other than -1 starts at a reset attempt, so its state starts
    clean; segment -1 starts from the stored account."""
    state: dict = {"key": None}

    def step(b: pd.DataFrame) -> pd.DataFrame:
        outcomes, failed_out, locked_out, last_out = [], [], [], []
        ts_all, l0_all, ll0_all = micros(b["ts"]), micros(b["_locked_until"]), micros(b["_last_login"])
        for user, seg, ts, kind, known, f0, l0, ll0, active in zip(
            b["user_id"].to_numpy(), b["_segment"].to_numpy(), ts_all, b["kind"].to_numpy(), b["_known"].to_numpy(),
            b["_failed"].to_numpy(), l0_all, ll0_all, b["_active"].to_numpy(),
        ):
            if state["key"] != (user, seg):
                state["key"] = (user, seg)
                if seg == -1:
                    state.update(failed=0 if pd.isna(f0) else int(f0), locked=_opt(l0), last=_opt(ll0))
                else:
                    state.update(failed=0, locked=None, last=None)
            if not known:
                outcomes.append("unknown_user")
                failed_out.append(None)
                locked_out.append(None)
                last_out.append(None)
                continue
            outcome, state["failed"], state["locked"], state["last"] = lockout_transition(
                state["failed"], state["locked"], state["last"], int(ts), kind, bool(active)
            )
            outcomes.append(outcome)
            failed_out.append(state["failed"])
            locked_out.append(state["locked"])
            last_out.append(state["last"])
        return pd.DataFrame({
            "seq": b["seq"].to_numpy(), "user_id": b["user_id"].to_numpy(), "outcome": outcomes,
            "failed_attempts": pd.array(failed_out, dtype="Int32"),
            "locked_until": from_micros(locked_out), "last_login": from_micros(last_out),
            "ts": b["ts"].to_numpy(),
        })

    return step


def reset_segments(attempts: DataFrame) -> DataFrame:
    """Add ``_segment``: the seq of the latest attempt, up to this one in
    (ts, seq) order, that certainly resets the account, or -1.

    An unlock by an active account always resets. A success resets when no
    failed password of the account falls in its 15-minute window or the one
    before (so no lock can be running) and no stored lock outlasts it. After
    a reset the state is known without replaying what came before, so each
    segment can be replayed on its own: a busy account is split into many
    independent pieces instead of one long serial task.
    """
    w = minutes_floor(F.col("ts"), LOCK_MINUTES)
    bad = attempts.where(F.col("kind") == "bad_password").select(
        F.col("user_id").alias("_bu"), w.alias("_bw")).distinct()
    a = attempts.withColumn("_w", w)
    a = a.join(bad, (F.col("user_id") == F.col("_bu")) & (F.col("_w") == F.col("_bw")), "left").withColumn(
        "_bad_now", F.col("_bu").isNotNull()).drop("_bu", "_bw")
    a = a.join(bad, (F.col("user_id") == F.col("_bu"))
               & (F.col("_bw") == F.col("_w") - F.expr(f"INTERVAL {LOCK_MINUTES} MINUTES")), "left").withColumn(
        "_bad_before", F.col("_bu").isNotNull()).drop("_bu", "_bw")
    clear = ~F.col("_bad_now") & ~F.col("_bad_before") & (
        F.col("_locked_until").isNull() | (F.col("_locked_until") <= F.col("ts")))
    reset = F.col("_known") & (
        ((F.col("kind") == "unlock") & F.col("_active")) | ((F.col("kind") == "success") & clear))
    a = a.withColumn("_reset", F.when(reset, F.col("seq")))
    a = a.withColumn("_order", F.unix_micros(F.col("ts").cast("timestamp")).cast("double"))
    b = with_order_buckets(a, "_order", False)
    upto = Window.partitionBy("user_id", BUCKET).orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_local", F.last("_reset", ignorenulls=True).over(upto))
    per_bucket = b.where(F.col("_reset").isNotNull()).groupBy("user_id", BUCKET).agg(
        F.max_by("_reset", F.struct("ts", "seq")).alias("_bucket_last"))
    # One row per (account, bucket): the last reset of all earlier buckets carries into this one.
    earlier = Window.partitionBy("user_id").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    spans = b.select("user_id", BUCKET).distinct().join(per_bucket, ["user_id", BUCKET], "left")
    spans = spans.withColumn("_carry", F.last("_bucket_last", ignorenulls=True).over(earlier))
    out = b.join(spans.select("user_id", BUCKET, "_carry"), ["user_id", BUCKET], "left")
    return out.withColumn("_segment", F.coalesce(F.col("_local"), F.col("_carry"), F.lit(-1).cast("bigint"))).drop(
        "_w", "_bad_now", "_bad_before", "_reset", "_order", "_local", "_carry", BUCKET)


def login_replay(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """The lockout replay's raw output, one row per attempt, with its ``ts``."""
    a = login_attempts(requests)
    u = staff.select(
        F.col("id").alias("_uid"), F.col("failed_attempts").alias("_failed"), F.col("locked_until").alias("_locked_until"),
        F.col("last_login").alias("_last_login"), F.col("is_active").alias("_active"),
    )
    j = a.join(u, F.col("user_id") == F.col("_uid"), "left").withColumn("_known", F.col("_uid").isNotNull())
    j = reset_segments(j.withColumn("_active", is_true(F.col("_active"))))
    return ordered_fold(j, ["user_id", "_segment"], ["ts", "seq"], _lockout_step, LOCKOUT_SCHEMA)


def login_lockouts(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Replay login attempts per account in (ts, seq) order: five or more
    failed passwords since the last reset lock the account for 15 minutes;
    attempts while locked are refused and not counted; a success, or an
    unlock by an active account, resets. A lock's expiry keeps the counter."""
    return login_replay(requests, staff).select(
        "seq", "user_id", "outcome", "failed_attempts", "locked_until", "last_login"
    )


def lockout_state(replay: DataFrame, staff: DataFrame) -> DataFrame:
    """Staff rows with the failure counter, lock and last login that the
    attempts in ``replay`` (from :func:`login_replay`) left. Refused attempts
    and failed second factors write nothing; accounts without other attempts
    keep their stored values."""
    logged_in = F.col("outcome").isin("success", "unlocked")
    lock = F.when(F.col("outcome") == "locked", F.col("locked_until"))
    last = replay.where(logged_in | F.col("outcome").isin("locked", "failed")).groupBy("user_id").agg(
        F.max_by(F.struct("failed_attempts", lock.alias("locked_until")), F.struct("ts", "seq")).alias("_s"),
        F.max(F.when(logged_in, F.col("ts"))).alias("_login"),
    )
    j = staff.join(last, staff.id == last.user_id, "left")
    changed = F.col("_s").isNotNull()
    cols = [
        F.when(changed, F.col(f"_s.{c}")).otherwise(F.col(c)).alias(c) if c in ("failed_attempts", "locked_until")
        else F.coalesce("_login", c).alias(c) if c == "last_login" else F.col(c)
        for c in staff.columns
    ]
    return j.select(*cols)


def login_audit_records(replay: DataFrame) -> DataFrame:
    """LOGIN_SUCCESS and LOGIN_FAILED audit rows for the replayed attempts."""
    action = F.when(F.col("outcome").isin("success", "unlocked"), "LOGIN_SUCCESS").when(
        F.col("outcome").isin("failed", "locked"), "LOGIN_FAILED"
    )
    none = F.lit(None).cast("string")
    return replay.where(action.isNotNull()).select(
        stable_id("audit-login", F.col("seq")).alias("id"),
        F.col("user_id"), action.alias("action"), F.lit("auth").alias("entity_type"),
        F.col("user_id").cast("string").alias("entity_id"), none.alias("old_values"),
        F.to_json(F.struct(F.col("outcome"), F.col("failed_attempts"))).alias("new_values"),
        none.alias("ip_address"), none.alias("user_agent"), F.col("ts").alias("created_at"),
    )


# ---------------------------------------------------------------------------
# Daily totals net of refunds
# ---------------------------------------------------------------------------


def accepted_refund_targets(requests: DataFrame) -> DataFrame:
    """Sale ids named by an acceptable refund request: body NULL, or a JSON
    object whose reason, if any, has at most 500 characters."""
    r = requests.where(F.col("kind") == "refund_sale").select("target_id", "body")
    v = J.parse(F.col("body"))
    ok = F.col("body").isNull() | (J.is_object(v) & (F.size(refund_errors(v)) == 0))
    return r.where(ok & F.col("target_id").isNotNull()).select(F.col("target_id").alias("_sale"))


def live_sales_totals(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Per date with a completed sale: orders and revenue of completed sales
    that no accepted refund names; a refund counts against the sale's own day."""
    refunded = accepted_refund_targets(requests).distinct().withColumn("_refunded", F.lit(True))
    s = sales.where(completed(F.col("payment_status"))).select("id", "created_at", "total_amount")
    j = s.join(refunded, s.id == refunded._sale, "left")
    keep = F.col("_refunded").isNull()
    return j.groupBy(F.to_date("created_at").alias("sale_date")).agg(
        F.count_if(keep).alias("orders"),
        F.coalesce(F.sum(F.when(keep, F.col("total_amount"))), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )

