"""Account lockouts kept current from the login attempts in the access log.

Attempts are applied by the replay of the batch job, from the state in which
earlier batches left each account. An account that gets an attempt older than
one already applied is replayed from the start of its log instead; such
attempts are reported in a table of late ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillpoint.functions.storage import stored
from tillpoint.operators.events import login_replay
from tillpoint.sources.schemas import ACCESS_LOG
from tillpoint.streaming.sinks import latest, read_batches, read_stream, run_available, unseen, write_batch

LOGIN = StructType([ACCESS_LOG[c] for c in ("seq", "ts", "user_id", "resource", "action", "login_outcome")])
OUTCOME = ["seq", "user_id", "outcome", "failed_attempts", "locked_until", "last_login"]
OUTCOMES = "seq bigint, user_id bigint, outcome string, failed_attempts int, locked_until timestamp_ntz, last_login timestamp_ntz"
STATE = "id bigint, failed_attempts int, locked_until timestamp_ntz, last_login timestamp_ntz, upto struct<ts: timestamp_ntz, seq: bigint>"


def start(spark: SparkSession, source: str, run: str, staff: DataFrame) -> StreamingQuery:
    """Take in the files now in ``source``; tables and progress are kept below ``run``."""
    accounts = staff.select("id", "failed_attempts", "locked_until", "last_login", "is_active")

    def apply(batch: DataFrame, batch_id: int) -> None:
        logins = batch.where("resource = 'auth' and action = 'login' and user_id is not null and login_outcome is not null")
        write_batch(logins.select(*LOGIN.fieldNames()), f"{run}/log", batch_id)
        log = read_batches(spark, f"{run}/log", LOGIN, batch_id + 1)
        state = latest(read_batches(spark, f"{run}/accounts", STATE, batch_id), ["id"])
        new = unseen(log, batch_id)
        late = stored(new.join(state.select(F.col("id").alias("user_id"), "upto"), "user_id").where("struct(ts, seq) <= upto"), "late")
        write_batch(late.select(*LOGIN.fieldNames()), f"{run}/late", batch_id)
        again = late.select("user_id").distinct()
        attempts = log.join(again, "user_id", "left_semi").unionByName(new.join(again, "user_id", "left_anti"))
        kept = state.join(again, F.col("id") == F.col("user_id"), "left_anti").select(
            F.col("id").alias("_id"), F.struct("failed_attempts", "locked_until", "last_login").alias("_now"))
        now = accounts.join(kept, F.col("id") == F.col("_id"), "left").select(
            "id", "is_active", *(F.when(F.col("_now").isNotNull(), F.col(f"_now.{c}")).otherwise(F.col(c)).alias(c)
                                 for c in ("failed_attempts", "locked_until", "last_login")))
        replay = stored(login_replay(attempts, now), "replay")
        write_batch(replay.select(*OUTCOME), f"{run}/outcomes", batch_id)
        last = replay.groupBy(F.col("user_id").alias("id")).agg(
            F.max_by(F.struct("failed_attempts", "locked_until", "last_login"), F.struct("ts", "seq")).alias("s"), F.max(F.struct("ts", "seq")).alias("upto"))
        write_batch(last.select("id", "s.*", "upto"), f"{run}/accounts", batch_id)

    return run_available(read_stream(spark, source, ACCESS_LOG), apply, f"{run}/progress")


def result(spark: SparkSession, run: str) -> DataFrame:
    return latest(read_batches(spark, f"{run}/outcomes", OUTCOMES), ["seq"]).select(*OUTCOME)
