"""Actors' sessions in a running stream, each written once it can't go on any more.

Posts are first summed per actor and slot of one pause's length, which are always
in one session. The slots then go to Spark's state store, which holds at most one
open session per actor. A timer closes it when the watermark has passed the time
in which another post could have continued it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from batchwise.operators.posts import POST_KEY
from batchwise.plans.sessions import ACTOR_SESSIONS_SQL
from batchwise.session import fresh_path, session_with
from batchwise.sources.stream import posts_stream, stream_path
from batchwise.streaming.runner import finish, read_output, start_files

# The state holds the key of every recent post. Only its changes are saved after a
# micro-batch, and writing a key doesn't look it up just to keep the number of keys.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("actor", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("posts", T.LongType()),
    ]
)
# Times are microseconds since 1970.
_CLOSED = "actor string, started bigint, ended bigint, posts bigint"


class OpenSession(StatefulProcessor):
    """One actor's session that may still go on."""

    def __init__(self, pause: int):
        self.pause = pause

    def init(self, handle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", "started bigint, ended bigint, posts bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        slots = pd.concat(list(rows)).sort_values("started")
        session, closed = self.open.get(), []
        for started, ended, posts in zip(slots.started, slots.ended, slots.posts):
            if session and started - session[1] < self.pause:
                session = (session[0], int(ended), session[2] + int(posts))
            else:
                closed += [session] if session else []
                session = (int(started), int(ended), int(posts))
        self.open.update(session)
        self.handle.registerTimer(self._due(session))
        yield self._rows(key, closed)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        session = self.open.get()
        # A session that went on has a later timer.
        closed = [session] if session and self._due(session) <= expiredTimerInfo.getExpiryTimeInMs() else []
        if closed:
            self.open.clear()
        yield self._rows(key, closed)

    def close(self) -> None:
        """Nothing is held outside the state store."""

    def _due(self, session: tuple[int, int, int]) -> int:
        # A post within the pause lies in a slot that ends up to another pause later.
        return (session[1] + 2 * self.pause) // 1000 + 1

    def _rows(self, key, sessions: list[tuple[int, int, int]]) -> pd.DataFrame:
        rows = [(key[0], *session) for session in sessions]
        return pd.DataFrame(rows, columns=["actor", "started", "ended", "posts"])


def closed_sessions(posts: DataFrame, pause_minutes: int = 30, delay: str = "24 hours") -> DataFrame:
    """The sessions of a post stream, as ``actor_sessions`` defines them, each once it is over.

    Posts may arrive up to ``delay`` after others that were emitted later; even
    later ones are left out. The stream's session needs the RocksDB state store.
    Posts without an author or an emission time have no session here.
    """
    if pause_minutes <= 0:
        raise ValueError("pause_minutes must be positive")
    timed = posts.select(*POST_KEY, "actor", "emitted_at").where("actor is not null and emitted_at is not null")
    once = timed.withWatermark("emitted_at", delay).dropDuplicatesWithinWatermark(POST_KEY)
    slot = F.window("emitted_at", f"{pause_minutes} minutes")
    at = F.unix_micros("emitted_at")
    slots = once.groupBy("actor", slot).agg(F.min(at).alias("started"), F.max(at).alias("ended"), F.count(F.lit(1)).alias("posts"))
    slots = slots.select("actor", "started", "ended", "posts", F.window_time("window").alias("at"))
    found = slots.groupBy("actor").transformWithStateInPandas(
        OpenSession(pause_minutes * 60_000_000), _CLOSED, outputMode="Append", timeMode="EventTime"
    )
    return found.select(
        "actor", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"), "posts"
    )


def closed_sessions_job(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    pause_minutes: int = 30,
    delay: str = "24 hours",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Append sessions to ``output`` as they close.

    Sessions that may still go on stay in the checkpoint's state and are written
    by a later start, when newer posts have arrived. With ``available_now=False``
    the job goes on until the stream is stopped.
    """
    own = session_with(spark, STATE_STORE)
    stream = closed_sessions(posts_stream(own, source, max_files_per_trigger), pause_minutes, delay)
    finish(start_files(stream, output, checkpoint, available_now=available_now))
    return read_output(spark, output, SESSIONS_SCHEMA)


def closed_sessions_query(spark: SparkSession, folder: str) -> DataFrame:
    """The sessions that are surely over once all stored posts have streamed through."""
    base = fresh_path(spark, "closed-sessions")
    return closed_sessions_job(spark, stream_path(folder), f"{base}/output", f"{base}/checkpoint")


# A session is over when a day and two pauses have passed since its last post.
CLOSED_SESSIONS_SQL = f"""
SELECT * FROM ({ACTOR_SESSIONS_SQL})
WHERE ended_at + INTERVAL 25 HOUR < (SELECT max(emitted_at) FROM posts WHERE actor IS NOT NULL)
"""
