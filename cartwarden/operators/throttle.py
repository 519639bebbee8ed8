"""Per-key rate limiting: in sequence order, accept an event only if the last accepted one is at least a period older.

Each decision depends on the previously accepted event, so every key needs a sequential scan. To bound the scan for
a key with any number of events, time is bucketed into periods from the end of the key's current cooldown, and only
the first events of each period are scanned. Usually one of them is accepted and suppresses the rest. If none is,
the scan stops early and the next pass resumes from there with realigned periods.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    element_at,
    expr,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from cartwarden.operators.firsts import MAX_PER_GROUP, top_n_per_key
from cartwarden.operators.joins import add_optimizer_barrier
from cartwarden.workspace import Scratch

_NEVER = 2**63 - 1


def throttle_events(
    events: DataFrame,
    cooldowns: DataFrame,
    period: int,
    scratch: Scratch,
    per_period: int = MAX_PER_GROUP,
    periods: int = 400,
) -> DataFrame:
    """Return the accepted events (key, seq, at). The input should be cheap to read and must not contain nulls.

    `cooldowns` has one row (key, open_at) per key, with the earliest time its next event can be accepted.
    One scan holds at most `per_period` events from each of `periods` periods; neither limit affects the result.
    """
    if period <= 0:
        raise ValueError(f"the period must be positive, not {period}")
    events = events.select("key", "seq", "at")
    accepted_dfs = []
    while True:
        # Without the barrier, the top-N filter would run only after the join had put a key's events in one task.
        pending = add_optimizer_barrier(
            events.join(cooldowns, "key").filter(col("at") >= col("open_at"))
        )
        scan_results = scratch.keep(
            _run_throttle_pass(pending, period, per_period, periods)
        )
        accepted_dfs.append(scan_results.select("key", inline("passed")))
        incomplete_scans = scan_results.filter(col("open_at") == _NEVER)
        if incomplete_scans.isEmpty():
            return reduce(DataFrame.unionByName, accepted_dfs)
        # Every processed event precedes the end of the cooldown, so a time filter is enough to find the rest.
        cooldowns = incomplete_scans.select(
            "key", (element_at("passed", -1)["at"] + period).alias("open_at")
        )


def _run_throttle_pass(
    pending: DataFrame, period: int, per_period: int, periods: int
) -> DataFrame:
    """Return each key's accepted events (`passed`) and `open_at`, which is `_NEVER` if the scan stopped early."""
    last_period = periods - 1
    bucketed = pending.withColumn(
        "period", least(expr(f"(at - open_at) div {period}"), lit(last_period))
    )
    period_end = when(
        col("period") < last_period, col("open_at") + (col("period") + 1) * period
    )
    # A period that reaches the `per_period` limit may have omitted events at any time up to its end.
    truncated_until = when(col("place") == per_period, period_end.otherwise(_NEVER))
    event_struct = struct("seq", "at", truncated_until.alias("hidden_until"))

    def make_state(open_at: Column, accepted: Column) -> Column:
        return struct(open_at.alias("open_at"), accepted.alias("passed"))

    def update_state(state: Column, event: Column) -> Column:
        is_accepted = event["at"] >= state["open_at"]
        open_at = when(is_accepted, event["at"] + period).otherwise(state["open_at"])
        with_event = array_append(state["passed"], event.dropFields("hidden_until"))
        return make_state(
            when(open_at < event["hidden_until"], _NEVER).otherwise(open_at),
            when(is_accepted, with_event).otherwise(state["passed"]),
        )

    initial_state = make_state(
        col("open_at"), array().cast("array<struct<seq: bigint, at: bigint>>")
    )
    return (
        top_n_per_key(bucketed, ["key", "period"], ["seq"], per_period)
        .groupBy("key", "open_at")
        .agg(sort_array(collect_list(event_struct)).alias("shown"))
        .select("key", aggregate("shown", initial_state, update_state).alias("walk"))
        .select("key", "walk.*")
    )
