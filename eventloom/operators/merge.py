"""Merging the proxy's and the gateway's sightings of one tool call.

A batch of incoming sightings is applied to the stored table:

1. Stored rows sharing ``(tenant_id, tool_call_id)`` with an incoming
   sighting, within the merge window of one of them, are its partners.
2. Per call key the partners and the keyed incoming sightings form a group.
   A group is mergeable when it holds at most one proxy-side event id and at
   most one gateway-side event id (a stored ``both`` row counts on both sides).
3. A mergeable group is replaced by one row: ordering proxy-side rows first,
   then ``occurred_at``, then ``event_id``, the first row gives time, event id
   and outcome, every other column takes its first non-NULL value.
4. Incoming sightings without a call id, or in an ambiguous group, are added
   as they came when their table key is new.

The result is a change set (stored rows to delete, rows to insert), so a
partitioned table can apply it together, and ``apply_changes`` gives the table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.config import BOTH, MERGE_WINDOW_SECONDS
from eventloom.operators.keys import first_per_key, new_keys
from eventloom.operators.tool_calls import CALL_KEY, TOOL_CALL_COLUMNS

GROUP_KEY = ["tenant_id", "tool_call_id"]

# Columns of a merged row that take their first non-NULL value in group order.
FIRST_NON_NULL = ["token_id", "owner_sub", "user_id", "agent_id", "source_app", "flow_id",
                  "step_id", "tool_name", "server_id", "duration_ms", "round_trip_ms",
                  "result_bytes", "result_tokens_est", "reduced_bytes", "findings", "scan_skipped"]


@dataclass
class ChangeSet:
    """Stored rows a batch removes and rows it adds; unchanged rows are in neither."""

    deletes: DataFrame
    inserts: DataFrame
    cached: list[DataFrame] = field(default_factory=list)

    def apply(self, stored: DataFrame) -> DataFrame:
        return apply_changes(stored, self.deletes, self.inserts)

    def release(self) -> None:
        """Drop the persisted intermediates once the change set is written."""
        for df in self.cached:
            df.unpersist()
        self.cached = []


def apply_changes(stored: DataFrame, deletes: DataFrame, inserts: DataFrame) -> DataFrame:
    """Stored rows minus the deleted keys, plus the inserted rows."""
    kept = stored.join(deletes.select(*CALL_KEY), CALL_KEY, "left_anti")
    return kept.unionByName(inserts.select(*TOOL_CALL_COLUMNS))


def time_bounds(incoming: DataFrame) -> tuple[int, int] | None:
    """Earliest and latest ``occurred_at`` of the incoming sightings, in epoch microseconds.

    One small action. Microseconds, unlike Python datetimes, do not depend on
    the driver's local time zone.
    """
    row = incoming.agg(F.min(F.unix_micros("occurred_at")).alias("lo"),
                       F.max(F.unix_micros("occurred_at")).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def prune_stored(stored: DataFrame, bounds: tuple | None, window_seconds: int = MERGE_WINDOW_SECONDS,
                 date_column: str | None = None) -> DataFrame:
    """Stored rows the batch can meet: inside its time bounds widened by ``window_seconds``.

    The bounds are literals, so the filter reaches the Parquet scan; with a
    date partition column it prunes whole partitions.
    """
    if bounds is None:
        return stored.limit(0)
    lo = F.timestamp_micros(F.lit(bounds[0] - window_seconds * 1_000_000))
    hi = F.timestamp_micros(F.lit(bounds[1] + window_seconds * 1_000_000))
    cond = F.col("occurred_at").between(lo, hi)
    if date_column:
        cond = cond & F.col(date_column).between(F.to_date(lo), F.to_date(hi) + F.expr("INTERVAL 1 DAY"))
    return stored.filter(cond)


def partners(stored: DataFrame, incoming: DataFrame, window_seconds: int = MERGE_WINDOW_SECONDS) -> DataFrame:
    """Stored rows within the window, bounds inclusive, of an incoming sighting of the same call.

    Exact interval semi-join without pairing rows: incoming times are folded to
    their min and max per call key and window-wide bucket. A stored row can only
    meet sightings in its own bucket (always within the window) or the two
    neighbours (the latest of the bucket before, the earliest of the one after).
    Each stored row therefore meets at most three pre-aggregated rows, even for
    a call id reused millions of times.
    """
    width = F.lit(window_seconds * 1_000_000)

    def bucket(ts):
        return F.floor(F.unix_micros(ts) / width)

    folded = (incoming.filter(F.col("tool_call_id").isNotNull())
              .groupBy(*GROUP_KEY, bucket(F.col("occurred_at")).alias("_b"))
              .agg(F.min("occurred_at").alias("_lo"), F.max("occurred_at").alias("_hi"))
              .withColumn("_shift", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
              .select(F.col("tenant_id").alias("_t"), F.col("tool_call_id").alias("_c"),
                      (F.col("_b") + F.col("_shift")).alias("_sb"), "_shift", "_lo", "_hi"))
    s = stored.filter(F.col("tool_call_id").isNotNull())
    t = F.col("occurred_at")
    w = F.make_dt_interval(secs=F.lit(window_seconds))
    cond = ((s["tenant_id"] == folded["_t"]) & (s["tool_call_id"] == folded["_c"]) &
            (bucket(t) == folded["_sb"]) &
            ((folded["_shift"] == 0) |
             ((folded["_shift"] == 1) & (folded["_hi"] >= t - w)) |
             ((folded["_shift"] == -1) & (folded["_lo"] <= t + w))))
    return s.join(folded, cond, "left_semi")


def _sides(rows: DataFrame) -> DataFrame:
    obs = F.col("observed_by")
    proxy_side = obs.isin("proxy", BOTH)
    gateway_side = obs.isin("gateway", BOTH)
    return rows.select(
        *TOOL_CALL_COLUMNS,
        F.when(proxy_side, 0).otherwise(1).alias("_rank"),
        proxy_side.alias("_by_proxy"), gateway_side.alias("_by_gateway"),
        F.when(proxy_side, F.col("event_id")).alias("_proxy_id"),
        F.when(gateway_side, F.col("gateway_event_id")).alias("_gateway_id"),
    )


def merge_groups(group_rows: DataFrame) -> DataFrame:
    """One aggregate per call key: ambiguity test and the merged row together.

    Every aggregate is partial, so each map task combines its rows of a call
    key before the shuffle; a hot reused id sends one row per task, not all of
    its sightings.
    """
    order = F.struct(F.col("_rank"), F.col("occurred_at"), F.col("event_id"))
    first = F.min(F.struct("_rank", "occurred_at", "event_id", "outcome")).alias("_first")
    aggs = [
        F.min("_proxy_id").alias("_p_lo"), F.max("_proxy_id").alias("_p_hi"),
        F.min("_gateway_id").alias("_g_lo"), F.max("_gateway_id").alias("_g_hi"),
        F.max("_by_proxy").alias("_has_proxy"), F.max("_by_gateway").alias("_has_gateway"),
        first,
        F.min("gateway_event_id").alias("gateway_event_id"),
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in FIRST_NON_NULL],
    ]
    g = _sides(group_rows).groupBy(*GROUP_KEY).agg(*aggs)

    def single(lo, hi):
        return (F.col(lo).isNull() & F.col(hi).isNull()) | (F.col(lo) == F.col(hi))

    has_p, has_g = F.col("_has_proxy"), F.col("_has_gateway")
    return g.select(
        *GROUP_KEY,
        (single("_p_lo", "_p_hi") & single("_g_lo", "_g_hi")).alias("mergeable"),
        F.col("_first.occurred_at").alias("occurred_at"),
        F.col("_first.event_id").alias("event_id"),
        F.col("_first.outcome").alias("outcome"),
        "gateway_event_id",
        F.when(has_p & has_g, F.lit(BOTH)).when(has_p, F.lit("proxy")).otherwise(F.lit("gateway"))
         .alias("observed_by"),
        *FIRST_NON_NULL,
    )


def merge_batch(incoming: DataFrame, stored: DataFrame, window_seconds: int = MERGE_WINDOW_SECONDS,
                bounds: tuple | None | str = "compute", date_column: str | None = None,
                hold: Callable[[DataFrame], DataFrame] | None = None) -> ChangeSet:
    """Change set of applying one batch of incoming sightings (one row per key) to the stored table.

    ``hold`` stores or persists the batch-sized intermediates that several branches
    read (partners and groups); ``ChangeSet.release`` lets persisted ones go.
    """
    if bounds == "compute":
        bounds = time_bounds(incoming)
    candidates = prune_stored(stored, bounds, window_seconds, date_column).select(*TOOL_CALL_COLUMNS)
    same_time = prune_stored(stored, bounds, 0, date_column).select(*CALL_KEY)
    keyed = incoming.filter(F.col("tool_call_id").isNotNull()).select(*TOOL_CALL_COLUMNS)
    found = partners(candidates, keyed, window_seconds)
    found = hold(found) if hold else found

    groups = merge_groups(found.unionByName(keyed))
    groups = hold(groups) if hold else groups
    merged = groups.filter("mergeable").select(*TOOL_CALL_COLUMNS)
    ambiguous_keys = groups.filter(~F.col("mergeable")).select(*GROUP_KEY)

    replaced = found.join(groups.filter("mergeable").select(*GROUP_KEY), GROUP_KEY, "left_semi")
    unmerged = (incoming.join(ambiguous_keys, GROUP_KEY, "left_semi")
                .unionByName(incoming.filter(F.col("tool_call_id").isNull())))
    added = new_keys(unmerged.select(*TOOL_CALL_COLUMNS), same_time, CALL_KEY)
    # A merged row takes its proxy's key, which a stored row of another call may hold: the first write wins.
    others = candidates.select(*CALL_KEY).join(replaced.select(*CALL_KEY), CALL_KEY, "left_anti")
    inserts = first_per_key(new_keys(merged, others, CALL_KEY).withColumn("_order", F.lit(0))
                            .unionByName(added.withColumn("_order", F.lit(1))),
                            CALL_KEY, ["_order", "tool_call_id"]).select(*TOOL_CALL_COLUMNS)

    # A row rewritten with identical values is neither deleted nor inserted:
    # one aggregate over every column (NULLs group together) nets the two sides.
    net = (replaced.select(*TOOL_CALL_COLUMNS, F.lit(-1).alias("_side"))
           .unionByName(inserts.select(*TOOL_CALL_COLUMNS, F.lit(1).alias("_side")))
           .groupBy(*TOOL_CALL_COLUMNS).agg(F.sum("_side").alias("_net")))
    return ChangeSet(deletes=net.filter(F.col("_net") < 0).select(*TOOL_CALL_COLUMNS),
                     inserts=net.filter(F.col("_net") > 0).select(*TOOL_CALL_COLUMNS),
                     cached=[found, groups] if hold else [])
