"""Reports over the response metrics table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.config import COST_TOLERANCE_USD
from eventloom.functions.json import json_in_order, whole_number_members
from eventloom.functions.times import MICROS_PER_HOUR, seconds_between, utc_date, utc_hour
from eventloom.operators.envelopes import TOKEN_ACCOUNTING
from eventloom.operators.responses import (
    AGENT_COLUMNS,
    CACHE_COLUMNS,
    DECOMPOSITION_USD,
    METRICS_COLUMNS,
    WORKFLOW_DRIFT_COLUMNS,
    replayed,
)


def _sum0(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(F.coalesce(col, F.lit(0))), F.lit(0))


def _sum0d(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(F.coalesce(col, F.lit(0.0))), F.lit(0.0))


def effective_cost_col() -> Column:
    """What the vendor bills: the cache-aware total when present, else the legacy total."""
    return F.coalesce(F.col("cache_aware_total_cost_usd"), F.col("total_cost_usd"))


def is_error() -> Column:
    return F.coalesce(F.col("status") == "error", F.lit(False)) | F.coalesce(F.col("http_status") >= 400, F.lit(False))


def response_rollup(metrics: DataFrame) -> DataFrame:
    """Hourly usage, errors, tokens, cost, mean score and assurance counts per slice."""
    return (metrics.groupBy(utc_hour(F.col("time")).alias("hour"), "tenant_id", "vendor", "model",
                            "workflow", "source_app")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(is_error()).alias("errors"),
                 _sum0("prompt_tokens").cast("bigint").alias("prompt_tokens"),
                 _sum0("completion_tokens").cast("bigint").alias("completion_tokens"),
                 _sum0("total_tokens").cast("bigint").alias("total_tokens"),
                 _sum0d("total_cost_usd").alias("cost_usd"),
                 _sum0d(effective_cost_col()).alias("effective_cost_usd"),
                 F.avg("score_composite").alias("mean_composite"),
                 _sum0("assurance_inbound_count").cast("bigint").alias("assurance_inbound"),
                 _sum0("assurance_outbound_count").cast("bigint").alias("assurance_outbound")))


def agent_rollup(metrics: DataFrame) -> DataFrame:
    """Requests, flows, tokens and cost per tenant and agent; NULL agent is the unattributed group."""
    return (metrics.groupBy("tenant_id", "agent_id")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.countDistinct("flow_id").alias("flows"),
                 _sum0("total_tokens").cast("bigint").alias("total_tokens"),
                 _sum0d(effective_cost_col()).alias("effective_cost_usd"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time")))


def flow_rollup(metrics: DataFrame, tool_calls: DataFrame) -> DataFrame:
    """Per agent flow: steps, span, tokens, cost, last status and tool calls made in it."""
    flows = (metrics.filter(F.col("flow_id").isNotNull())
             .groupBy("tenant_id", "flow_id")
             .agg(F.count(F.lit(1)).alias("steps"),
                  F.countDistinct("step_id").alias("distinct_steps"),
                  F.min("time").alias("first_time"), F.max("time").alias("last_time"),
                  _sum0("total_tokens").cast("bigint").alias("total_tokens"),
                  _sum0d(effective_cost_col()).alias("effective_cost_usd"),
                  F.max_by("status", F.struct("time", "response_event_id")).alias("last_status")))
    calls = (tool_calls.filter(F.col("flow_id").isNotNull())
             .groupBy("tenant_id", "flow_id").agg(F.count(F.lit(1)).alias("tool_calls")))
    return (flows.join(calls, ["tenant_id", "flow_id"], "left")
            .select("tenant_id", "flow_id", "steps", "distinct_steps", "first_time", "last_time",
                    seconds_between(F.col("last_time"), F.col("first_time")).alias("span_s"),
                    "total_tokens", "effective_cost_usd", "last_status",
                    F.coalesce(F.col("tool_calls"), F.lit(0)).cast("bigint").alias("tool_calls")))


def experiment_results(metrics: DataFrame) -> DataFrame:
    """Per experiment variant: requests, errors, mean score, mean latency and cost."""
    g = (metrics.filter(F.col("experiment_id").isNotNull())
         .groupBy("tenant_id", "experiment_id", "experiment_variant")
         .agg(F.count(F.lit(1)).alias("requests"),
              F.count_if(is_error()).alias("errors"),
              F.avg("score_composite").alias("mean_composite"),
              F.avg("end_to_end_ms").alias("mean_latency_ms"),
              _sum0d(effective_cost_col()).alias("effective_cost_usd")))
    return g.withColumn("cost_per_request", F.try_divide(F.col("effective_cost_usd"), F.col("requests")))


def workflow_drift_rate(metrics: DataFrame) -> DataFrame:
    """Share of rows with a declared workflow whose effective workflow drifted, per tenant."""
    return (metrics.filter(F.col("workflow_declared").isNotNull())
            .groupBy("tenant_id")
            .agg(F.count(F.lit(1)).alias("declared"),
                 F.count_if(F.coalesce(F.col("workflow_drift"), F.lit(False))).alias("drifted"))
            .withColumn("rate", F.try_divide(F.col("drifted"), F.col("declared"))))


def agent_drift_rate(metrics: DataFrame) -> DataFrame:
    """Share of rows with a declared agent whose inferred agent differs, per tenant and drift source."""
    return (metrics.filter(F.col("agent_declared").isNotNull())
            .groupBy("tenant_id", "drift_source")
            .agg(F.count(F.lit(1)).alias("declared"),
                 F.count_if(F.coalesce(F.col("agent_drift"), F.lit(False))).alias("drifted"))
            .withColumn("rate", F.try_divide(F.col("drifted"), F.col("declared"))))


def workflow_confusion(metrics: DataFrame) -> DataFrame:
    """Declared against inferred workflow counts, with each cell's share of its declared row."""
    counts = (metrics.filter(F.col("workflow_declared").isNotNull() & F.col("workflow_inferred").isNotNull())
              .groupBy("tenant_id", "workflow_declared", "workflow_inferred")
              .agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("tenant_id", "workflow_declared")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(w))


def projected_savings(metrics: DataFrame, start: dt.datetime | None = None,
                      end: dt.datetime | None = None) -> DataFrame:
    """Summed projected waste and reduction savings of decomposed rows in ``[start, end)``."""
    rows = metrics.filter(F.col("reduction_mode").isNotNull())
    if start is not None:
        rows = rows.filter(F.col("time") >= F.lit(start))
    if end is not None:
        rows = rows.filter(F.col("time") < F.lit(end))
    return rows.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("rows"),
                                         *[_sum0d(c).alias(c) for c in DECOMPOSITION_USD])


RAW_DECOMPOSITION = "struct<data: struct<token_accounting: struct<reduction_mode: string, " + ", ".join(
    f"{c}: double" for c in DECOMPOSITION_USD) + ">>>"


def projected_savings_raw(metrics: DataFrame, start: dt.datetime | None = None,
                          end: dt.datetime | None = None) -> DataFrame:
    """The savings report read from each row's raw JSON instead of its promoted columns."""
    ta = F.from_json(F.col("raw"), RAW_DECOMPOSITION)["data"]["token_accounting"]
    rows = metrics.select("tenant_id", "time", ta["reduction_mode"].alias("reduction_mode"),
                          *[ta[c].alias(c) for c in DECOMPOSITION_USD])
    return projected_savings(rows, start, end)


def effective_cost(metrics: DataFrame) -> DataFrame:
    """Legacy against cache-aware cost per tenant, model and pricing table version."""
    return (metrics.groupBy("tenant_id", "model", "model_pricing_version")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("cache_aware_total_cost_usd").alias("cached_rows"),
                 _sum0d("total_cost_usd").alias("legacy_cost_usd"),
                 _sum0d(effective_cost_col()).alias("effective_cost_usd"))
            .withColumn("gap_usd", F.col("effective_cost_usd") - F.col("legacy_cost_usd")))


def error_responses(metrics: DataFrame) -> DataFrame:
    """Failed responses per tenant, model, status, HTTP status and finish reason."""
    return (metrics.filter(is_error())
            .groupBy("tenant_id", "model", "status", "http_status", "finish_reason")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time")))


def assurance_summary(metrics: DataFrame) -> DataFrame:
    """Per tenant and day, assurance finding counts in and out and by risk characteristic."""
    cols = ["assurance_inbound_count", "assurance_outbound_count", "nist_secure_resilient",
            "nist_privacy_enhanced", "nist_valid_reliable", "nist_safe"]
    names = ["inbound", "outbound", "nist_secure_resilient", "nist_privacy_enhanced",
             "nist_valid_reliable", "nist_safe"]
    any_finding = None
    for c in cols:
        part = F.coalesce(F.col(c) > 0, F.lit(False))
        any_finding = part if any_finding is None else any_finding | part
    return (metrics.groupBy("tenant_id", utc_date(F.col("time")).alias("event_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 *[_sum0(c).cast("bigint").alias(n) for c, n in zip(cols, names)],
                 F.count_if(any_finding).alias("rows_with_findings")))


def score_histogram(metrics: DataFrame) -> DataFrame:
    """Composite score distribution per model in bins of ten points (100 joins bin 90)."""
    score = F.col("score_composite")
    binned = (metrics.filter(score.isNotNull())
              .select("model", F.when(score == 100, F.lit(90))
                      .otherwise((F.floor(score / 10) * 10).cast("int")).alias("bin")))
    counts = binned.groupBy("model", "bin").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("model")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(w))


def context_efficiency_by_model(metrics: DataFrame) -> DataFrame:
    """How much of each prompt's context was useful, per model."""
    r = F.col("context_efficiency_ratio")
    return (metrics.filter(r.isNotNull()).groupBy("model")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(r).alias("mean_ratio"),
                 F.min(r).alias("min_ratio"), F.max(r).alias("max_ratio"),
                 F.count_if(r < 0.5).alias("below_half")))


def cost_anomalies(metrics: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Tenant days whose effective cost lies more than ``threshold`` population SDs above the tenant mean."""
    daily = (metrics.groupBy("tenant_id", utc_date(F.col("time")).alias("event_date"))
             .agg(_sum0d(effective_cost_col()).alias("effective_cost_usd")))
    w = Window.partitionBy("tenant_id")
    scored = (daily.withColumn("mean_usd", F.avg("effective_cost_usd").over(w))
              .withColumn("stddev_usd", F.stddev_pop("effective_cost_usd").over(w)))
    z = (F.col("effective_cost_usd") - F.col("mean_usd")) / F.col("stddev_usd")
    return (scored.filter(F.col("stddev_usd") > 0).withColumn("z", z).filter(F.col("z") > threshold)
            .select("tenant_id", "event_date", "effective_cost_usd", "mean_usd", "stddev_usd", "z"))


def tag_findings_by_category(metrics: DataFrame) -> DataFrame:
    """Totals of assurance tag findings per tenant and category; each response counts once."""
    return (metrics.select("tenant_id", F.explode(whole_number_members(F.col("tags"))).alias("category", "n"))
            .groupBy("tenant_id", "category")
            .agg(F.sum("n").alias("findings"), F.count(F.lit(1)).alias("rows")))


def response_latency_percentiles(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 end-to-end latency per tenant, model and day (exact counts)."""
    q = F.percentile_approx("end_to_end_ms", [0.5, 0.95, 0.99], accuracy)
    return (metrics.filter(F.col("end_to_end_ms").isNotNull())
            .groupBy("tenant_id", "model", utc_date(F.col("time")).alias("event_date"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("tenant_id", "model", "event_date", "n",
                    *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50_ms", "p95_ms", "p99_ms"])]))


def response_id_reuse(metrics: DataFrame) -> DataFrame:
    """Response ids stored more than once because time is part of the key."""
    return (metrics.groupBy("tenant_id", "response_event_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("time").alias("first_time"),
                 F.max("time").alias("last_time"),
                 (F.min("raw").eqNullSafe(F.max("raw"))).alias("same_raw"))
            .filter(F.col("rows") > 1))


FIELD_GROUPS = {
    "workflow_drift": WORKFLOW_DRIFT_COLUMNS,
    "cost_decomposition": ["reduction_mode", *DECOMPOSITION_USD, "context_efficiency_ratio"],
    "cache": CACHE_COLUMNS,
    "experiment": ["experiment_id", "experiment_variant"],
    "agent_context": AGENT_COLUMNS,
}


def response_field_coverage(metrics: DataFrame) -> DataFrame:
    """Per day and field group, how many rows carry any field of the group."""
    def present(cols: list[str]) -> Column:
        cond = None
        for c in cols:
            part = F.col(c).isNotNull()
            cond = part if cond is None else cond | part
        return F.count_if(cond)

    names = list(FIELD_GROUPS)
    daily = (metrics.groupBy(utc_date(F.col("time")).alias("event_date"))
             .agg(F.count(F.lit(1)).alias("rows"),
                  *[present(FIELD_GROUPS[n]).alias(f"_p{i}") for i, n in enumerate(names)]))
    stacked = daily.select(
        "event_date", "rows",
        F.explode(F.array(*[F.struct(F.lit(n).alias("field_group"), F.col(f"_p{i}").alias("present"))
                            for i, n in enumerate(names)])).alias("g"))
    return stacked.select("event_date", F.col("g.field_group").alias("field_group"), "rows",
                          F.col("g.present").alias("present"),
                          (F.col("g.present") / F.col("rows")).alias("share"))


def cache_cost_audit(metrics: DataFrame, tolerance: float = COST_TOLERANCE_USD) -> DataFrame:
    """Rows whose cache-aware total differs from legacy plus cache costs by ``tolerance`` or more."""
    expected = (F.coalesce(F.col("total_cost_usd"), F.lit(0.0)) +
                F.coalesce(F.col("cache_creation_cost_usd"), F.lit(0.0)) +
                F.coalesce(F.col("cache_read_cost_usd"), F.lit(0.0)))
    diff = F.col("cache_aware_total_cost_usd") - expected
    return (metrics.filter(F.col("cache_aware_total_cost_usd").isNotNull())
            .withColumn("difference", diff)
            .filter(F.abs(F.col("difference")) >= tolerance)
            .select("time", "tenant_id", "response_event_id", "model", "model_pricing_version",
                    "total_cost_usd", "cache_creation_cost_usd", "cache_read_cost_usd",
                    "cache_aware_total_cost_usd", "difference"))


def raw_backfill(metrics: DataFrame) -> DataFrame:
    """The metrics table with today's token-accounting columns, filled from ``raw`` where they are NULL.

    Columns that the table lacks are added; stored values stay, corrected ones too.
    Each row's JSON is parsed once.
    """
    envelope = f"data struct<token_accounting: {TOKEN_ACCOUNTING.simpleString()}>"
    # The one-element explode keeps the parse from being copied into every column.
    parsed = metrics.withColumn("_sent", F.explode(F.array(F.from_json("raw", envelope)["data"]["token_accounting"])))
    promoted = [c for c in TOKEN_ACCOUNTING.fieldNames() if c in METRICS_COLUMNS]

    def filled(name: str) -> Column:
        sent = F.col("_sent")[name]
        return (F.coalesce(F.col(name), sent) if name in metrics.columns else sent).alias(name)
    added = [c for c in promoted if c not in metrics.columns]
    return parsed.select(*[filled(c) if c in promoted else F.col(c) for c in metrics.columns], *map(filled, added))


REPLAYED_COLUMNS = [c for c in METRICS_COLUMNS if c != "raw"]


def replay_differences(stored_metrics: DataFrame) -> DataFrame:
    """Every stored value that today's column rules read differently from the row's raw text.

    One row per stored row and column, with the row's key and both values as text. Text compares
    exactly, ``tags`` as parsed JSON and numbers by value; a column that the table lacks counts as NULL.
    """
    def difference(name: str) -> Column:
        new = F.col("replayed")[name]
        old = F.col("stored")[name] if name in stored_metrics.columns else F.lit(None).cast("string")
        same = (json_in_order(old).eqNullSafe(json_in_order(new)) if name == "tags" else old.eqNullSafe(new))
        return F.when(~same, F.struct(F.lit(name).alias("column_name"), old.cast("string").alias("stored_value"),
                                      new.cast("string").alias("replayed_value")))
    key = [F.col("stored")[c].alias(c) for c in ("time", "tenant_id", "response_event_id")]
    found = F.array_compact(F.array(*map(difference, REPLAYED_COLUMNS)))
    return replayed(stored_metrics).select(*key, F.inline(found))


def replay_summary(differences: DataFrame, rows: int) -> DataFrame:
    """Per metrics column, how many of ``rows`` stored values a replay keeps, fills, loses or changes."""
    columns = differences.sparkSession.createDataFrame([(c,) for c in REPLAYED_COLUMNS], "column_name string")
    old, new = F.col("stored_value").isNull(), F.col("replayed_value").isNull()
    kinds = {"filled": old & ~new, "lost": ~old & new, "changed": ~old & ~new}
    counted = differences.groupBy("column_name").agg(*[F.count_if(test).alias(kind) for kind, test in kinds.items()])
    count = {kind: F.coalesce(F.col(kind), F.lit(0).cast("bigint")) for kind in kinds}
    return (columns.join(counted, "column_name", "left")
            .select("column_name", F.lit(rows).cast("bigint").alias("rows"),
                    (F.lit(rows).cast("bigint") - sum(count.values(), F.lit(0))).alias("same"),
                    *[count[kind].alias(kind) for kind in kinds]))


def peak_concurrency(metrics: DataFrame) -> DataFrame:
    """Per vendor, model and UTC hour: requests in flight, the most at one instant, and when that was first reached.

    A request is in flight from ``time`` less its duration until just before ``time``. Arrivals and
    departures are summed per instant, then accumulated minute by minute, so a busy model's hour is
    spread over sixty tasks; only the minutes' totals meet in one.
    """
    end = F.unix_micros("time")
    start = end - F.col("end_to_end_ms").cast("bigint") * 1000
    hour_of = [F.floor(at / F.lit(MICROS_PER_HOUR)).cast("bigint") for at in (F.col("start"), F.col("end") - 1)]
    group = ["vendor", "model", "hour"]
    opens = F.col("hour") * MICROS_PER_HOUR
    arrival = F.struct(F.greatest("start", opens).alias("at"), F.lit(1).alias("change"))
    departure = F.when(F.col("end") < opens + MICROS_PER_HOUR, F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    instants = (metrics.filter(F.col("end_to_end_ms") > 0)
                .select("vendor", "model", start.alias("start"), end.alias("end"))
                .withColumn("hour", F.explode(F.sequence(*hour_of)))
                .select(*group, F.inline(F.array_compact(F.array(arrival, departure))))
                .groupBy(*group, "at").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("begun"))
                .withColumn("minute", F.floor(F.col("at") / F.lit(60_000_000))))
    within = Window.partitionBy(*group, "minute").orderBy("at")
    # The greatest (level, -instant) is the highest level at its earliest instant.
    minutes = (instants.withColumn("level", F.sum("change").over(within))
               .groupBy(*group, "minute")
               .agg(F.max(F.struct("level", (-F.col("at")).alias("back"))).alias("top"),
                    F.sum("change").alias("change"), F.sum("begun").alias("begun")))
    earlier = Window.partitionBy(*group).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return (minutes.withColumn("top", F.struct((F.col("top.level") + carried).alias("level"), "top.back"))
            .groupBy(*group).agg(F.sum("begun").alias("requests"), F.max("top").alias("top"))
            .select("vendor", "model", F.timestamp_micros(opens).alias("hour"), "requests",
                    F.col("top.level").alias("peak"), F.timestamp_micros(-F.col("top.back")).alias("peak_at")))
