"""Reports over the tool-call table (one row per call, a merged call counted once)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.config import BOTH, FAILURE_OUTCOMES, OBSERVERS, OUTCOMES, ROLLUP_LOOKBACK_HOURS, UNATTRIBUTED_TENANT
from eventloom.functions.json import whole_number_members
from eventloom.functions.times import MICROS_PER_HOUR, seconds_between, utc_date, utc_hour
from eventloom.plans.response_reports import effective_cost_col


def _is(col: str, value: str) -> Column:
    return F.coalesce(F.col(col) == value, F.lit(False))


HOURLY_KEY = ["hour", "tenant_id", "server_id", "tool_name"]


def tool_call_hourly(calls: DataFrame) -> DataFrame:
    """Hourly calls per tenant, server and tool, by outcome."""
    return (calls.groupBy(utc_hour(F.col("occurred_at")).alias("hour"), "tenant_id", "server_id", "tool_name")
            .agg(F.count(F.lit(1)).alias("calls"),
                 *[F.count_if(_is("outcome", o)).alias(o) for o in OUTCOMES],
                 F.count_if(_is("observed_by", BOTH)).alias("both"),
                 F.count("duration_ms").alias("duration_rows"),
                 F.coalesce(F.sum(F.coalesce(F.col("duration_ms").cast("bigint"), F.lit(0))), F.lit(0))
                  .cast("bigint").alias("duration_ms_sum"),
                 F.coalesce(F.sum(F.coalesce(F.col("result_bytes"), F.lit(0))), F.lit(0))
                  .cast("bigint").alias("result_bytes_sum")))


def refresh_start(as_of: dt.datetime | int, lookback_hours: int = ROLLUP_LOOKBACK_HOURS) -> Column:
    """``as_of - lookback`` floored to the UTC hour; ``as_of`` is a datetime or epoch microseconds."""
    at = F.timestamp_micros(F.lit(as_of)) if isinstance(as_of, int) else F.lit(as_of)
    return utc_hour(at - F.make_dt_interval(hours=F.lit(lookback_hours)))


def observer_coverage(calls: DataFrame) -> DataFrame:
    """Per tenant: calls seen by both observers, the proxy only or the gateway only."""
    return (calls.groupBy("tenant_id")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(_is("observed_by", BOTH)).alias("both"),
                 F.count_if(_is("observed_by", "proxy")).alias("proxy_only"),
                 F.count_if(_is("observed_by", "gateway")).alias("gateway_only"))
            .withColumn("both_share", F.col("both") / F.col("calls")))


def findings_by_category(calls: DataFrame) -> DataFrame:
    """Sensitive-content findings per tenant and category, each call counted once."""
    return (calls.select("tenant_id", F.explode(whole_number_members(F.col("findings"))).alias("category", "n"))
            .groupBy("tenant_id", "category")
            .agg(F.sum("n").alias("findings"), F.count(F.lit(1)).alias("calls")))


def tool_failure_rates(calls: DataFrame) -> DataFrame:
    """How often each server's tools fail, are blocked or give no result."""
    return (calls.groupBy("server_id", "tool_name")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(F.coalesce(F.col("outcome").isin(*FAILURE_OUTCOMES), F.lit(False))).alias("failures"),
                 F.count_if(_is("outcome", "blocked")).alias("blocked"),
                 F.count_if(_is("outcome", "no_result")).alias("no_result"))
            .withColumn("failure_rate", F.col("failures") / F.col("calls")))


def tool_duration_percentiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile tool execution time per server and tool."""
    q = F.percentile_approx("duration_ms", [0.5, 0.95], accuracy)
    return (calls.filter(F.col("duration_ms").isNotNull())
            .groupBy("server_id", "tool_name")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("server_id", "tool_name", "n", F.col("q")[0].cast("int").alias("p50_ms"),
                    F.col("q")[1].cast("int").alias("p95_ms")))


def top_tools(calls: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most called tools of each tenant, ties by name."""
    counts = calls.groupBy("tenant_id", "tool_name").agg(F.count(F.lit(1)).alias("calls"))
    w = Window.partitionBy("tenant_id").orderBy(F.col("calls").desc(), F.col("tool_name").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("tenant_id", "rank", "tool_name", "calls"))


def result_reduction(calls: DataFrame) -> DataFrame:
    """Per server, how much the proxy shrank tool results."""
    return (calls.filter(F.col("result_bytes").isNotNull() & F.col("reduced_bytes").isNotNull())
            .groupBy("server_id")
            .agg(F.count(F.lit(1)).alias("calls"), F.sum("result_bytes").alias("result_bytes"),
                 F.sum("reduced_bytes").alias("reduced_bytes"))
            .withColumn("saved_share", F.lit(1.0) - F.try_divide(F.col("reduced_bytes"), F.col("result_bytes"))))


def scan_skip_rate(calls: DataFrame) -> DataFrame:
    """Per tenant and server, the share of results that skipped the content scan."""
    return (calls.filter(F.col("scan_skipped").isNotNull())
            .groupBy("tenant_id", "server_id")
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("scan_skipped")).alias("skipped"))
            .withColumn("rate", F.col("skipped") / F.col("calls")))


def unattributed_calls(calls: DataFrame, tenant: str = UNATTRIBUTED_TENANT) -> DataFrame:
    """Calls made through the proxy without a valid token, per server and tool."""
    return (calls.filter(F.col("tenant_id") == tenant)
            .groupBy("server_id", "tool_name")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(~_is("outcome", "ok")).alias("failures"),
                 F.countDistinct("user_id").alias("users"),
                 F.min("occurred_at").alias("first_at"), F.max("occurred_at").alias("last_at")))


def reused_call_ids(calls: DataFrame) -> DataFrame:
    """Call ids reused within a tenant: more than one proxy-side or gateway-side event."""
    obs = F.col("observed_by")
    proxy_id = F.when(obs.isin("proxy", BOTH), F.col("event_id"))
    gateway_id = F.when(obs.isin("gateway", BOTH), F.col("gateway_event_id"))
    return (calls.filter(F.col("tool_call_id").isNotNull())
            .groupBy("tenant_id", "tool_call_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct(proxy_id).alias("proxy_events"),
                 F.countDistinct(gateway_id).alias("gateway_events"),
                 F.min("occurred_at").alias("first_at"), F.max("occurred_at").alias("last_at"))
            .filter((F.col("proxy_events") > 1) | (F.col("gateway_events") > 1)))


def split_calls(calls: DataFrame) -> DataFrame:
    """Calls stored as one proxy row and one gateway row that never merged."""
    g = (calls.filter(F.col("tool_call_id").isNotNull())
         .groupBy("tenant_id", "tool_call_id")
         .agg(F.count_if(_is("observed_by", "proxy")).alias("_p"),
              F.count_if(_is("observed_by", "gateway")).alias("_g"),
              F.count_if(_is("observed_by", BOTH)).alias("_b"),
              F.max(F.when(_is("observed_by", "proxy"), F.struct("event_id", "occurred_at"))).alias("_pr"),
              F.max(F.when(_is("observed_by", "gateway"), F.struct("event_id", "occurred_at"))).alias("_gr")))
    return (g.filter((F.col("_p") == 1) & (F.col("_g") == 1) & (F.col("_b") == 0))
            .select("tenant_id", "tool_call_id",
                    F.col("_pr.event_id").alias("proxy_event_id"),
                    F.col("_gr.event_id").alias("gateway_event_id"),
                    F.col("_pr.occurred_at").alias("proxy_at"),
                    F.col("_gr.occurred_at").alias("gateway_at"),
                    seconds_between(F.col("_gr.occurred_at"), F.col("_pr.occurred_at")).alias("gap_s")))


def flow_tool_sequence(calls: DataFrame) -> DataFrame:
    """The ordered tools each agent flow called (the list is the report, one per flow)."""
    g = (calls.filter(F.col("flow_id").isNotNull())
         .groupBy("tenant_id", "flow_id")
         .agg(F.array_sort(F.collect_list(F.struct("occurred_at", "event_id", "tool_name"))).alias("_seq"),
              F.count(F.lit(1)).alias("calls"),
              F.countDistinct("tool_name").alias("distinct_tools"),
              F.min("occurred_at").alias("first_at"), F.max("occurred_at").alias("last_at")))
    return g.select("tenant_id", "flow_id", F.transform("_seq", lambda s: s["tool_name"]).alias("tools"),
                    "calls", "distinct_tools", "first_at", "last_at")


def tenant_daily_usage(metrics: DataFrame, calls: DataFrame) -> DataFrame:
    """Per tenant and day: LLM requests, tokens and cost next to tool calls and failures."""
    llm = (metrics.groupBy("tenant_id", utc_date(F.col("time")).alias("event_date"))
           .agg(F.count(F.lit(1)).alias("requests"),
                F.sum(F.coalesce(F.col("total_tokens"), F.lit(0))).cast("bigint").alias("total_tokens"),
                F.sum(F.coalesce(effective_cost_col(), F.lit(0.0))).alias("effective_cost_usd")))
    tools = (calls.groupBy("tenant_id", utc_date(F.col("occurred_at")).alias("event_date"))
             .agg(F.count(F.lit(1)).alias("tool_calls"),
                  F.count_if(~_is("outcome", "ok")).alias("tool_failures")))
    j = llm.join(tools, ["tenant_id", "event_date"], "full_outer")
    return j.select("tenant_id", "event_date",
                    F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                    F.coalesce("total_tokens", F.lit(0)).cast("bigint").alias("total_tokens"),
                    F.coalesce("effective_cost_usd", F.lit(0.0)).alias("effective_cost_usd"),
                    F.coalesce("tool_calls", F.lit(0)).cast("bigint").alias("tool_calls"),
                    F.coalesce("tool_failures", F.lit(0)).cast("bigint").alias("tool_failures"))


def token_usage(metrics: DataFrame, calls: DataFrame) -> DataFrame:
    """Per API token: requests, tokens, cost and tool calls, owners seen, first and last use.

    Both sides are stacked and aggregated once, so owners are counted
    distinct across them without a join.
    """
    llm = metrics.filter(F.col("token_id").isNotNull()).select(
        "tenant_id", "token_id", F.lit(1).alias("_r"), F.lit(0).alias("_c"),
        F.coalesce(F.col("total_tokens").cast("bigint"), F.lit(0).cast("bigint")).alias("_tok"),
        F.coalesce(effective_cost_col(), F.lit(0.0)).alias("_usd"),
        "owner_sub", F.col("time").alias("_t"))
    tools = calls.filter(F.col("token_id").isNotNull()).select(
        "tenant_id", "token_id", F.lit(0).alias("_r"), F.lit(1).alias("_c"),
        F.lit(0).cast("bigint").alias("_tok"), F.lit(0.0).alias("_usd"),
        "owner_sub", F.col("occurred_at").alias("_t"))
    return (llm.unionByName(tools).groupBy("tenant_id", "token_id")
            .agg(F.sum("_r").cast("bigint").alias("requests"),
                 F.sum("_tok").cast("bigint").alias("total_tokens"),
                 F.sum("_usd").alias("effective_cost_usd"),
                 F.sum("_c").cast("bigint").alias("tool_calls"),
                 F.countDistinct("owner_sub").alias("owners"),
                 F.min("_t").alias("first_seen"), F.max("_t").alias("last_seen")))


def never_called(catalogue: DataFrame, calls: DataFrame) -> DataFrame:
    """Tools offered by a server or to a tenant that no call used, with how long and large."""
    # A call uses the tool of its server and of its tenant; each offer looks up the one that it was made by.
    proxy = F.col("observed_by") == "proxy"
    owners = F.array(F.struct(F.lit(True).alias("by_server"), F.col("server_id").alias("owner")),
                     F.struct(F.lit(False).alias("by_server"), F.col("tenant_id").alias("owner")))
    used = (calls.select("tool_name", F.explode(owners).alias("of")).select("tool_name", "of.*")
            .filter(F.col("owner").isNotNull()).distinct())
    offers = (catalogue.filter(F.col("observed_by").isin(*OBSERVERS))
              .withColumns({"server_id": F.when(proxy, F.col("server_id")), "tenant_id": F.when(~proxy, F.col("tenant_id"))})
              .withColumns({"by_server": proxy, "owner": F.coalesce("server_id", "tenant_id")})
              .join(used, ["by_server", "owner", "tool_name"], "left_anti"))
    return (offers.groupBy("observed_by", "server_id", "tenant_id", "tool_name")
            .agg(F.countDistinct("snapshot_at").alias("hours_offered"),
                 F.min("snapshot_at").alias("first_offered"),
                 F.max("snapshot_at").alias("last_offered"),
                 F.max(F.struct("snapshot_at", "schema_bytes")).alias("_last"))
            .select("observed_by", "server_id", "tenant_id", "tool_name", "hours_offered",
                    "first_offered", "last_offered", F.col("_last.schema_bytes").alias("latest_schema_bytes")))


def tool_offer_usage(catalogue: DataFrame, calls: DataFrame) -> DataFrame:
    """Per proxy server and tool: hours offered against calls made."""
    offered = (catalogue.filter(F.col("observed_by") == "proxy")
               .groupBy("server_id", "tool_name").agg(F.countDistinct("snapshot_at").alias("hours_offered")))
    used = (calls.filter(F.col("observed_by").isin("proxy", BOTH) & F.col("server_id").isNotNull())
            .groupBy("server_id", "tool_name").agg(F.count(F.lit(1)).alias("calls")))
    return (offered.join(used, ["server_id", "tool_name"], "left")
            .select("server_id", "tool_name", "hours_offered",
                    F.coalesce(F.col("calls"), F.lit(0)).cast("bigint").alias("calls"))
            .withColumn("calls_per_hour", F.col("calls") / F.col("hours_offered")))


def toolset_size(catalogue: DataFrame) -> DataFrame:
    """Per observer, server or tenant and hour: tools offered and their summed schema size."""
    return (catalogue.groupBy("observed_by", "server_id", "tenant_id", "snapshot_at")
            .agg(F.count(F.lit(1)).alias("tools"), F.count("schema_bytes").alias("sized_tools"),
                 F.coalesce(F.sum("schema_bytes"), F.lit(0)).cast("bigint").alias("schema_bytes_total")))


def catalogue_changes(catalogue: DataFrame) -> DataFrame:
    """Tools added to or removed from each server's toolset between consecutive snapshot hours."""
    sets = (catalogue.filter(F.col("observed_by") == "proxy")
            .groupBy("server_id", "snapshot_at")
            .agg(F.array_sort(F.collect_set("tool_name")).alias("toolset")))
    w = Window.partitionBy("server_id").orderBy("snapshot_at")
    prev = (sets.withColumn("previous_at", F.lag("snapshot_at").over(w))
            .withColumn("_prev", F.lag("toolset").over(w))
            .filter(F.col("previous_at").isNotNull()))
    out = prev.select("server_id", "snapshot_at", "previous_at",
                      F.array_except("toolset", "_prev").alias("added"),
                      F.array_except("_prev", "toolset").alias("removed"))
    return out.filter((F.size("added") > 0) | (F.size("removed") > 0))


def catalogue_hour_gaps(catalogue: DataFrame) -> DataFrame:
    """Per proxy server, hours between its first and last snapshot without a snapshot."""
    g = (catalogue.filter(F.col("observed_by") == "proxy").groupBy("server_id")
         .agg(F.min("snapshot_at").alias("first_at"), F.max("snapshot_at").alias("last_at"),
              F.countDistinct("snapshot_at").alias("present_hours")))
    hours = (F.floor(F.unix_micros("last_at") / MICROS_PER_HOUR) -
             F.floor(F.unix_micros("first_at") / MICROS_PER_HOUR) + 1).cast("bigint")
    return (g.withColumn("expected_hours", hours)
            .select("server_id", "first_at", "last_at", "expected_hours", "present_hours",
                    (F.col("expected_hours") - F.col("present_hours")).alias("missing_hours")))


def tool_round_trip_overhead(calls: DataFrame) -> DataFrame:
    """Per server and tool, how much longer the gateway waited than the tool ran.

    Over calls carrying both the proxy's execution time and the gateway's round
    trip (merged calls, mostly): the mean of each and of their difference, the
    transport and proxy overhead a tool call pays.
    """
    both = calls.filter(F.col("duration_ms").isNotNull() & F.col("round_trip_ms").isNotNull())
    overhead = F.col("round_trip_ms").cast("bigint") - F.col("duration_ms").cast("bigint")
    return (both.groupBy("server_id", "tool_name")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.avg("duration_ms").alias("mean_duration_ms"),
                 F.avg("round_trip_ms").alias("mean_round_trip_ms"),
                 F.avg(overhead).alias("mean_overhead_ms"),
                 F.max(overhead).alias("max_overhead_ms")))


def tool_name_map(sightings: DataFrame) -> DataFrame:
    """Which server and tool each gateway tool name stands for, with the calls that show it and their share.

    Evidence is a call id that exactly one proxy event and one gateway event carry; ids that clients
    reuse are left out. ``sightings`` is read several times, so it should be a stored table.
    """
    call = ["tenant_id", "tool_call_id"]
    named = sightings.filter(F.col("tool_call_id").isNotNull())
    # Smallest and greatest event id tell one event from several without gathering the ids of a reused call.
    proxy, gateway = (F.when(_is("observed_by", o), F.col("event_id")) for o in ("proxy", "gateway"))
    seen_by_both = (named.groupBy(*call)
                    .agg((F.min(proxy) == F.max(proxy)).alias("one_proxy"), (F.min(gateway) == F.max(gateway)).alias("one_gateway"))
                    .filter(F.col("one_proxy") & F.col("one_gateway")).select(*call))

    def names(observer: str, *columns: Column | str) -> DataFrame:
        return named.filter(F.col("observed_by") == observer).select(*call, *columns).distinct()
    asked = names("gateway", F.col("tool_name").alias("gateway_tool_name")).join(seen_by_both, call)
    totals = asked.groupBy("gateway_tool_name").agg(F.count(F.lit(1)).alias("named"))
    pairs = (asked.join(names("proxy", "server_id", "tool_name"), call)
             .groupBy("gateway_tool_name", "server_id", "tool_name").agg(F.count(F.lit(1)).alias("calls")))
    return (pairs.join(totals, "gateway_tool_name")
            .select("gateway_tool_name", "server_id", "tool_name", "calls", (F.col("calls") / F.col("named")).alias("share")))
