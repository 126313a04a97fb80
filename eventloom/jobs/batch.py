"""Batch jobs over a folder of tables; each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds ``gateway_records``, ``activity_records``, ``stored_tool_calls``,
``stored_catalogue`` and ``declared_fields`` as Parquet.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.jobs.context import Loads
from eventloom.jobs.warehouse import Warehouse
from eventloom.operators import tool_calls
from eventloom.plans import activity_reports as ar
from eventloom.plans import bus_audits as ba
from eventloom.plans import combined_reports as cr
from eventloom.plans import flows
from eventloom.plans import ingest
from eventloom.plans import response_reports as rr
from eventloom.plans import tool_call_reports as tr
from eventloom.session import run_folder, staged
from eventloom.sources.tables import Tables

log = logging.getLogger(__name__)

# Loads


def _activity_loaded(spark: SparkSession, root: str) -> Warehouse:
    warehouse = Warehouse(spark, run_folder(spark, "activity-load"))
    warehouse.load_activity(Tables(spark, root).activity_records)
    return warehouse


def _responses_loaded(spark: SparkSession, root: str) -> Warehouse:
    warehouse = Warehouse(spark, run_folder(spark, "response-load"))
    warehouse.load_responses(Tables(spark, root).gateway_records)
    return warehouse


def _tool_calls_loaded(spark: SparkSession, root: str) -> Warehouse:
    warehouse, tables = Warehouse(spark, run_folder(spark, "tool-call-load")), Tables(spark, root)
    warehouse.adopt("tool_calls", tables.stored_tool_calls)
    warehouse.load_tool_calls(tables.gateway_records)
    return warehouse


def ingest_activity(spark: SparkSession, root: str) -> DataFrame:
    """Loads the activity records into a new events table, partitioned by UTC date, and reads it."""
    return _activity_loaded(spark, root).facts["events"].read()


def activity_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The rejects table that the activity load writes beside the events table."""
    return _activity_loaded(spark, root).rejects["activity"].read()


def ingest_responses(spark: SparkSession, root: str) -> DataFrame:
    return _responses_loaded(spark, root).facts["metrics"].read()


def response_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _responses_loaded(spark, root).rejects["response"].read()


def ingest_tool_calls(spark: SparkSession, root: str) -> DataFrame:
    """Merges the gateway records into a copy of the stored tool calls, partitioned by UTC date, and reads it."""
    return _tool_calls_loaded(spark, root).facts["tool_calls"].read()


def tool_call_rejects(spark: SparkSession, root: str) -> DataFrame:
    return _tool_calls_loaded(spark, root).rejects["tool_call"].read()


def tool_call_change_set(spark: SparkSession, root: str) -> DataFrame:
    loads = Loads(spark, root)
    changes = ingest.tool_call_changes(loads.decoded_gateway("tool_call"), loads.tables.stored_tool_calls)
    return ingest.change_rows(changes)


def ingest_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Loads the snapshots into a copy of the stored catalogue, partitioned by UTC date, and reads it."""
    warehouse, tables = Warehouse(spark, run_folder(spark, "catalogue-load")), Tables(spark, root)
    warehouse.adopt("catalogue", tables.stored_catalogue)
    warehouse.load_catalogue(tables.gateway_records)
    return warehouse.facts["catalogue"].read()


def catalogue_new_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows that a catalogue load inserts; logs their number."""
    loads = Loads(spark, root)
    rows = staged(ingest.catalogue_new_rows(loads.decoded_gateway("catalogue"), loads.tables.stored_catalogue), "new-snapshots")
    log.info("catalogue: %d rows inserted", rows.count())
    return rows


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Writes the fact tables, their rejects and the hourly rollups of all records; returns the manifest."""
    warehouse, tables = Warehouse(spark, run_folder(spark, "warehouse")), Tables(spark, root)
    warehouse.adopt("tool_calls", tables.stored_tool_calls)
    warehouse.adopt("catalogue", tables.stored_catalogue)
    warehouse.load_activity(tables.activity_records)
    for load in (warehouse.load_responses, warehouse.load_tool_calls, warehouse.load_catalogue):
        load(tables.gateway_records)
    for name in warehouse.rollups:
        warehouse.roll_up(name)
    return warehouse.manifest()


# Activity reports


def activity_rollup(spark: SparkSession, root: str) -> DataFrame:
    return ar.activity_rollup(Loads(spark, root).events())


def activity_by_framework(spark: SparkSession, root: str) -> DataFrame:
    return ar.activity_by_framework(Loads(spark, root).events())


def activity_distinct_users_approx(spark: SparkSession, root: str) -> DataFrame:
    return ar.activity_distinct_users_approx(Loads(spark, root).events())


def activity_top_users(spark: SparkSession, root: str) -> DataFrame:
    return ar.activity_top_users(Loads(spark, root).events())


# Response reports


def response_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rr.response_rollup(Loads(spark, root).metrics())


def agent_rollup(spark: SparkSession, root: str) -> DataFrame:
    return rr.agent_rollup(Loads(spark, root).metrics())


def flow_rollup(spark: SparkSession, root: str) -> DataFrame:
    loads = Loads(spark, root)
    return rr.flow_rollup(loads.metrics(), loads.tool_calls())


def flow_step_depth(spark: SparkSession, root: str) -> DataFrame:
    return flows.flow_step_depth(Loads(spark, root).metrics())


def experiment_results(spark: SparkSession, root: str) -> DataFrame:
    return rr.experiment_results(Loads(spark, root).metrics())


def workflow_drift_rate(spark: SparkSession, root: str) -> DataFrame:
    return rr.workflow_drift_rate(Loads(spark, root).metrics())


def agent_drift_rate(spark: SparkSession, root: str) -> DataFrame:
    return rr.agent_drift_rate(Loads(spark, root).metrics())


def workflow_confusion(spark: SparkSession, root: str) -> DataFrame:
    return rr.workflow_confusion(Loads(spark, root).metrics())


def projected_savings(spark: SparkSession, root: str) -> DataFrame:
    return rr.projected_savings(Loads(spark, root).metrics())


def projected_savings_raw(spark: SparkSession, root: str) -> DataFrame:
    return rr.projected_savings_raw(Loads(spark, root).metrics())


def effective_cost(spark: SparkSession, root: str) -> DataFrame:
    return rr.effective_cost(Loads(spark, root).metrics())


def error_responses(spark: SparkSession, root: str) -> DataFrame:
    return rr.error_responses(Loads(spark, root).metrics())


def assurance_summary(spark: SparkSession, root: str) -> DataFrame:
    return rr.assurance_summary(Loads(spark, root).metrics())


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return rr.score_histogram(Loads(spark, root).metrics())


def context_efficiency_by_model(spark: SparkSession, root: str) -> DataFrame:
    return rr.context_efficiency_by_model(Loads(spark, root).metrics())


def cost_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return rr.cost_anomalies(Loads(spark, root).metrics())


def tag_findings_by_category(spark: SparkSession, root: str) -> DataFrame:
    return rr.tag_findings_by_category(Loads(spark, root).metrics())


def response_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return rr.response_latency_percentiles(Loads(spark, root).metrics())


def response_id_reuse(spark: SparkSession, root: str) -> DataFrame:
    return rr.response_id_reuse(Loads(spark, root).metrics())


def response_field_coverage(spark: SparkSession, root: str) -> DataFrame:
    return rr.response_field_coverage(Loads(spark, root).metrics())


def cache_cost_audit(spark: SparkSession, root: str) -> DataFrame:
    return rr.cache_cost_audit(Loads(spark, root).metrics())


def peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    return rr.peak_concurrency(Loads(spark, root).metrics())


# Tool-call and catalogue reports


def tool_call_hourly(spark: SparkSession, root: str) -> DataFrame:
    return tr.tool_call_hourly(Loads(spark, root).tool_calls())


def rollup_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stores the hourly rollup of the stored calls, loads the records, and refreshes the rollup's last hours."""
    warehouse, tables = Warehouse(spark, run_folder(spark, "rollup-refresh")), Tables(spark, root)
    warehouse.adopt("tool_calls", tables.stored_tool_calls)
    warehouse.roll_up("tool_call_hourly")
    warehouse.load_tool_calls(tables.gateway_records)
    as_of = tables.gateway_records.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    if as_of is not None:
        warehouse.refresh_tool_calls(int(as_of))
    return warehouse.rollups["tool_call_hourly"].read()


def observer_coverage(spark: SparkSession, root: str) -> DataFrame:
    return tr.observer_coverage(Loads(spark, root).tool_calls())


def findings_by_category(spark: SparkSession, root: str) -> DataFrame:
    return tr.findings_by_category(Loads(spark, root).tool_calls())


def tool_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    return tr.tool_failure_rates(Loads(spark, root).tool_calls())


def tool_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return tr.tool_duration_percentiles(Loads(spark, root).tool_calls())


def top_tools(spark: SparkSession, root: str) -> DataFrame:
    return tr.top_tools(Loads(spark, root).tool_calls())


def result_reduction(spark: SparkSession, root: str) -> DataFrame:
    return tr.result_reduction(Loads(spark, root).tool_calls())


def scan_skip_rate(spark: SparkSession, root: str) -> DataFrame:
    return tr.scan_skip_rate(Loads(spark, root).tool_calls())


def unattributed_calls(spark: SparkSession, root: str) -> DataFrame:
    return tr.unattributed_calls(Loads(spark, root).tool_calls())


def reused_call_ids(spark: SparkSession, root: str) -> DataFrame:
    return tr.reused_call_ids(Loads(spark, root).tool_calls())


def split_calls(spark: SparkSession, root: str) -> DataFrame:
    return tr.split_calls(Loads(spark, root).tool_calls())


def flow_tool_sequence(spark: SparkSession, root: str) -> DataFrame:
    return tr.flow_tool_sequence(Loads(spark, root).tool_calls())


def tool_round_trip_overhead(spark: SparkSession, root: str) -> DataFrame:
    return tr.tool_round_trip_overhead(Loads(spark, root).tool_calls())


def tool_name_map(spark: SparkSession, root: str) -> DataFrame:
    """Server and tool behind each gateway tool name, from the sightings of the gateway records alone."""
    sightings = tool_calls.admitted_rows(Loads(spark, root).decoded_gateway("tool_call"))
    return tr.tool_name_map(staged(sightings.select("tenant_id", "tool_call_id", "observed_by", "event_id",
                                                    "server_id", "tool_name"), "sightings"))


def tenant_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    loads = Loads(spark, root)
    return tr.tenant_daily_usage(loads.metrics(), loads.tool_calls())


def token_usage(spark: SparkSession, root: str) -> DataFrame:
    loads = Loads(spark, root)
    return tr.token_usage(loads.metrics(), loads.tool_calls())


def never_called(spark: SparkSession, root: str) -> DataFrame:
    loads = Loads(spark, root)
    return tr.never_called(loads.catalogue(), loads.tool_calls())


def tool_offer_usage(spark: SparkSession, root: str) -> DataFrame:
    loads = Loads(spark, root)
    return tr.tool_offer_usage(loads.catalogue(), loads.tool_calls())


def toolset_size(spark: SparkSession, root: str) -> DataFrame:
    return tr.toolset_size(Loads(spark, root).catalogue())


def catalogue_changes(spark: SparkSession, root: str) -> DataFrame:
    return tr.catalogue_changes(Loads(spark, root).catalogue())


def catalogue_hour_gaps(spark: SparkSession, root: str) -> DataFrame:
    return tr.catalogue_hour_gaps(Loads(spark, root).catalogue())


# Bus audits


def envelope_census(spark: SparkSession, root: str) -> DataFrame:
    t = Loads(spark, root).tables
    return ba.envelope_census(t.gateway_records, t.activity_records)


def gateway_unroutable(spark: SparkSession, root: str) -> DataFrame:
    return ba.gateway_unroutable(Loads(spark, root).tables.gateway_records)


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    t = Loads(spark, root).tables
    return ba.redelivery_report(t.gateway_records, t.activity_records)


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    loads = Loads(spark, root)
    return ba.late_rows_report(ba.lateness_rows(loads.tables.activity_records, loads.tables.gateway_records))


def ingest_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    loads = Loads(spark, root)
    return ba.ingest_lag_percentiles(ba.lateness_rows(loads.tables.activity_records, loads.tables.gateway_records))


def payload_drift_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Loads(spark, root).tables
    return ba.payload_drift_audit(t.activity_records, t.gateway_records, t.declared_fields)


# Reports over several event streams


def metrics_raw_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The stored metrics table with columns added since it was written, filled from each row's raw JSON."""
    return rr.raw_backfill(Loads(spark, root).tables.stored_metrics)


def metrics_replay_diff(spark: SparkSession, root: str) -> DataFrame:
    """Replays the stored responses and counts what would change; writes each differing value and logs where."""
    stored = Tables(spark, root).stored_metrics
    path = f"{run_folder(spark, 'metrics-replay')}/differences"
    rr.replay_differences(stored).write.parquet(path)
    log.info("metrics replay: differing values are in %s", path)
    return rr.replay_summary(spark.read.parquet(path), stored.count())


def flow_timeline(spark: SparkSession, root: str) -> DataFrame:
    loads = Loads(spark, root)
    return cr.flow_timeline(loads.metrics(), loads.tool_calls())


def user_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    loads = Loads(spark, root)
    return cr.user_audit_trail(loads.events(), loads.metrics(), loads.tool_calls())


def unanswered_requests(spark: SparkSession, root: str) -> DataFrame:
    return cr.unanswered_requests(Loads(spark, root).tables.gateway_records)


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Fates of all bus records per load and day; logs how many each load dropped."""
    tables = Loads(spark, root).tables
    report = cr.load_reconciliation(tables.activity_records, tables.gateway_records)
    days = report.collect()
    for load in sorted({d["load"] for d in days}):
        log.info("%s: %d records dropped", load, sum(d["rejected"] for d in days if d["load"] == load))
    return spark.createDataFrame(days, report.schema)
