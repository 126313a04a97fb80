"""Reference SQL (DuckDB dialect) stating what the loads and reports return.

Each ``.sql`` file here computes one relation over the input tables
(``gateway_records``, ``activity_records``, ``stored_tool_calls``,
``stored_catalogue``, ``declared_fields``) or over relations named in
``RELATIONS``. ``reference_sql(name)`` inlines every relation a query uses as a
common table expression, giving one self-contained statement. The tests run
these statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

# relation -> the relations its SQL reads (besides the input tables)
RELATIONS: dict[str, tuple[str, ...]] = {
    "activity_loaded": (),
    "events": ("activity_loaded",),
    "metrics_loaded": (),
    "metrics": ("metrics_loaded",),
    "sightings_loaded": (),
    "sightings": ("sightings_loaded",),
    "snapshots": (),
    "catalogue_new_rows": ("snapshots",),
    "catalogue": ("catalogue_new_rows",),
    "tool_call_hourly": ("tool_calls",),
    "lateness": ("activity_loaded", "metrics_loaded", "sightings_loaded"),
}

# Tables that a load made and the statements read as they are.
LOADED = {"tool_calls"}

# relation -> file name, where they differ
FILES = {
    "sightings": "tool_call_sightings",
    "snapshots": "catalogue_snapshots",
    "lateness": "lateness_rows",
}

# query -> (file holding its final SELECT, relations it reads)
QUERIES: dict[str, tuple[str, tuple[str, ...]]] = {
    "ingest_activity": ("", ("events",)),
    "ingest_responses": ("", ("metrics",)),
    "ingest_catalogue": ("", ("catalogue",)),
    "catalogue_new_rows": ("", ("catalogue_new_rows",)),
    "tool_call_change_set": ("tool_call_change_set", ("tool_calls",)),
    "response_rejects": ("response_rejects", ()),
    "tool_call_rejects": ("tool_call_rejects", ()),
    "activity_rollup": ("activity_rollup", ("events",)),
    "activity_by_framework": ("activity_by_framework", ("events",)),
    "activity_top_users": ("activity_top_users", ("events",)),
    "response_rollup": ("response_rollup", ("metrics",)),
    "agent_rollup": ("agent_rollup", ("metrics",)),
    "flow_rollup": ("flow_rollup", ("metrics", "tool_calls")),
    "experiment_results": ("experiment_results", ("metrics",)),
    "workflow_drift_rate": ("workflow_drift_rate", ("metrics",)),
    "agent_drift_rate": ("agent_drift_rate", ("metrics",)),
    "workflow_confusion": ("workflow_confusion", ("metrics",)),
    "projected_savings": ("projected_savings", ("metrics",)),
    "projected_savings_raw": ("projected_savings", ("metrics",)),
    "effective_cost": ("effective_cost", ("metrics",)),
    "error_responses": ("error_responses", ("metrics",)),
    "assurance_summary": ("assurance_summary", ("metrics",)),
    "score_histogram": ("score_histogram", ("metrics",)),
    "context_efficiency_by_model": ("context_efficiency_by_model", ("metrics",)),
    "cost_anomalies": ("cost_anomalies", ("metrics",)),
    "tag_findings_by_category": ("tag_findings_by_category", ("metrics",)),
    "response_id_reuse": ("response_id_reuse", ("metrics",)),
    "response_field_coverage": ("response_field_coverage", ("metrics",)),
    "cache_cost_audit": ("cache_cost_audit", ("metrics",)),
    "peak_concurrency": ("peak_concurrency", ("metrics",)),
    "tool_name_map": ("tool_name_map", ("sightings_loaded",)),
    "tool_call_hourly": ("", ("tool_call_hourly",)),
    "rollup_refresh": ("rollup_refresh", ("tool_call_hourly",)),
    "observer_coverage": ("observer_coverage", ("tool_calls",)),
    "findings_by_category": ("findings_by_category", ("tool_calls",)),
    "tool_failure_rates": ("tool_failure_rates", ("tool_calls",)),
    "top_tools": ("top_tools", ("tool_calls",)),
    "result_reduction": ("result_reduction", ("tool_calls",)),
    "scan_skip_rate": ("scan_skip_rate", ("tool_calls",)),
    "unattributed_calls": ("unattributed_calls", ("tool_calls",)),
    "reused_call_ids": ("reused_call_ids", ("tool_calls",)),
    "split_calls": ("split_calls", ("tool_calls",)),
    "flow_tool_sequence": ("flow_tool_sequence", ("tool_calls",)),
    "tool_round_trip_overhead": ("tool_round_trip_overhead", ("tool_calls",)),
    "tenant_daily_usage": ("tenant_daily_usage", ("metrics", "tool_calls")),
    "token_usage": ("token_usage", ("metrics", "tool_calls")),
    "never_called": ("never_called", ("catalogue", "tool_calls")),
    "tool_offer_usage": ("tool_offer_usage", ("catalogue", "tool_calls")),
    "toolset_size": ("toolset_size", ("catalogue",)),
    "catalogue_changes": ("catalogue_changes", ("catalogue",)),
    "catalogue_hour_gaps": ("catalogue_hour_gaps", ("catalogue",)),
    "envelope_census": ("envelope_census", ()),
    "redelivery_report": ("redelivery_report", ()),
    "late_rows_report": ("late_rows_report", ("lateness",)),
    "payload_drift_audit": ("payload_drift_audit", ()),
}


def _text(file_stem: str) -> str:
    return resources.files(__package__).joinpath(f"{file_stem}.sql").read_text()


def _ordered(names: tuple[str, ...]) -> list[str]:
    out: list[str] = []

    def visit(n: str) -> None:
        if n in LOADED:
            return
        for dep in RELATIONS[n]:
            visit(dep)
        if n not in out:
            out.append(n)

    for n in names:
        visit(n)
    return out


def reference_sql(query: str) -> str:
    """One DuckDB statement computing ``query`` from the input tables."""
    body_file, uses = QUERIES[query]
    body = _text(body_file) if body_file else f"SELECT * FROM {uses[-1]}"
    ctes = [f"{n} AS (\n{_text(FILES.get(n, n)).rstrip()}\n)" for n in _ordered(uses)]
    if not ctes:
        return body
    lines = body.split("\n")
    start = next(i for i, line in enumerate(lines) if line.strip() and not line.startswith("--"))
    code = "\n".join(lines[start:])
    if code.upper().startswith("WITH "):
        # The body's own common table expressions follow the inlined ones.
        return "WITH " + ",\n".join(ctes) + ",\n" + code[len("WITH "):]
    return "WITH " + ",\n".join(ctes) + "\n" + code


def reads_loaded(query: str) -> bool:
    """Whether a query's statement needs a table of ``LOADED`` beside the input tables."""
    waiting = list(QUERIES[query][1])
    while waiting:
        name = waiting.pop()
        if name in LOADED:
            return True
        waiting += RELATIONS[name]
    return False


def all_reference_sql() -> dict[str, str]:
    """The statements that need the input tables alone."""
    return {q: reference_sql(q) for q in QUERIES if not reads_loaded(q)}
