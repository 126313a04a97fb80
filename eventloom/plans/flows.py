"""Flow topology: each step's depth and root, following parent steps."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.session import checkpoint_root

FLOW_KEY = ["tenant_id", "flow_id"]


def flow_steps(metrics: DataFrame) -> DataFrame:
    """One row per step: its parent is that of the step's earliest row by (time, response_event_id)."""
    return (metrics.filter(F.col("flow_id").isNotNull() & F.col("step_id").isNotNull())
            .groupBy("tenant_id", "flow_id", "step_id")
            .agg(F.min_by("parent_step_id", F.struct("time", "response_event_id")).alias("parent_step_id")))


def flow_step_depth(metrics: DataFrame) -> DataFrame:
    """Depth and root of every flow step by pointer jumping.

    Each round joins the unresolved steps with the current state of their
    ancestor and doubles the distance covered, so ``ceil(log2(n)) + 1`` rounds
    resolve every chain of a flow with ``n`` steps; steps still unresolved
    then lie on or below a cycle and get NULL depth and root. Lineage is cut
    with a reliable checkpoint every round.
    """
    checkpoint_root(metrics.sparkSession)
    steps = flow_steps(metrics)
    # A parent links only to a step of the same tenant and flow.
    targets = steps.select(F.col("tenant_id").alias("_t"), F.col("flow_id").alias("_f"),
                           F.col("step_id").alias("_target"))
    linked = (steps.join(targets, (F.col("tenant_id") == F.col("_t")) & (F.col("flow_id") == F.col("_f")) &
                         (F.col("parent_step_id") == F.col("_target")) & (F.col("parent_step_id") != ""), "left")
              .select(*FLOW_KEY, "step_id", "parent_step_id", "_target"))
    state = linked.select(
        *FLOW_KEY, "step_id", "parent_step_id",
        F.col("_target").alias("anc"),
        F.when(F.col("_target").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.when(F.col("_target").isNull(), F.col("step_id")).alias("root"),
        F.when(F.col("_target").isNull(), F.lit(0)).alias("depth"),
    ).checkpoint()
    largest = state.groupBy(*FLOW_KEY).count().agg(F.max("count")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(largest, 2))) + 1):
        if state.filter(F.col("root").isNull()).limit(1).count() == 0:
            break
        look = state.select(*[F.col(c).alias(f"_l_{c}") for c in [*FLOW_KEY, "step_id", "anc", "dist", "root", "depth"]])
        j = state.join(look, (F.col("tenant_id") == F.col("_l_tenant_id")) & (F.col("flow_id") == F.col("_l_flow_id")) &
                       (F.col("anc") == F.col("_l_step_id")) & F.col("root").isNull(), "left")
        done = F.col("root").isNotNull()
        via = F.col("_l_root").isNotNull()
        state = j.select(
            *FLOW_KEY, "step_id", "parent_step_id",
            F.when(done | via, F.col("anc")).otherwise(F.col("_l_anc")).alias("anc"),
            F.when(done | via, F.col("dist")).otherwise(F.col("dist") + F.col("_l_dist")).alias("dist"),
            F.when(done, F.col("root")).when(via, F.col("_l_root")).alias("root"),
            F.when(done, F.col("depth")).when(via, F.col("dist") + F.col("_l_depth")).alias("depth"),
        ).checkpoint()
    return state.select(*FLOW_KEY, "step_id", "parent_step_id", F.col("depth").cast("int").alias("depth"),
                        F.col("root").alias("root_step_id"))
