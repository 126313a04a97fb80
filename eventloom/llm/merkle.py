"""Merkle trees over table rows: one digest vouches for a whole dataset, and any row can be checked against it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.storage import stored

_STEPS = "array<struct<before:string,after:string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values in lower-case hex.

    Each value is written as its UTF-8 byte count, a colon and its text, a null as ``-``, so
    different rows never give the same input.
    """
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to over the siblings of its proof."""
    return F.aggregate(steps, leaf, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each row's ``place`` in its ``tree``, from 0, and the tree's ``size``.

    Spark sorts the rows by range over all tasks; a row's place is its distance from the first row
    of its tree in the same task plus the rows of the tree in earlier tasks.
    """
    keys = ["tree", *order]
    ordered = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                     .withColumn("at", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("at", 33)
    parts = ordered.groupBy(F.col("tree").alias("of"), task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    of = Window.partitionBy("of")
    parts = parts.select("of", "task", F.sum("n").over(of).alias("size"),
                         (F.col("first") + F.col("n") - F.sum("n").over(of.orderBy("task"))).alias("start"))
    return (ordered.join(parts, (F.col("tree") == F.col("of")) & (task == F.col("task")))
            .withColumn("place", F.col("at") - F.col("start")).drop("of", "task", "start", "at"))


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Adds the joined digests of the siblings ``before`` and ``after`` each node.

    A node finds each sibling by an equijoin on the place computed for it: its own, shifted by 1 to
    ``fanout`` - 1 slots around the run (for two children, the place with its last bit flipped).
    """
    place, shift = F.col("place"), F.explode(F.sequence(F.lit(1), F.lit(fanout - 1)))
    sibling = place - place % fanout + (place + F.col("shift")) % fanout
    wanted = nodes.select("tree", "place", shift.alias("shift")).select("tree", "place", sibling.alias("sibling"))
    others = nodes.select(F.col("tree").alias("of"), F.col("place").alias("at"), F.col("digest").alias("other"))
    found = (wanted.join(others, (F.col("tree") == F.col("of")) & (F.col("sibling") == F.col("at")))
             .groupBy("tree", "place").agg(F.sort_array(F.collect_list(F.struct("sibling", "other"))).alias("siblings")))

    def joined(side) -> Column:
        kept = F.filter("siblings", lambda s: side(s["sibling"]))
        return F.coalesce(F.array_join(F.transform(kept, lambda s: s["other"]), ""), F.lit(""))

    return (nodes.join(found, ["tree", "place"], "left")
            .withColumns({"before": joined(lambda s: s < place), "after": joined(lambda s: s > place)}).drop("siblings"))


def _proved(nodes: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """The nodes with the ``steps`` from each to its tree's root, and the roots (``tree``, ``root``)."""
    largest, levels, roots = nodes.agg(F.max("size")).first()[0] or 1, [], []
    level = nodes
    while largest > 1:
        roots.append(level.filter("size = 1"))
        level = stored(_with_siblings(level.filter("size > 1"), fanout), "level")
        levels.append(level)
        level = level.filter(F.col("place") % fanout == 0).select(
            "tree", F.floor(F.col("place") / fanout).alias("place"), F.ceil(F.col("size") / fanout).alias("size"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"))
        largest = -(-largest // fanout)
    roots.append(level)
    above = None
    for level in reversed(levels):
        own = F.array(F.struct("before", "after")).cast(_STEPS)
        if above is not None:
            upper = above.select(F.col("tree").alias("of"), F.col("place").alias("parent"), F.col("steps").alias("upper"))
            level = level.join(upper, (F.col("tree") == F.col("of")) & (F.floor(F.col("place") / fanout) == F.col("parent")), "left")
            own = F.concat(own, F.coalesce("upper", F.array().cast(_STEPS)))
        above = level.withColumn("steps", own).drop("before", "after", "of", "parent", "upper")
    alone = nodes.filter("size = 1").withColumn("steps", F.array().cast(_STEPS))
    tops = roots[0].select("tree", F.col("digest").alias("root"))
    for more in roots[1:]:
        tops = tops.unionByName(more.select("tree", F.col("digest").alias("root")))
    return (alone if above is None else above.unionByName(alone)), tops


def inclusion_proofs(leaves: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = 8) -> DataFrame:
    """Builds a Merkle tree per value of ``group`` and one over their roots, and proves each row's place in them.

    Within a group the leaves, digests in the column ``leaf``, ascend by ``order`` (nulls first, ties by
    digest). While a tree has several nodes, every ``fanout`` consecutive ones become the SHA-256 of their
    joined digests, also a last run that is shorter; a lone leaf is its own root. The groups' roots,
    ascending by group (null first, by UTF-8 bytes), are joined in the same way.

    Returns the columns of ``leaves`` (those with the names of the new ones are replaced) and ``subroot``, the
    group's root, ``root``, and ``steps``, the siblings ``before`` and ``after`` the row's node on each
    level: what ``folded`` needs to lead the leaf to the root. One row per row, also for repeated ones;
    an empty table gives no rows.
    """
    columns = [c for c in leaves.columns if c not in ("subroot", "root", "steps")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    # Rows that tie in everything are told apart by a number, so that a group of copies spreads over tasks.
    rows = stored(leaves.select(tree.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"),
                                F.struct(*(leaves[c] for c in columns)).alias("row"), F.monotonically_increasing_id().alias("number")), "leaves")
    nodes, subroots = _proved(_placed(rows, ["order", "digest", "number"]).drop("order", "number"), fanout)
    groups = stored(subroots, "subroots").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("digest"))
    groups, root = _proved(_placed(groups, ["group"]), fanout)
    groups = groups.join(root, "tree").select("group", F.col("digest").alias("subroot"), "root", F.col("steps").alias("rest"))
    return (nodes.join(groups, F.col("tree") == F.col("group"))
            .select("row.*", "subroot", "root", F.concat("steps", "rest").alias("steps")))
