"""Merkle manifests, quality rules and hard negatives against brute force on small tables with odd rows. All rows are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from eventloom.llm.hard_negatives import looked_up, mine_negatives, packed_planes, subset_sums
from eventloom.llm.merkle import folded, inclusion_proofs, proof_digest, row_digest
from eventloom.llm.quality_rules import apply_rules, calibrated

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def rising(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and proofs of a tree, built node by node."""
    proofs, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for steps, i in zip(proofs, at):
            start = i // fanout * fanout
            steps.append(("".join(leaves[start:i]), "".join(leaves[i + 1:start + fanout])))
        leaves = [sha(*leaves[k:k + fanout]) for k in range(0, len(leaves), fanout)]
        at = [i // fanout for i in at]
    return leaves[0], proofs


def test_every_leaf_leads_to_the_root(spark):
    sizes = {None: 1, "": 9, "de": 65, "en": 130, "zz": 8, "é": 2}
    rows = [(i, lang, None if i % 5 == 0 else f"Text {i}", "clash") for i, lang in enumerate(x for x, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, tree string").repartition(5)
    leaves = docs.withColumn("leaf", row_digest([F.col("doc_id"), F.col("text")]))
    for fanout in (2, 8):
        trees = {k: rising([leaf(i, t) for i, x, t, _ in rows if x == k], fanout) for k in sizes}
        root, tops = rising([trees[k][0] for k in sizes], fanout)
        expected = {}
        for top, k in zip(tops, sizes):
            for (i, _, t, _), steps in zip([r for r in rows if r[1] == k], trees[k][1]):
                expected[i] = (leaf(i, t), trees[k][0], root, [*steps, *top])
        got = inclusion_proofs(leaves, "lang", "doc_id", fanout=fanout).select(
            "*", folded(F.col("leaf"), F.col("steps")).alias("again"), folded(F.lit(sha("x")), F.col("steps")).alias("forged"), proof_digest(F.col("steps")).alias("proof")).collect()
        assert {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(s) for s in r.steps]) for r in got} == expected and len(got) == len(rows)
        assert all(r.again == root != r.forged and r.tree == "clash" for r in got)
        assert all(r.proof == sha(*(x for s in r.steps for x in s)) for r in got)


def test_manifest_of_repeated_rows_and_of_none(spark):
    leaves = spark.createDataFrame([(None, "en", "a" * 64)] * 20 + [(1, "en", "b" * 64)], "doc_id long, lang string, leaf string")
    got = inclusion_proofs(leaves, "lang", "doc_id").collect()
    assert len(got) == 21 and {r.root for r in got} == {rising(["a" * 64] * 20 + ["b" * 64], 8)[0]}
    assert inclusion_proofs(leaves.limit(0), "lang", "doc_id").count() == 0


def test_rules_count_repetition_and_keep_good_texts(spark):
    draw = random.Random(2)
    common = ["river", "stone", "walks", "élan", "of", "the", "green,", "door", "while", "night", "lamp", "garden"]

    def good(n: int) -> str:
        return " ".join(draw.choice(common) + draw.choice(["", "s", "ly", "ed"]) for _ in range(n))

    def bad(n: int) -> str:
        return " ".join("".join(draw.choices("XQZ#%0189", k=7)) for _ in range(n))

    odd = [None, "", " \n\t\n", "a\nb\na\n a\r\n a\r\n\nx", "one two three one two three", "é " * 70, "# <b>|$\n" * 3, "x" * 9000]
    rows = [(i, t, "clash") for i, t in enumerate(odd)] + [(100 + i, (good if i % 3 else bad)(draw.randint(20, 120)), "clash") for i in range(400)]
    labels = spark.createDataFrame([(100 + i, int(i % 3 > 0)) for i in range(0, 400, 2)] + [(0, None), (None, 1)], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string").repartition(3)
    got = {r.doc_id: r for r in apply_rules(docs, labels, rounds=3, tasks=2).collect()}
    for i, t, _ in rows:
        found, seen, again, repeated = WORD.findall(t or ""), set(), 0, set()
        triples = Counter(zip(found, found[1:], found[2:]))
        for k, x in enumerate(zip(found, found[1:], found[2:])):
            repeated |= {k, k + 1, k + 2} if triples[x] > 1 else set()
        for line in (t or "").split("\n"):
            again += bool(WORD.search(line)) and line in seen
            seen.add(line)
        failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
        assert tuple(got[i])[:7] == (i, len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", t or "")), again, len(repeated), failed)
        if i >= 100:
            assert got[i].kept == (not failed and (i - 100) % 3 > 0)
    assert len(got) == len(rows)
    unlabelled = apply_rules(docs, labels.limit(0), rounds=1, tasks=2)
    assert {r.probability for r in unlabelled.collect()} == {0.5} and apply_rules(docs.limit(0), labels, rounds=1, tasks=2).count() == 0


def test_probabilities_follow_the_labels():
    raw = np.random.default_rng(1).normal(0, 3, 20_000)
    label = (np.random.default_rng(2).random(20_000) < 1 / (1 + np.exp(-0.4 * raw - 1))).astype(int)
    slope, shift = calibrated(raw, label)
    assert abs(slope - 0.4) < 0.03 and abs(shift - 1) < 0.06
    parted = calibrated(np.array([-900.0, -800.0, 700.0, 900.0] * 50), np.array([0, 0, 1, 1] * 50))
    assert parted[0] > 0


def test_looked_up_scores_are_inner_products():
    draw = np.random.default_rng(3)
    for size in (0, 1, 8, 13):
        a, c = draw.integers(-300, 300, (5, size)), draw.integers(-512, 512, (40, size))
        assert (looked_up(packed_planes(c, 10), subset_sums(a, np.int64)) == c @ a.T).all()


def test_negatives_within_the_range_of_each_positive(spark):
    draw = random.Random(4)
    vectors = [[draw.gauss(0, 0.2) for _ in range(12)] for _ in range(120)]
    vectors += [vectors[0], vectors[0], None, [None] * 12, [math.nan] * 12, [math.inf] * 12, [0.5] * 3, [0.0] * 12, [0.4] * 3, [0.1] * 3]
    rows = [(i, v, None if i == 17 else i % 3, "clash") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score string").repartition(4)
    usable = [(i, [math.floor(256 * x) for x in v], k) for i, v, k, _ in rows if v and k is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected = set()
    for a, v, k in (r for r in usable if r[0] % 4 == 0):
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, w, other in usable if i != a and len(w) == len(v))
        for p, positive, _ in [r for r in ranked if r[2] == k][:5]:
            fit = [(n, i) for n, i, other in ranked if other != k and 30 * -p <= 100 * -n <= 90 * -p][:10]
            expected |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit, 1)}
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    for held in (1 << 20, 100):
        got = mine_negatives(table, F.col("vec_id") % 4 == 0, held=held).select(columns).collect()
        assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 50
    assert mine_negatives(table.limit(0), F.lit(True)).count() == 0
