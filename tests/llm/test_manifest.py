import hashlib

import pytest
from pyspark.sql import functions as F

from stationpulse.llm.manifest import folded, joint_digest, manifest, row_digest, siblings


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digest(*values):
    return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes, children):
    """The root of a list of digests, and each one's siblings from the bottom up."""
    proofs, owned = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[a:a + children] for a in range(0, len(nodes), children)]
        for a, run in enumerate(runs):
            for k in range(len(run)):
                for i in owned[a * children + k]:
                    proofs[i] += run[:k] + run[k + 1:]
        owned = [sum(owned[a:a + children], []) for a in range(0, len(nodes), children)]
        nodes = [sha256("".join(run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("children", [2, 3])
def test_equals_trees_built_in_memory(spark, children):
    groups = {None: 1, "": 2, "de": 7, "en": 12, "é": 1}
    rows = [(10 * i + k % 3, group, f"text {i} {k}") for i, (group, n) in enumerate(groups.items()) for k in range(n)]
    leaves = spark.createDataFrame(rows, "id long, tree string, root string").repartition(5).withColumn("leaf", row_digest("id", "tree", "root"))
    made = manifest(leaves.withColumnRenamed("root", "text"), "tree", "id", children)
    found = made.select("id", "text", F.hex("leaf"), F.hex("subroot"), F.hex("root"), F.hex(joint_digest(siblings(F.col("proof")))),
                        folded(F.col("leaf"), F.col("proof")) == F.col("root"), folded(F.col("subroot"), F.col("proof")) == F.col("root")).collect()

    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: sorted((i, digest(i, t, text), text) for i, t, text in rows if t == g) for g in names}
    trees = {g: tree([leaf for _, leaf, _ in own[g]], children) for g in names}
    root, upper = tree([trees[g][0] for g in names], children)
    expected = [(i, text, leaf, trees[g][0], root, sha256("".join(below + above)), True)
                for g, above in zip(names, upper) for (i, leaf, text), below in zip(own[g], trees[g][1])]
    assert sorted((i, text, *(v.lower() for v in digests), fits) for i, text, *digests, fits, _ in found) == sorted(expected)
    assert not all(row[-1] for row in found)


def test_repeated_rows_are_leaves_and_rows_differ_by_nulls(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (None, "-")], "id long, text string").withColumn("leaf", row_digest("id", "text"))
    made = manifest(rows, "text", "id").where(folded(F.col("leaf"), F.col("proof")) == F.col("root"))
    assert made.count() == 4 and made.select("leaf").distinct().count() == 3


def test_no_rows(spark):
    leaves = spark.createDataFrame([], "id long, lang string").withColumn("leaf", row_digest("id"))
    assert manifest(leaves, "lang", "id").collect() == []
