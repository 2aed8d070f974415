"""Merkle manifests of datasets: one digest that stands for all rows, and for
each row a proof that it is among them.

Every node is a row that knows its place on its level, and so the places of
its siblings. A level joins its nodes with themselves at those places; the
first of each group of siblings then emits their parent. Proofs are handed
down from the root, level by level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationpulse.llm.numbering import numbered
from stationpulse.llm.storage import stored

#: Levels that are joined in one plan.
PLAN_LEVELS = 5
_PROOF = "array<struct<before: binary, after: binary>>"


def _no_digest() -> Column:
    return F.lit(bytearray())


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values: each as its length in bytes, a colon and its
    text, or ``-`` if null, so that different rows never read alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def joint_digest(digests: Column) -> Column:
    """SHA-256 of digests that stand one after another, written in hexadecimal."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of a proof."""
    return F.aggregate(proof, leaf, lambda node, level: joint_digest(F.concat(level["before"], node, level["after"])))


def siblings(proof: Column) -> Column:
    """All digests of a proof, from the leaf's level to the root's, left to right."""
    return F.aggregate(proof, _no_digest(), lambda digests, level: F.concat(digests, level["before"], level["after"]))


def manifest(leaves: DataFrame, group: str, order: str, children: int = 2) -> DataFrame:
    """Builds a tree over each group of leaves, and one over the groups' roots.

    ``leaves`` holds a binary ``leaf`` and the columns that ``group`` and ``order``
    name. A group's leaves stand in ascending order (null first, ties by
    ``leaf``), and so do the groups. On each level every ``children`` nodes in a
    row get a parent, the last one maybe of fewer, until one node is left.

    Keeps all columns and adds ``subroot`` (the group's root), ``root`` and
    ``proof``: for each level from the leaf up to the root the siblings ``before``
    and ``after`` the node. Repeated rows are leaves of their own. An empty table
    has an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = stored(numbered(leaves.select(tree.alias("tree"), F.col(order).alias("key"), "leaf", F.struct("*").alias("row")),
                           ["tree"], ["key", "leaf"]), "manifest")
    levels = _levels(rows.withColumnRenamed("leaf", "digest"), children)

    groups = stored(numbered(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"),
                             ["tree"], ["key"]), "manifest")
    upper = _levels(groups, children)
    end = upper[-1].select("tree", F.struct(F.col("digest").alias("root")).alias("roots"), F.array().cast(_PROOF).alias("proof"))
    tops = groups.join(_proofs(upper, end, children), ["tree", "place"]).select(
        F.col("key").alias("tree"), F.struct(F.col("digest").alias("subroot"), "roots.root").alias("roots"), "proof")
    return (rows.join(_proofs(levels, tops, children), ["tree", "place"])
            .select("row.*", "roots.subroot", "roots.root", "proof"))


def _levels(nodes: DataFrame, children: int) -> list[DataFrame]:
    """The nodes of every level with their siblings, from the leaves up to where
    every tree has one node. That of a smaller tree stays as it is until then."""
    nodes = nodes.select("tree", "place", "size", "digest")
    widest, levels = nodes.agg(F.max("size")).first()[0] or 0, []
    while True:
        levels.append(stored(_with_siblings(nodes, children), "manifest"))
        if widest <= 1:
            return levels
        widest = -(-widest // children)
        parent = F.when(F.col("size") > 1, joint_digest(F.concat("digest", "after"))).otherwise(F.col("digest"))
        nodes = levels[-1].where(F.col("place") % children == 0).select(
            "tree", _above(F.col("place"), children), F.ceil(F.col("size") / children).alias("size"), parent.alias("digest"))


def _above(place: Column, children: int) -> Column:
    return F.floor(place / children).alias("place")


def _with_siblings(nodes: DataFrame, children: int) -> DataFrame:
    """Joins each node with the others of its group, by their places."""
    slot, joined, nothing = F.col("place") % children, nodes, _no_digest()
    before, after = [nothing], [nothing]
    for shift in range(1, children):
        # With two children this is the place with its last bit flipped.
        at = F.col("place") - slot + (slot + shift) % children
        other = nodes.select("tree", F.col("place").alias("at"), F.col("digest").alias(f"shifted_{shift}"))
        joined = joined.withColumn("at", at).join(other, ["tree", "at"], "left").drop("at")
        digest = F.coalesce(f"shifted_{shift}", nothing)
        before.append(F.when(slot + shift >= children, digest).otherwise(nothing))
        after.append(F.when(slot + shift < children, digest).otherwise(nothing))
    return joined.select("tree", "place", "size", "digest", F.concat(*before).alias("before"), F.concat(*after).alias("after"))


def _proofs(levels: list[DataFrame], roots: DataFrame, children: int) -> DataFrame:
    """Hands the ``roots`` and ``proof`` of each tree's root down to its leaves."""
    above = levels[-1].join(roots, "tree").select("tree", "place", "roots", "proof")
    for k, level in reversed(list(enumerate(levels[:-1]))):
        parents = above.select("tree", F.col("place").alias("parent"), "roots", "proof")
        proof = F.when(F.col("size") > 1, F.concat(F.array(F.struct("before", "after")), "proof")).otherwise(F.col("proof"))
        above = (level.withColumn("parent", _above(F.col("place"), children)).join(parents, ["tree", "parent"])
                 .select("tree", "place", "roots", proof.alias("proof")))
        if k % PLAN_LEVELS == PLAN_LEVELS - 1:
            above = stored(above, "manifest")
    return above
