"""A Merkle manifest of a dataset: one root that vouches for every row.

Rows are the leaves of a tree for each group, and the roots of the groups are the leaves of
a last tree.  Every FANOUT neighbouring nodes hash to their parent.  A tree is cut into
blocks of neighbouring leaves.  Blocks hash their own subtree, and then learn all that lies
above it by a butterfly exchange: in each round, FANOUT aligned blocks swap the roots of what
they know and each of them hashes the common ancestor.  After the last round every block holds
the root and its own proof of it, so nothing has to be sent back down.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelytics.llm.batches import fold
from hirelytics.operators.ordinal import with_ordinal
from hirelytics.session import materialize
from hirelytics.sources.tables import read_table

FANOUT = 8
#: Levels of the subtree that a block hashes by itself; it has up to 8^4 = 4096 leaves.
BLOCK_LEVELS = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and the value, or
    a dash for null."""
    return F.sha2(F.concat(*[F.coalesce(
        F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-"))
        for c in columns]), 256)


def _digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(members: DataFrame) -> DataFrame:
    """(tree, member, root, path) for (tree, member, members, node): the nodes 0 to
    ``members`` - 1 of one level of each tree.

    ``path`` leads to the root: for each level, the siblings before and after, joined.  In
    round r, members whose numbers differ only in digit r (to the base FANOUT) swap nodes.
    The last node of a level may stand for fewer members than the others; these then send to
    more partners, so that everyone gets all siblings.
    """
    state = materialize(members.select(
        "tree", "member", "members", "node",
        F.array().cast("array<struct<before:string,after:string>>").alias("path")))
    most = state.agg(F.max("members")).first()[0] or 0
    span = 1
    while span < most:
        # ``span`` members share a node; ``there`` of them exist.
        place = F.col("member") % span
        first = F.col("member") - place
        there = F.least(F.lit(span).cast("long"), F.col("members") - first)
        sent = state.filter(F.col("members") > span).select(
            "*", place.alias("place"), F.floor(F.col("member") / (span * FANOUT)).alias("run"),
            F.explode(F.sequence(place, F.lit(span - 1).cast("long"), there)).alias("partner"))
        swapped = sent.groupBy("tree", "members", "run", "partner").agg(
            F.array_sort(F.collect_list(F.struct("member", "node"))).alias("nodes"),
            F.collect_list(F.when(F.col("place") == F.col("partner"), F.struct("member", "path")))
            .alias("own"))
        node = F.transform("nodes", lambda x: x["node"])
        joined = lambda keep: F.concat_ws("", F.transform(F.filter("nodes", keep), lambda x: x["node"]))
        below, above = F.col("me.member"), F.col("me.member")
        risen = swapped.select("tree", "members", "nodes", F.explode("own").alias("me")).select(
            "tree", below.alias("member"), "members", F.sha2(F.concat_ws("", node), 256).alias("node"),
            F.concat("me.path", F.array(F.struct(
                joined(lambda x: x["member"] < below).alias("before"),
                joined(lambda x: x["member"] > above).alias("after")))).alias("path"))
        state = materialize(risen.unionByName(state.filter(F.col("members") <= span)))
        span *= FANOUT
    return state.select("tree", "member", F.col("node").alias("root"), "path")


def subtree(leaves: list[str], alone: bool, levels: int) -> list[list[str]]:
    """The levels of a block's subtree, leaves first.  A block that is a whole tree ends at
    its root; others always have ``levels`` levels above the leaves."""
    found = [leaves]
    while len(found[-1]) > 1 if alone else len(found) <= levels:
        below = found[-1]
        found.append([_digest(*below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return found


def build_manifest(rows: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Hash (grp, id, leaf, shown) into one tree for each ``grp`` and a tree over these.

    Leaves ascend by id (null first; ties by leaf), and groups by name (null first, then by
    UTF-8 bytes).  ``shown`` is a digest that someone presents in place of the leaf.

    Returns id, leaf, subroot (of the group), root, siblings (all that lead from the leaf to
    the root, level by level and left to right, joined) and folded: the root that follows
    from ``shown`` and the siblings.  It equals ``root`` only if the row is unchanged.  Each
    row gives one row, repeated ones too; an empty table gives an empty result.
    """
    size = FANOUT ** levels
    order = [F.col("grp").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("leaf").asc(),
             F.col("shown").asc()]
    placed = with_ordinal(rows.select("grp", "id", "leaf", "shown"), order, "n")
    # The first place of a group names its tree.
    trees = placed.groupBy("grp").agg(F.min("n").alias("tree"), F.count("*").alias("leaves"))
    trees = materialize(trees.select(F.col("grp").alias("_grp"), "tree", "leaves"))
    place = F.col("n") - F.col("tree")
    leaves = materialize(placed.join(trees, F.col("grp").eqNullSafe(F.col("_grp"))).select(
        "tree", F.floor(place / size).alias("member"), F.ceil(F.col("leaves") / size).alias("members"),
        place.alias("place"), "id", "leaf", "shown"))

    def block_root(rows: pa.Table) -> pa.Table:
        alone = rows["members"][0].as_py() == 1
        nodes = subtree(rows.sort_by("place")["leaf"].to_pylist(), alone, levels)
        return rows.select(["tree", "member", "members"]).slice(0, 1).append_column("node", [nodes[-1]])

    blocks = climb(leaves.select("tree", "member", "members", "place", "leaf")
                   .groupBy("tree", "member").applyInArrow(
                       block_root, "tree long, member long, members long, node string"))
    roots = with_ordinal(blocks.filter("member = 0").select("tree", F.col("root").alias("node")),
                         [F.col("tree").asc()], "n")
    top = climb(roots.select(F.lit(0).cast("long").alias("tree"), (F.col("n") - 1).alias("member"),
                             F.lit(trees.count()).cast("long").alias("members"), "node"))
    top = roots.join(top.withColumnRenamed("path", "last"), F.col("n") - 1 == F.col("member")).select(
        roots["tree"], F.col("node").alias("subroot"), top["root"], "last")
    upper = blocks.drop("root").join(top, "tree").select(
        "tree", "member", "subroot", "root", F.concat("path", "last").alias("path"))
    kind = rows.schema["id"].dataType.simpleString()

    def prove(leaves: pa.Table, upper: pa.Table) -> pa.Table:
        leaves, above = leaves.sort_by("place"), upper.to_pylist()[0]
        nodes = subtree(leaves["leaf"].to_pylist(), leaves["members"][0].as_py() == 1, levels)
        rest = [(step["before"], step["after"]) for step in above["path"]]
        siblings, folded = [], []
        for i, node in enumerate(leaves["shown"].to_pylist()):
            path = []
            for level in nodes[:-1]:
                first = i - i % FANOUT
                path.append(("".join(level[first:i]), "".join(level[i + 1:first + FANOUT])))
                i //= FANOUT
            for before, after in path + rest:
                node = _digest(before, node, after)
            siblings.append("".join(before + after for before, after in path + rest))
            folded.append(node)
        same = [[above[c]] * len(leaves) for c in ("subroot", "root")]
        return pa.table([leaves["id"], leaves["leaf"], *same, siblings, folded],
                        names=["id", "leaf", "subroot", "root", "siblings", "folded"])

    return leaves.groupBy("tree", "member").cogroup(upper.groupBy("tree", "member")).applyInArrow(
        prove, f"id {kind}, leaf string, subroot string, root string, siblings string, folded string")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of ``documents``, one group for each language, and whether it notices
    that the letters A-Z of every third text were put in lower case."""
    docs = read_table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = row_digest(*fields, F.translate("text", UPPER, LOWER))
    rows = docs.select(F.col("lang").alias("grp"), F.col("doc_id").alias("id"),
                       row_digest(*fields, F.col("text")).alias("leaf"),
                       F.when(fold("doc_id", 3) == 0, changed).alias("shown"))
    found = build_manifest(rows.withColumn("shown", F.coalesce("shown", "leaf")))
    return found.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root",
        F.sha2("siblings", 256).alias("proof_sha256"), F.col("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"))
