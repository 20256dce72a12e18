"""A Merkle manifest of a dataset: one digest that proves every row.

Each row is a leaf.  The leaves of a group, in order, are hashed in pairs, level by level, up to the
group's root, and the groups' roots likewise up to the dataset's root.  Only every ``KEPT_LEVELS``-th level
is written.  For proofs the levels between are computed again for each aligned subtree from its stored
nodes, give the siblings on every path, and are dropped.  A subtree has at most ``2 ** KEPT_LEVELS`` nodes, so
the work is spread evenly however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hallscope.operators.joins import bounded_broadcast
from hallscope.operators.ranking import ordinal_rank
from hallscope.session import fresh_dir

KEPT_LEVELS = 8
ROW_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_STEP = "struct<left:string,right:string>"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields: ``-`` for null, else the size in UTF-8 bytes, a colon and the value."""
    parts = []
    for field in fields:
        text = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _parents(nodes: Column) -> Column:
    """The next level: the digests of every two neighbours, the last alone if their number is odd."""
    return F.transform(F.sequence(F.lit(1), F.size(nodes), F.lit(2)), lambda i: F.sha2(
        F.concat(F.element_at(nodes, i), F.coalesce(F.try_element_at(nodes, i + 1), F.lit(""))), 256))


def _subtree(nodes: Column, levels: Column) -> Column:
    """All levels of a subtree, its lowest first, as arrays of digests."""
    return F.aggregate(F.slice(F.array(*[F.lit(i) for i in range(KEPT_LEVELS)]), F.lit(1), levels), F.array(nodes),
                       lambda tree, _: F.concat(tree, F.array(_parents(F.element_at(tree, -1)))))


def _grouped(nodes: DataFrame) -> DataFrame:
    """The aligned subtrees of a stored level, with all their levels.

    A subtree rises by ``KEPT_LEVELS``, or to the group's root where that is nearer.
    """
    size = 2 ** KEPT_LEVELS
    left = F.ceil(F.log2(F.col("width").cast("double"))).cast("int")   # exact for all whole numbers below 2 ** 48
    return (nodes.groupBy("tree", "width", F.floor(F.col("at") / size).alias("up"))
            .agg(F.array_sort(F.collect_list(F.struct("at", "digest"))).alias("_nodes"))   # at most 2 ** KEPT_LEVELS
            .withColumn("_digests", F.transform("_nodes", lambda n: n["digest"]))
            .withColumn("_levels", _subtree(F.col("_digests"), F.least(left, F.lit(KEPT_LEVELS)))))


def _write_levels(leaves: DataFrame, path: str) -> int:
    """Write the stored levels above ``leaves(tree, width, at, digest)``; returns their number, the leaves included."""
    spark, level = leaves.sparkSession, 0
    leaves.write.parquet(f"{path}/level-0")
    while True:
        nodes = spark.read.parquet(f"{path}/level-{level}")
        if (nodes.agg(F.max("width")).first()[0] or 1) == 1:
            return level + 1
        level += 1
        (_grouped(nodes.select("tree", "width", "at", "digest"))
         .select("tree", F.ceil(F.col("width") / 2 ** KEPT_LEVELS).cast("long").alias("width"), F.col("up").cast("long").alias("at"),
                 F.element_at(F.element_at("_levels", -1), 1).alias("digest"))
         .write.parquet(f"{path}/level-{level}"))


def _proofs(spark: SparkSession, path: str, levels: int) -> DataFrame:
    """``tree, at, top, steps`` for every leaf: the tree's root, and the siblings on the way to it."""
    found = spark.read.parquet(f"{path}/level-{levels - 1}").select(
        "tree", "at", F.col("digest").alias("top"), F.array().cast(f"array<{_STEP}>").alias("steps"))
    for level in range(levels - 2, -1, -1):
        above = found.select("tree", F.col("at").alias("up"), "top", F.col("steps").alias("_above"))
        trees = _grouped(spark.read.parquet(f"{path}/level-{level}").select("tree", "width", "at", "digest"))

        def siblings(i: Column) -> Column:
            """The steps from node ``i`` of a subtree, from 0, to the subtree's root."""
            def step(nodes: Column, k: Column) -> Column:
                at = F.call_function("shiftright", i, k)
                odd = F.pmod(at, F.lit(2)) == 1
                return F.struct(F.when(odd, F.try_element_at(nodes, at)).otherwise("").alias("left"),
                                F.when(odd, "").otherwise(F.coalesce(F.try_element_at(nodes, at + 2), F.lit(""))).alias("right"))
            return F.transform(F.slice("_levels", F.lit(1), F.size("_levels") - 1), step)

        found = trees.join(above, ["tree", "up"]).select("tree", "top", F.explode(F.transform("_nodes", lambda n, i: F.struct(
            n["at"].alias("at"), F.concat(siblings(i), F.col("_above")).alias("steps")))).alias("n")).select("tree", "n.at", "top", "n.steps")
    return found


def write_manifest(docs: DataFrame, path: str, fields: Sequence[str] = ROW_FIELDS, id_col: str = "doc_id",
                   group_col: str = "lang", keep: Sequence[str] = ()) -> None:
    """Write the manifest of ``docs`` under ``path``: a tree for each group and one over the groups' roots.

    Leaves are ordered by id, rows with equal ids by digest; null ids and the null group come first.  The
    texts are only read to hash them.  ``keep`` names columns that are stored with the leaves.  An empty
    table gives an empty manifest.
    """
    spark = docs.sparkSession
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = docs.select(group.alias("tree"), F.col(id_col).alias("id"), leaf_digest([F.col(f) for f in fields]).alias("digest"), *keep)
    rows = ordinal_rank(rows, ["tree"], [F.asc("id"), F.asc("digest")]).withColumn("at", F.col("rank").cast("long") - 1)
    widths = rows.groupBy("tree").agg(F.count(F.lit(1)).alias("width"))
    levels = _write_levels(rows.drop("rank").join(bounded_broadcast(widths), "tree"), f"{path}/groups")
    tops = spark.read.parquet(f"{path}/groups/level-{levels - 1}").select("tree", "digest")
    tops = ordinal_rank(tops.withColumnRenamed("tree", "group"), [], [F.asc("group")])
    tops = tops.select(F.lit("").alias("tree"), F.lit(tops.count()).cast("long").alias("width"), (F.col("rank").cast("long") - 1).alias("at"),
                       "digest", "group")
    above = _write_levels(tops, f"{path}/dataset")
    spark.createDataFrame([(levels, above)], "groups int, dataset int").write.parquet(f"{path}/levels")


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """The proof of every row: ``id, leaf, subroot, root, steps`` and the columns kept.

    Each step holds the digest to put before and the one to put behind the node on the way to the root;
    one of them is empty, or both where a node has no sibling.
    """
    levels = spark.read.parquet(f"{path}/levels").first()
    leaves = spark.read.parquet(f"{path}/groups/level-0")
    kept = [c for c in leaves.columns if c not in ("tree", "width", "at", "id", "digest")]
    groups = (_proofs(spark, f"{path}/dataset", levels["dataset"]).drop("tree")
              .join(spark.read.parquet(f"{path}/dataset/level-0").select("at", F.col("group").alias("tree")), "at")
              .select("tree", F.col("top").alias("root"), F.col("steps").alias("_last")))
    return (leaves.join(_proofs(spark, f"{path}/groups", levels["groups"]), ["tree", "at"]).join(bounded_broadcast(groups), "tree")
            .select("id", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
                    F.concat("steps", "_last").alias("steps"), *kept))


def fold_proof(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(steps: Column) -> Column:
    """One digest of all siblings of a proof, from the leaf's level to the root."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def checked_rows(docs: DataFrame, seen: str) -> DataFrame:
    """Write the manifest of ``docs`` and check against it the row digests in the column ``seen``.

    ``seen`` holds the digest of each row as it was found later (see ``leaf_digest``).  Returns ``doc_id, leaf,
    subroot, root, proof_sha256, folded_root, verified``; a row is verified if its digest leads to the root.
    """
    path = fresh_dir(docs.sparkSession, "manifest")
    write_manifest(docs, path, keep=[seen])
    proofs = read_proofs(docs.sparkSession, path).withColumn("folded_root", fold_proof(F.col(seen), F.col("steps")))
    return proofs.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
