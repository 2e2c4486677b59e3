"""A Merkle tree over a dataset: one digest for everything, and a short proof for each document.

Documents of one source are leaves in the order of their ids.  Every three consecutive nodes have a parent,
the digest of theirs, until one node is left; these nodes of all sources form a tree in the same way.

Six levels at a time are built with window functions over runs of 729 nodes.  All rows of a run stay in place:
a node of level k lives on the row of its first leaf, so its siblings are always 3**k rows away.  The
nodes on top of the runs are the rows of the next six levels.  No source, however large, gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from counterline.llm.scratch import stored

FAN = 3
LEVELS = 6
RUN = FAN**LEVELS
LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts in a row, as lower-case hex text; NULL parts are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf_digest(*values: Column) -> Column:
    """A row's digest: each value as its length in bytes, a colon and its text, or ``-`` for NULL.

    The lengths keep apart rows whose values differ only in where one ends and the next begins.
    """
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def no_path() -> Column:
    return F.array().cast("array<struct<left: string, right: string>>")


def numbered(rows: DataFrame, order: str) -> DataFrame:
    """Adds ``place`` (from 0) by ``order`` within each ``group``, and ``members``, the group's size.

    Rows are sorted over all tasks, and each task's rows of a group start after those of earlier tasks, so
    many tasks number a large group.  Rows that tie follow their digests.
    """
    line = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    keys = ["group", order, "node"]
    tagged = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_task"), line.alias("_line")), "sorted")
    parts = tagged.groupBy("group", "_task").agg(F.count(F.lit(1)).alias("_rows"), F.min("_line").alias("_first"))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")
    parts = parts.select("group", "_task", F.sum("_rows").over(whole).alias("members"), shift.alias("_shift"))
    return tagged.join(parts, ["group", "_task"]).select(*rows.columns, (F.col("_line") + F.col("_shift")).alias("place"), "members")


def climb(nodes: DataFrame) -> DataFrame:
    """Up to six levels over ``nodes`` (group, place, members, node).

    Adds ``run``, the number of each row's run, ``top``, the digest above the run, on its first row only, and
    ``path``: what lies left and right of the row's node at each level, from below.
    """
    run = Window.partitionBy("group", "run").orderBy("place")
    rows = nodes.withColumns({"run": F.floor(F.col("place") / RUN), "n0": F.col("node")})
    for k in range(LEVELS):
        step, slot = FAN**k, F.floor(F.col("place") / FAN**k) % FAN
        first, grows = F.col("place") % step == 0, F.col("members") > step
        node = F.col(f"n{k}")
        rows = rows.select("*", F.lag(node, 2 * step).over(run).alias("_before2"), F.lag(node, step).over(run).alias("_before"),
                           F.lead(node, step).over(run).alias("_after"), F.lead(node, 2 * step).over(run).alias("_after2"))
        left = F.concat_ws("", F.when(slot == 2, F.col("_before2")), F.when(slot > 0, F.col("_before")))
        right = F.concat_ws("", F.when(slot < 2, F.col("_after")), F.when(slot == 0, F.col("_after2")))
        parent = F.when(grows, digest(node, F.col("_after"), F.col("_after2"))).otherwise(node)
        rows = rows.withColumns({
            f"n{k + 1}": F.when(first & (slot == 0), parent),
            f"s{k}": F.when(first & grows, F.array(F.struct(left.alias("left"), right.alias("right")))).otherwise(no_path()),
        }).drop("_before2", "_before", "_after", "_after2")
    # From the top down, each node puts its own siblings before what its parent, at most two steps back, has.
    rows = rows.withColumns({"top": F.col(f"n{LEVELS}"), "path": no_path()})
    for k in reversed(range(LEVELS)):
        step, slot = FAN**k, F.floor(F.col("place") / FAN**k) % FAN
        above = (F.when(slot == 0, F.col("path")).when(slot == 1, F.lag("path", step).over(run))
                 .otherwise(F.lag("path", 2 * step).over(run)))
        rows = rows.withColumn("path", F.when(F.col("place") % step == 0, F.concat(f"s{k}", above)))
    return rows.select(*nodes.columns, "run", "top", "path")


def ascend(nodes: DataFrame, order: str) -> tuple[list[DataFrame], DataFrame]:
    """The tiers of the trees over ``nodes`` (group, node and others), and each ``group`` with its ``top``."""
    tiers = [numbered(nodes, order)]
    most = tiers[0].agg(F.max("members")).first()[0] or 0
    while True:
        tiers[-1] = climb(tiers[-1])
        tops = stored(tiers[-1].where(F.col("place") % RUN == 0).select(
            "group", F.col("run").alias("place"), F.ceil(F.col("members") / RUN).alias("members"), F.col("top").alias("node")), "runs")
        if most <= RUN:
            return tiers, tops.select("group", F.col("node").alias("top"))
        tiers.append(tops)
        most = -(-most // RUN)


def descend(tiers: list[DataFrame], above: DataFrame, keep: list[str]) -> DataFrame:
    """The rows of the lowest tier with their whole ``path`` and the columns ``keep`` of ``above``.

    ``above`` has one row per group, with the path from the group's top on.
    """
    above = above.select("group", F.lit(0).cast("long").alias("place"), *keep, "path")
    for tier in reversed(tiers):
        upper = above.select("group", F.col("place").alias("run"), *keep, F.col("path").alias("_path"))
        above = tier.drop("top").join(upper, ["group", "run"]).withColumn("path", F.concat("path", "_path")).drop("run", "_path")
    return above


def prove(leaves: DataFrame) -> DataFrame:
    """Adds subroot (of the leaf's source), root and path to ``leaves`` (doc_id, source, leaf and others).

    A path lists, level by level up to the root, the digests ``left`` and ``right`` of the node, each run
    together as one text.  NULL is a source of its own, and a source's only leaf is its subroot.  Repeated rows are
    leaves of their own.  An empty table has no rows.  Columns of ``leaves`` named like added ones are replaced.
    """
    leaves = leaves.drop("subroot", "root", "path")
    columns = [F.col(c).alias(f"in_{c}") for c in leaves.columns]
    # NULL sources first, all others after them in the order of their bytes.
    group = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    tiers, subroots = ascend(leaves.select(*columns, group.alias("group"), F.col("leaf").alias("node")), "in_doc_id")
    sources, root = ascend(subroots.select(F.col("group").alias("name"), F.lit("").alias("group"), F.col("top").alias("node")), "name")
    upper = descend(sources, root.select("group", F.col("top").alias("root"), no_path().alias("path")), ["root"])
    upper = upper.select(F.col("name").alias("group"), F.col("node").alias("subroot"), "root", "path")
    placed = descend(tiers, upper, ["subroot", "root"])
    return placed.select(*[F.col(f"in_{c}").alias(c) for c in leaves.columns], "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda node, at: digest(at["left"], node, at["right"]))


def proof_digest(path: Column) -> Column:
    """One digest for all siblings on a path, level by level and from left to right."""
    return digest(F.array_join(F.transform(path, lambda at: F.concat(at["left"], at["right"])), ""))


def tamper_check(documents: DataFrame) -> DataFrame:
    """Prove every document against the manifest, after line feeds were deleted from about half of the texts.

    Half of the ids (those with an even CRC-32) count as tampered with.  ``folded_root`` follows from the text
    as it is then and the siblings of the manifest; ``verified`` says whether it is the root.
    """
    values = [F.col(c) for c in LEAF_COLUMNS]
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    leaves = stored(documents.select("doc_id", "source", leaf_digest(*values).alias("leaf"),
                                     leaf_digest(*values[:-1], F.coalesce(changed, "text")).alias("now")), "leaves")
    found = prove(leaves).withColumn("folded_root", fold(F.col("now"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def manifest_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``tamper_check`` over all documents."""
    return tamper_check(spark.read.parquet(f"{sf_dir}/documents.parquet"))
