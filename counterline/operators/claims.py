"""Names that rows hold, claimed and released by calls in arrival order (store names, staff emails).

Whether a call succeeds depends on which earlier calls did: a refused rename frees nothing.  The calls are
cut into blocks of arrival order.  Each round goes through every block in order, starting from the names
held after the blocks before it as the last round left them.  The first block is right after one round,
the second after two, and so on; mostly nothing changes after two or three, which ends the rounds.  A name
or row that a great many calls mention is one row per block, never one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterline.operators.scan import block_bounds, choose_blocks, with_blocks

CALLS = ("_blk int, seq bigint, id bigint, name string, claims boolean, needs boolean, sets boolean, removes boolean, "
         "code int, applied boolean, freed string")
NO_ROW = -2**63


def _take_block(pdf):
    """Go through one block's calls in order, given the rows and names they mention as they stood before."""
    import pandas as pd

    rows, names = pdf[pdf["what"] == "row"], pdf[pdf["what"] == "name"]
    name_of = dict(zip(rows["id"].tolist(), rows["name"].tolist()))
    holders = dict(zip(names["name"].tolist(), names["holders"].tolist()))
    calls = pdf[pdf["what"] == "call"].sort_values("seq", kind="stable")
    codes, applied, freed = [], [], []
    for i, name, claims, needs, sets, removes in zip(*(calls[c].tolist() for c in ("id", "name", "claims", "needs", "sets", "removes"))):
        exists, own = i in name_of, name_of.get(i)
        code = old = None
        if claims and holders.get(name, 0) > (exists and own == name):
            code = 409
        elif needs and not exists:
            code = 404
        elif sets or removes:
            old = own
            holders[old] = holders.get(old, 0) - 1
            if removes:
                del name_of[i]
            else:
                name_of[i] = name
                holders[name] = holders.get(name, 0) + 1
        codes.append(code)
        applied.append(code is None)
        freed.append(old)
    return calls.assign(code=pd.array(codes, dtype="Int32"), applied=applied, freed=pd.Series(freed, index=calls.index, dtype=object))[
        [c.split()[0] for c in CALLS.split(", ")]]


def _before(calls: DataFrame, rows: DataFrame) -> DataFrame:
    """Per block, the rows and names that its calls mention as the blocks before it leave them."""
    change = F.when(F.col("applied") & (F.col("sets") | F.col("removes")), F.col("seq"))
    state = F.struct("name", (~F.col("removes")).alias("alive"))
    last = calls.groupBy("_blk", "id").agg(F.max_by(state, change).alias("last"))
    last = last.select("_blk", "id", F.last("last", ignorenulls=True).over(
        Window.partitionBy("id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("last"))
    stored = rows.select("id", F.struct("name", F.lit(True).alias("alive")).alias("stored"))
    found = last.join(stored, "id", "left").select("_blk", "id", F.coalesce("last", "stored").alias("s")).where("s.alive")

    named = calls.where("name IS NOT NULL").select(
        "_blk", "name", F.when(F.col("applied") & F.col("sets"), 1).otherwise(0).alias("n"), F.col("claims").alias("asked"))
    freed = calls.where("freed IS NOT NULL").select("_blk", F.col("freed").alias("name"), F.lit(-1).alias("n"), F.lit(False).alias("asked"))
    counts = named.unionByName(freed).groupBy("_blk", "name").agg(F.sum("n").alias("n"), F.max("asked").alias("asked"))
    counts = counts.select("_blk", "name", "asked", F.coalesce(F.sum("n").over(
        Window.partitionBy("name").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("n"))
    stored = rows.where("name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).alias("stored"))
    held = counts.where("asked").join(stored, "name", "left").select(
        F.lit("name").alias("what"), "_blk", "name", (F.col("n") + F.coalesce("stored", F.lit(0))).alias("holders"))
    return found.select(F.lit("row").alias("what"), "_blk", "id", "s.name").unionByName(held, allowMissingColumns=True)


def settle_claims(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """Add ``code`` to each call: NULL when it succeeds, 409 when another row holds its name, 404 without its row.

    ``rows``: id, name (NULL: none) before the first call.  ``calls``: seq, id, name and four flags:
    ``claims`` (no other row may hold the name), ``needs`` (the row must exist), ``sets`` (the row gets
    the name, and exists from then on) and ``removes`` (the row goes and frees its name).
    """
    calls = calls.withColumn("id", F.coalesce("id", F.lit(NO_ROW))).checkpoint()
    blocks = choose_blocks(calls)
    calls = with_blocks(calls, "seq", block_bounds(calls, "seq", blocks)).select(
        "*", F.lit(None).cast("int").alias("code"), F.lit(False).alias("applied"), F.lit(None).cast("string").alias("freed"))
    for _ in range(blocks):
        told = calls.withColumn("what", F.lit("call")).unionByName(_before(calls, rows), allowMissingColumns=True)
        told = told.fillna(0, ["seq", "id", "holders"])  # whole numbers beside NULLs would reach pandas as floats
        after = told.groupBy("_blk").applyInPandas(_take_block, CALLS).checkpoint()
        was = calls.select("seq", F.struct("applied", "freed").alias("was"))
        changed = blocks > 1 and after.join(was, "seq").where(F.struct("applied", "freed") != F.col("was")).limit(1).count()
        calls = after
        if not changed:
            break
    return calls.select("seq", "id", "name", "sets", "removes", "code")
