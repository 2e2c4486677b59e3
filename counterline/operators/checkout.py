"""Checkout in bulk: accept or reject whole baskets against stock, in arrival order.

A till accepts a basket only when every line fits the stock that earlier
*accepted* baskets left; a rejected basket takes nothing.  One running sum over
all baskets is therefore wrong (a refused basket would still consume), and items
cannot be decided independently (a basket ties its items together).

Items with enough stock for everyone who asks decide nothing, so only lines of the others are looked at.
Their baskets are cut into blocks of consecutive arrival order, each of bounded size, and
decided in rounds:

* per item, ``low`` is the demand of accepted baskets before a block and ``high`` that of
  accepted or still undecided ones;
* each block then goes through its own baskets in order: one that fits even on top of
  ``high`` is accepted, one that does not fit on top of ``low`` is rejected, and the others
  wait for the next round;
* nothing before the first block with undecided baskets is in doubt, so each round decides
  at least that block, however long the chain of baskets that depend on each other;
* the next round takes only the baskets left over, cut into blocks anew.

Each round's state is checkpointed to cut the lineage.  A best-selling item is summed per
block first, so it never lands in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterline.functions import jsonfields as J
from counterline.operators.changes import CatalogueChanges
from counterline.operators.scan import block_bounds, choose_blocks, last_before, sum_before, with_blocks

SALE_KIND = "sale_create"
CHECKOUT_ROLES = ["admin", "cashier"]


class CheckoutStalled(RuntimeError):
    """Raised when a round decides nothing; no partial answer is returned."""


@dataclass
class CheckoutResult:
    """The outcome of one checkout run; every frame derives from the same accepted set."""

    decisions: DataFrame  # one row per sale request
    accepted_lines: DataFrame  # seq, pos, item_id, qty, lot of accepted baskets
    stock: DataFrame  # the new stock snapshot (all item columns)
    sales: DataFrame  # sales rows to append
    rounds: int


# ---------------------------------------------------------------------------------------------
# Static rules


def _role_forbidden() -> Column:
    return ~F.coalesce(F.col("actor_role").isin(CHECKOUT_ROLES), F.lit(False))


def _items_array(v: Column) -> Column:
    return F.try_variant_get(v, "$.items", "array<variant>")


def _sale_requests(requests: DataFrame) -> DataFrame:
    """The sale requests with their body parsed (``v``)."""
    sales = requests.where(F.col("kind") == SALE_KIND).select("seq", "ts", "actor_id", "actor_role", "body")
    return J.with_computed(sales, v=J.parse(F.col("body")))


HEADER_FIELDS = ["total", "payment_method", "location_id", "served_by_cashier_id"]


def with_header_fields(df: DataFrame, v: str = "v") -> DataFrame:
    """Add each header field's JSON text once (``j_<field>``), so the rules below reuse it."""
    return J.with_computed(df, **{f"j_{f}": J.jtext(J.field(F.col(v), f)) for f in HEADER_FIELDS},
                           n_items=F.coalesce(F.size(_items_array(F.col(v))), F.lit(-1)))


def header_status(v: Column, check_role: bool = True) -> Column:
    """The first failing header rule of a sale request body (VARIANT), or NULL.

    Expects the columns added by :func:`with_header_fields`.
    """
    t = {f: J.truthy_of(F.col(f"j_{f}")) for f in HEADER_FIELDS}
    status = (F.when(_role_forbidden(), F.lit("forbidden")).when(~J.is_object(v), F.lit("bad_body")) if check_role
              else F.when(~J.is_object(v), F.lit("bad_body")))
    return (
        status
        .when(F.col("n_items") <= 0, F.lit("no_items"))
        .when(~t["total"] | ~t["payment_method"], F.lit("no_total_or_method"))
        .when(~t["location_id"] | ~t["served_by_cashier_id"], F.lit("no_location_or_server"))
    )


def legacy_header_status(v: Column, check_role: bool = True) -> Column:
    """Older till rules: an object body, an items array (empty passes), a JSON-number total
    (0 passes) and a truthy payment method; location and server are not checked."""
    arr = _items_array(v)
    first = (F.when(_role_forbidden(), F.lit("forbidden")).when(~J.is_object(v), F.lit("bad_request")) if check_role
             else F.when(~J.is_object(v), F.lit("bad_request")))
    return (
        first
        .when(arr.isNull(), F.lit("bad_request"))
        .when(F.coalesce(J.kind(J.field(v, "total")) != "NUMBER", F.lit(True)), F.lit("bad_request"))
        .when(~J.truthy(J.field(v, "payment_method")), F.lit("bad_request"))
    )


def _js_number(f: Column) -> Column:
    """A JSON value read as a JavaScript number: strings parsed (blank is 0), null 0,
    booleans 1/0; NULL stands for NaN (absent, objects, arrays, non-numeric text)."""
    k = J.kind(f)
    t = J.text(f)
    return (
        F.when(k == "NUMBER", J.decimal_from_text(t, "decimal(38,6)"))
        .when((k == "STRING") & (F.trim(t) == ""), F.lit(0).cast("decimal(38,6)"))
        .when(k == "STRING", J.decimal_from_text(t, "decimal(38,6)"))
        .when(k == "NULL", F.lit(0).cast("decimal(38,6)"))
        .when(k == "BOOLEAN", F.when(t == "true", F.lit(1)).otherwise(F.lit(0)).cast("decimal(38,6)"))
    )


def _lines(req: DataFrame, legacy: bool) -> DataFrame:
    """One row per basket line of requests that passed the header: seq, pos, item_id, qty, valid."""
    ex = J.with_computed(req, els=_items_array(F.col("v"))).select("seq", F.posexplode("els").alias("pos", "el"))
    ex = J.with_computed(ex, j_id=J.jtext(J.field(F.col("el"), "id")), j_qty=J.jtext(J.field(F.col("el"), "qty")))
    el = F.col("el")
    id_f, qty_f = J.field(el, "id"), J.field(el, "qty")
    if legacy:
        idn, qn = _js_number(id_f), _js_number(qty_f)
        valid = (idn.isNotNull() & (idn == F.floor(idn)) & qn.isNotNull() & (qn == F.floor(qn)) & (qn > 0))
        item_id = F.when(idn == F.floor(idn), idn.try_cast("bigint"))
        qty = F.when(qn == F.floor(qn), qn.try_cast("bigint"))
    else:
        qty = J.whole_from_text(J.text_of(F.col("j_qty")), "bigint")
        valid = J.truthy_of(F.col("j_id")) & F.coalesce(qty > 0, F.lit(False))
        item_id = J.whole_from_text(J.text_of(F.col("j_id")), "bigint")
    lines = ex.select("seq", F.col("pos").cast("int").alias("pos"), *([F.col("el")] if legacy else [F.col("j_id"), F.col("j_qty")]))
    return J.with_computed(lines, item_id=item_id, qty=qty, valid=F.coalesce(valid, F.lit(False))).select(
        "seq", "pos", "item_id", "qty", "valid")


# ---------------------------------------------------------------------------------------------
# The rounds


WORK = "seq bigint, lot bigint, d bigint, stock bigint, _blk int, st string"


def _settle_block(pdf):
    """Decide the baskets of one block in arrival order, as far as what came before it is known.

    ``low`` and ``high`` hold, per lot, the units surely and possibly taken so far.
    """
    pdf = pdf.sort_values("seq", kind="stable")
    lots, low0, high0 = pdf["lot"].tolist(), pdf["low"].tolist(), pdf["high"].tolist()
    low, high = dict(zip(lots, low0)), dict(zip(lots, high0))
    seqs, demand = pdf["seq"].tolist(), pdf["d"].tolist()
    stock, status = pdf["stock"].tolist(), pdf["st"].tolist()
    i = 0
    while i < len(seqs):
        j = i
        while j < len(seqs) and seqs[j] == seqs[i]:
            j += 1
        now = status[i]
        if now == "U":
            if any(low[lots[k]] + demand[k] > stock[k] for k in range(i, j)):
                now = "R"
            elif all(high[lots[k]] + demand[k] <= stock[k] for k in range(i, j)):
                now = "A"
        for k in range(i, j):
            status[k] = now
            if now != "R":
                high[lots[k]] += demand[k]
            if now == "A":
                low[lots[k]] += demand[k]
        i = j
    return pdf.assign(st=status)[["seq", "lot", "d", "stock", "_blk", "st"]]


def _round(work: DataFrame) -> DataFrame:
    """Decide every basket that the blocks before its own leave no doubt about."""
    x = work.select("*", F.when(F.col("st") == "A", F.col("d")).otherwise(F.lit(0)).alias("acc"),
                    F.when(F.col("st") != "R", F.col("d")).otherwise(F.lit(0)).alias("hi"))
    before = Window.partitionBy("lot").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    sums = x.groupBy("_blk", "lot").agg(F.sum("acc").alias("acc"), F.sum("hi").alias("hi")).select(
        "_blk", "lot", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(o) for c, o in (("acc", "low"), ("hi", "high"))])
    return work.join(sums, ["_blk", "lot"]).groupBy("_blk").applyInPandas(_settle_block, WORK)


def _contested(demand: DataFrame) -> DataFrame:
    """The lines of lots that can't serve everyone who asks; all others fit whoever is accepted.

    Baskets refused for other reasons take nothing, but each may itself ask for more than the others leave.
    """
    asking = F.col("st") == "U"
    most = F.coalesce(F.sum(F.when(asking, F.col("d"))), F.lit(0)) + F.coalesce(F.max(F.when(~asking, F.col("d"))), F.lit(0))
    asked = demand.groupBy("lot").agg(most.alias("asked"), F.max("stock").alias("_stock"))
    return demand.join(asked.where(F.col("asked") > F.col("_stock")).select("lot"), "lot", "left_semi").select(*demand.columns)


def _decide(contested: DataFrame) -> tuple[DataFrame, int]:
    """Run rounds until no basket is undecided; returns every line with its basket's status and the round count.

    A round looks only at lines that are still undecided, each with the stock that settled baskets before it left, and
    cuts them into blocks anew.  Rounds so get smaller, and their number hardly grows with the log.

    The lines carry ``low`` (units taken by earlier accepted baskets), summed after the last decision, which places the
    first failing line of each rejected basket.
    """
    bounds = first_bounds = block_bounds(contested, "seq", choose_blocks(contested))
    settled = contested.where(F.col("st") != "U").select("seq", "lot", "d", "st")
    left, rounds, undecided = None, 0, contested.where(F.col("st") == "U")
    while left != 0:
        work = _round(with_blocks(undecided, "seq", bounds)).checkpoint()
        rounds += 1
        settled = settled.unionByName(work.where(F.col("st") != "U").select("seq", "lot", "d", "st"))
        now = work.where(F.col("st") == "U").count()
        if now == left:
            raise CheckoutStalled(f"round {rounds} decided none of {now} basket lines")
        left = now
        if left:
            taken = sum_before(_with_accepted(work), ["lot"], "seq", {"taken": "acc"}, block_col="_blk").where(F.col("st") == "U")
            undecided = taken.select("seq", "lot", "d", (F.col("stock") - F.col("taken")).alias("stock"), "st").checkpoint()
            bounds = block_bounds(undecided, "seq", choose_blocks(undecided))
    final = _with_accepted(with_blocks(settled, "seq", first_bounds))
    return sum_before(final, ["lot"], "seq", {"low": "acc"}, block_col="_blk").drop("acc").checkpoint(), rounds


def _with_accepted(lines: DataFrame) -> DataFrame:
    return lines.withColumn("acc", F.when(F.col("st") == "A", F.col("d")).otherwise(F.lit(0)))


def _with_stock(lines: DataFrame, items: DataFrame, catalogue: CatalogueChanges | None) -> DataFrame:
    """Add ``stock``, ``stock_null`` and ``known`` as each line finds its item, and ``lot``.

    A lot is a stretch of time in which only sales change an item's stock: lots of the opening stock have
    even numbers, those that a creation or quantity edit starts have odd ones.
    """
    opening = items.select(F.col("id").alias("item_id"), F.coalesce("quantity", F.lit(0)).cast("bigint").alias("stock"),
                           F.col("quantity").isNull().alias("stock_null"))
    lines = lines.join(opening, "item_id", "left").withColumn("lot", F.col("item_id") * 2)
    if catalogue is not None:
        quantity = F.when(F.col("exists"), F.coalesce("quantity", F.lit(0)).cast("bigint"))
        restocked = catalogue.events.where("restocks").select(
            F.col("id").alias("item_id"), "seq", F.struct(quantity.alias("stock"), F.col("quantity").isNull().alias("stock_null"),
                                                          (F.col("seq") * 2 + 1).alias("lot")).alias("_restock"))
        both = lines.unionByName(restocked, allowMissingColumns=True).checkpoint()
        lines = last_before(both, ["item_id"], "seq", "_restock", "_last").where("_restock IS NULL")
        lines = lines.select(*[c for c in lines.columns if c not in ("stock", "stock_null", "lot", "_restock", "_last")],
                             *[F.when(F.col("_last").isNull(), F.col(c)).otherwise(F.col(f"_last.{c}")).alias(c)
                               for c in ("stock", "stock_null", "lot")])
    return lines.withColumn("known", F.col("stock").isNotNull())


def _since_restock(accepted_lines: DataFrame, catalogue: CatalogueChanges) -> DataFrame:
    """The accepted lines that took from their item's last lot; earlier ones no longer matter to its stock."""
    last = catalogue.events.where("restocks").groupBy(F.col("id").alias("item_id")).agg(F.max("seq").alias("_since"))
    current = F.coalesce(F.col("_since") * 2 + 1, F.col("item_id") * 2)
    return accepted_lines.join(last, "item_id", "left").where(F.col("lot") == current).drop("_since")


def checkout(items: DataFrame, requests: DataFrame, legacy: bool = False,
             id_base: int | None = None, sales: DataFrame | None = None,
             catalogue: CatalogueChanges | None = None) -> CheckoutResult:
    """Decide every ``sale_create`` request as if applied one by one in ``seq`` order.

    Statuses, first failing: forbidden; bad_body, no_items, no_total_or_method,
    no_location_or_server (legacy: one bad_request); then per line in order
    invalid_line, unknown_item (legacy: counted as insufficient_stock) and
    insufficient_stock against the stock left by earlier accepted requests and
    earlier lines of the same basket.  Stock is ``items.quantity``; NULL counts as 0.

    ``catalogue`` holds item changes of the same log.  Each line then finds the items and stock of its own
    moment: an item is unknown before its creation and after its deletion, and a quantity edit sets the stock
    left whatever was sold before.  The new stock is the changed catalogue less what was sold since.
    """
    req = _sale_requests(requests).drop("body")
    if not legacy:
        req = with_header_fields(req)
    req = J.with_computed(req, hstatus=legacy_header_status(F.col("v")) if legacy else header_status(F.col("v")))
    req = req.select("seq", "ts", "actor_id", "actor_role", "v", "hstatus").checkpoint()
    ok_req = req.where(F.col("hstatus").isNull())
    lines = _with_stock(_lines(ok_req, legacy), items, catalogue)
    unknown_status = "insufficient_stock" if legacy else "unknown_item"
    lines = lines.withColumn(
        "sstatus",
        F.when(~F.col("valid"), F.lit("invalid_line")).when(~F.col("known"), F.lit(unknown_status)),
    ).checkpoint()
    statically_bad = lines.where(F.col("sstatus").isNotNull()).select("seq", F.lit(True).alias("bad"))
    good_lines = lines.where(F.col("sstatus").isNull())
    if legacy:
        # The older till's conditional update never matches a NULL stock.
        nulls = good_lines.where(F.col("stock_null")).select("seq", F.lit(True).alias("bad"))
        statically_bad = statically_bad.unionByName(nulls)
    statically_bad = statically_bad.distinct()
    demand = (
        good_lines.groupBy("seq", "lot")
        .agg(F.sum("qty").alias("d"), F.first("stock").alias("stock"))
        .join(statically_bad, "seq", "left")
        .select("seq", "lot", "d", "stock",
                F.when(F.col("bad"), F.lit("R")).otherwise(F.lit("U")).alias("st"))
    )
    contested = _contested(demand).checkpoint()
    final, rounds = _decide(contested)
    # A basket without a contested line is accepted as it is.
    refused = final.where(F.col("st") == "R").select("seq").distinct()
    accepted = (good_lines.select("seq").distinct().join(statically_bad, "seq", "left_anti").join(refused, "seq", "left_anti"))
    acc_flag = accepted.withColumn("acc", F.lit(True))

    # Where each rejected basket first fails, given the accepted set.
    in_basket = Window.partitionBy("seq", "item_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    dyn = (
        good_lines.join(final.select("seq", "lot", "low"), ["seq", "lot"], "left")
        .withColumn("prior", F.coalesce(F.sum("qty").over(in_basket), F.lit(0)))
        .withColumn("available", F.col("stock") - F.col("low") - F.col("prior"))
    )
    short = F.col("qty") > F.col("available")
    if legacy:
        short = short | F.col("stock_null")
    dyn_fail = dyn.where(short).select(
        "seq", "pos", "item_id", F.lit("insufficient_stock").alias("status"),
        F.col("available"), F.col("qty").alias("requested"),
    )
    static_fail = lines.where(F.col("sstatus").isNotNull()).select(
        "seq", "pos", "item_id", F.col("sstatus").alias("status"),
        F.lit(None).cast("bigint").alias("available"), F.lit(None).cast("bigint").alias("requested"),
    )
    first_fail = (
        dyn_fail.unionByName(static_fail)
        .groupBy("seq")
        .agg(F.min_by(F.struct("pos", "item_id", "status", "available", "requested"), F.col("pos")).alias("f"))
    )
    dec = req.join(first_fail, "seq", "left").join(acc_flag, "seq", "left")
    failed = F.col("hstatus").isNull() & F.col("acc").isNull()
    # Stock, sales and answers all start from these verdicts, so they are worked out once.
    decisions = dec.select(
        "seq",
        F.coalesce(F.col("hstatus"), F.when(F.col("acc"), F.lit("accepted")), F.col("f.status"),
                   F.lit("accepted")).alias("status"),
        F.when(failed, F.col("f.pos")).cast("int").alias("line_pos"),
        *[F.when(failed, F.col(f"f.{c}")).alias(c) for c in ("item_id", "available", "requested")],
        "ts", "actor_id", "v", "acc",
    ).checkpoint()
    accepted_lines = good_lines.join(decisions.where("acc"), "seq", "left_semi").select("seq", "pos", "item_id", "qty", "lot")
    decisions = decisions.drop("acc")
    new_stock = (stock_decrement(items, accepted_lines) if catalogue is None
                 else stock_decrement(catalogue.table, _since_restock(accepted_lines, catalogue)))
    accepted_req = decisions.where(F.col("status") == "accepted")
    new_sales = sales_append(accepted_req, legacy, id_base if id_base is not None else _max_id(sales))
    return CheckoutResult(decisions=decisions, accepted_lines=accepted_lines, stock=new_stock, sales=new_sales,
                          rounds=rounds)


def _max_id(table: DataFrame | None) -> Column:
    if table is None:
        return F.lit(0)
    return F.coalesce(table.agg(F.max("id")).scalar(), F.lit(0))


def stock_decrement(items: DataFrame, accepted_lines: DataFrame) -> DataFrame:
    """Items with quantity lowered by the units of accepted lines; other items unchanged.

    Units are summed per item before the join (map-side), so a hot item is one row.
    """
    sold = accepted_lines.groupBy("item_id").agg(F.sum("qty").alias("_sold"))
    j = items.join(sold, items["id"] == sold["item_id"], "left")
    cols = [c for c in items.columns]
    return j.select(
        *[(F.col("quantity") - F.coalesce(F.col("_sold"), F.lit(0))).cast("int").alias("quantity")
          if c == "quantity" else F.col(c) for c in cols]
    )


def sales_append(accepted: DataFrame, legacy: bool, id_base) -> DataFrame:
    """Sales rows for accepted requests: id = id_base + seq, cashier is the caller, created_at = ts."""
    v = F.col("v")
    base = id_base if isinstance(id_base, Column) else F.lit(id_base)
    bank = J.field(v, "payment_bank")
    partner = J.field(v, "partner_cashier_id")
    method = J.text(J.field(v, "payment_method"))
    if legacy:
        method = F.when(method == "card", F.lit("card")).otherwise(F.lit("cash"))
    return accepted.select(
        (base + F.col("seq")).cast("bigint").alias("id"),
        F.col("actor_id").alias("cashier_id"),
        J.json_text(J.field(v, "items")).alias("items"),
        J.decimal_from_text(J.text(J.field(v, "total")), "decimal(12,2)").alias("total"),
        method.alias("payment_method"),
        (F.lit(None).cast("string") if legacy else F.when(J.truthy(bank), J.text(bank))).alias("payment_bank"),
        (F.lit(None).cast("bigint") if legacy
         else J.whole_from_text(J.text(J.field(v, "location_id")))).alias("location_id"),
        (F.lit(None).cast("bigint") if legacy
         else J.whole_from_text(J.text(J.field(v, "served_by_cashier_id")))).alias("served_by_cashier_id"),
        (F.lit(None).cast("bigint") if legacy
         else F.when(J.truthy(partner), J.whole_from_text(J.text(partner)))).alias("partner_cashier_id"),
        F.col("ts").alias("created_at"),
    )


def checkout_decisions(result: CheckoutResult) -> DataFrame:
    """The per-request result columns: seq, status, line_pos, item_id, available, requested."""
    return result.decisions.select("seq", "status", "line_pos", "item_id", "available", "requested")


def checkout_rejections(decisions: DataFrame) -> DataFrame:
    """Every refused sale request: seq, status, and ``reason`` as the place and size of the failure.

    ``reason`` holds line, item, available and requested as JSON, without the parts that
    a rule has no value for.
    """
    reason = F.to_json(F.struct(F.col("line_pos").alias("line"), F.col("item_id").alias("item"), "available", "requested"))
    return decisions.where(F.col("status") != "accepted").select("seq", "status", reason.alias("reason"))


def legacy_decisions(result: CheckoutResult) -> DataFrame:
    """Older till result columns: seq, status, line_pos, item_id, stored_method, stored_bank."""
    method = J.text(J.field(F.col("v"), "payment_method"))
    return result.decisions.select(
        "seq", "status", "line_pos", "item_id",
        F.when(F.col("status") == "accepted",
               F.when(method == "card", F.lit("card")).otherwise(F.lit("cash"))).alias("stored_method"),
        F.lit(None).cast("string").alias("stored_bank"),
    )


def sales_validate(requests: DataFrame, legacy: bool = False) -> DataFrame:
    """Header and line rules only (no role, no stock): seq, status (ok when none fails), line_pos.

    ``legacy=True`` applies the older till rules (one bad_request header status; ids
    and quantities read as numbers).
    """
    req = _sale_requests(requests)
    if legacy:
        req = J.with_computed(req, hstatus=legacy_header_status(F.col("v"), check_role=False))
    else:
        req = J.with_computed(with_header_fields(req), hstatus=header_status(F.col("v"), check_role=False))
    lines = _lines(req.where(F.col("hstatus").isNull()), legacy=legacy)
    first_bad = lines.where(~F.col("valid")).groupBy("seq").agg(F.min("pos").alias("bad_pos"))
    j = req.join(first_bad, "seq", "left")
    return j.select(
        "seq",
        F.coalesce(F.col("hstatus"), F.when(F.col("bad_pos").isNotNull(), F.lit("invalid_line")), F.lit("ok"))
        .alias("status"),
        F.when(F.col("hstatus").isNull(), F.col("bad_pos")).cast("int").alias("line_pos"),
    )


def stock_check(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Each line of each parsable sale request tested alone against current stock.

    result: invalid_line (no id, or qty not a whole number above 0), unknown_item (not a stock id),
    insufficient_stock (qty above stock minus earlier lines of the same request for
    the same item) or ok.  Earlier requests take no stock here.
    """
    req = _sale_requests(requests)
    req = req.where(J.is_object(F.col("v")) & _items_array(F.col("v")).isNotNull())
    lines = _lines(req, legacy=False)
    stock = items.select(F.col("id").alias("item_id"), F.coalesce("quantity", F.lit(0)).cast("bigint").alias("stock"))
    j = lines.join(stock, "item_id", "left")
    countable = F.col("valid") & F.col("stock").isNotNull()
    prior_w = Window.partitionBy("seq", "item_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    j = j.withColumn("prior", F.coalesce(F.sum(F.when(countable, F.col("qty"))).over(prior_w), F.lit(0)))
    available = F.col("stock") - F.col("prior")
    result = (
        F.when(~F.col("valid"), F.lit("invalid_line"))
        .when(F.col("stock").isNull(), F.lit("unknown_item"))
        .when(F.col("qty") > available, F.lit("insufficient_stock"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "seq", "pos", "item_id", result.alias("result"),
        F.when(countable, available).alias("available"),
        F.col("qty").alias("requested"),
    )


def stock_reconciliation(items: DataFrame, result: CheckoutResult) -> DataFrame:
    """Per item named by accepted lines: before, units_sold, after, requests; after = before - units_sold."""
    sold = result.accepted_lines.groupBy("item_id").agg(
        F.sum("qty").cast("bigint").alias("units_sold"), F.countDistinct("seq").alias("requests")
    )
    before = items.select(F.col("id").alias("item_id"), F.col("quantity").alias("before"))
    after = result.stock.select(F.col("id").alias("item_id"), F.col("quantity").alias("after"))
    return sold.join(before, "item_id").join(after, "item_id").select(
        F.col("item_id").alias("id"), "before", "units_sold", "after", F.col("requests").cast("bigint")
    )
