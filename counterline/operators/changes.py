"""Bulk table changes: a batch of change requests applied as if one by one in ``seq`` order.

A request row is ``(seq, ts, kind, actor_id, actor_role, target_id, body)`` with a
JSON body.  Each operator handles one kind and returns a :class:`ChangeResult`:

* ``table``: the new snapshot (old rows plus added, edited or minus deleted rows);
* ``returning``: the rows the accepted requests created, edited or deleted;
* ``rejected``: ``seq, status, reason`` with the HTTP-style class (400, 403, 404, 409).

Order matters only where a request can see an earlier one: a second delete of an
id is 404, a second claim of an email or store name is 409, and the last edit of
a field wins.  Those are expressed with per-key aggregates (``min`` of seq for
"first wins", ``max`` of ``struct(seq, value)`` for "last wins"), which Spark
combines map-side, so a key edited a great many times is not a hot spot.  New
ids are ``id_base + seq``: unique without a global sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterline.functions import jsonfields as J
from counterline.operators import inventory
from counterline.operators.claims import settle_claims

ADMIN = "admin"
STAFF_ROLES = ["admin", "cashier"]
DECISIONS = ["approved", "rejected"]
# Characters that JavaScript's String.prototype.trim removes: white space and line terminators.
JS_BLANK = r"^[\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]*$"


@dataclass
class ChangeResult:
    table: DataFrame
    returning: DataFrame
    rejected: DataFrame


@dataclass
class CatalogueChanges(ChangeResult):
    """Item changes with ``events``: each accepted request's effect on an item's existence, stock and store.

    Columns: seq, id, exists, restocks (``quantity`` is the new stock), moves (``location_id`` is the new store).
    """

    events: DataFrame


def _requests(requests: DataFrame, kind: str, fields: list[str]) -> DataFrame:
    """Requests of one kind with the body parsed once and each field's JSON text (``j_<name>``)."""
    r = requests.where(F.col("kind") == kind).select(
        "seq", "ts", "actor_id", "actor_role", "target_id", "body",
        J.parse(F.col("body")).alias("v"),
    )
    r = r.withColumn("is_obj", J.is_object_text(F.col("body")))
    return r.select("*", *[J.jtext(J.field(F.col("v"), f)).alias(f"j_{f}") for f in fields])


def _j(name: str) -> Column:
    return F.col(f"j_{name}")


def _present(name: str) -> Column:
    return _j(name).isNotNull()


def _truthy(name: str) -> Column:
    return J.truthy_of(_j(name))


def _text(name: str) -> Column:
    return J.text_of(_j(name))


def typed(name: str, dtype: str) -> Column:
    """A body field cast to a column type (NULL for JSON null or absent, or when it cannot be cast)."""
    t = _text(name)
    if dtype in ("int", "bigint"):
        return J.whole_from_text(t, dtype)
    if dtype.startswith("decimal"):
        return J.decimal_from_text(t, dtype)
    return t


def _uncastable(name: str, dtype: str) -> Column:
    """Present, not null, and not castable to ``dtype``."""
    return _present(name) & (_j(name) != "null") & typed(name, dtype).isNull()


def _not_admin() -> Column:
    return ~F.coalesce(F.col("actor_role") == ADMIN, F.lit(False))


def _not_staff() -> Column:
    return ~F.coalesce(F.col("actor_role").isin(STAFF_ROLES), F.lit(False))


def _rejections(df: DataFrame) -> DataFrame:
    return df.where(F.col("status").isNotNull()).select("seq", F.col("status").cast("int"), "reason")


def _status(*rules: tuple[Column, int, str]) -> tuple[Column, Column]:
    """First matching (condition, status, reason) rule; NULL status when none matches."""
    status = reason = None
    for cond, code, why in rules:
        status = (F.when(cond, F.lit(code)) if status is None else status.when(cond, F.lit(code)))
        reason = (F.when(cond, F.lit(why)) if reason is None else reason.when(cond, F.lit(why)))
    return status, reason


def _max_id(table: DataFrame) -> Column:
    return F.coalesce(table.agg(F.max("id")).scalar(), F.lit(0))


def _base(table: DataFrame, id_base: int | None) -> Column:
    return F.lit(id_base).cast("bigint") if id_base is not None else _max_id(table)


def _first_per_key(df: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` holding the smallest seq of their key (the request that wins a claim)."""
    first = df.groupBy(key).agg(F.min("seq").alias("_first_seq"))
    return df.join(first, (df[key] == first[key]) & (df["seq"] == first["_first_seq"]), "left_semi")


def _last_values(accepted: DataFrame, key: str, fields: dict[str, str]) -> DataFrame:
    """Per key, for each field, whether any accepted request set it and the value of the last one."""
    aggs = []
    for f, dtype in fields.items():
        aggs.append(F.max(F.when(_present(f), F.struct(F.col("seq"), typed(f, dtype).alias("v")))).alias(f"_last_{f}"))
    aggs.append(F.max("seq").alias("_last_seq"))
    aggs.append(F.max_by(F.col("ts"), F.col("seq")).alias("_last_ts"))
    return accepted.groupBy(F.col(key).alias("_key")).agg(*aggs)


def _apply_patches(table: DataFrame, patches: DataFrame, fields: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    j = table.join(patches, table["id"] == patches["_key"], "left")
    cols = []
    for c in table.columns:
        if c in fields:
            cols.append(F.when(F.col(f"_last_{c}").isNotNull(), F.col(f"_last_{c}.v")).otherwise(F.col(c))
                        .cast(table.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    new = j.select(*cols, F.col("_key").isNotNull().alias("_edited"), "_last_ts")
    return new.drop("_edited", "_last_ts"), new.where("_edited").drop("_edited")


# ---------------------------------------------------------------------------------------------
# Items

ITEM_FIELDS = {
    "name": "string", "description": "string", "price": "decimal(12,2)", "quantity": "int", "size": "string",
    "image_url": "string", "location_id": "bigint", "initial_cost": "decimal(12,2)",
}


def items_insert(items: DataFrame, requests: DataFrame, id_base: int | None = None, legacy: bool = False) -> ChangeResult:
    """New catalogue rows from ``item_create`` requests.

    Needs name and price (truthy).  Defaults: description '', quantity 0, other
    fields NULL.  A truthy value that cannot be cast to its column is 400.  With
    ``legacy=True`` a truthy quantity is also required and no defaults apply.
    """
    r = _requests(requests, "item_create", list(ITEM_FIELDS))
    bad_cast = F.lit(False)
    for f, dtype in ITEM_FIELDS.items():
        bad_cast = bad_cast | (_truthy(f) & typed(f, dtype).isNull())
    required = _truthy("name") & _truthy("price") & (_truthy("quantity") if legacy else F.lit(True))
    status, reason = _status(
        (_not_admin(), 403, "forbidden"),
        (~F.col("is_obj"), 400, "bad_body"),
        (~required, 400, "field_missing"),
        (bad_cast, 400, "bad_value"),
    )
    r = r.withColumn("status", status).withColumn("reason", reason)
    ok = r.where(F.col("status").isNull())
    base = _base(items, id_base)

    def val(f: str, default=None) -> Column:
        t = typed(f, ITEM_FIELDS[f])
        if default is None:
            return F.when(_truthy(f), t)
        return F.when(_truthy(f), t).otherwise(F.lit(default))

    added = ok.select(
        (base + F.col("seq")).cast("bigint").alias("id"),
        _text("name").alias("name"),
        val("description", None if legacy else "").alias("description"),
        typed("price", "decimal(12,2)").alias("price"),
        (val("quantity") if legacy else val("quantity", 0)).cast("int").alias("quantity"),
        val("size").alias("size"),
        val("image_url").alias("image_url"),
        val("location_id").alias("location_id"),
        val("initial_cost").alias("initial_cost"),
        F.col("ts").alias("created_at"),
    )
    return ChangeResult(table=items.unionByName(added), returning=added, rejected=_rejections(r))


def _item_edits(items: DataFrame, requests: DataFrame) -> DataFrame:
    """The ``item_update`` requests with their fields, status and reason."""
    r = _requests(requests, "item_update", list(ITEM_FIELDS))
    any_field = F.lit(False)
    bad_cast = F.lit(False)
    for f, dtype in ITEM_FIELDS.items():
        any_field = any_field | _present(f)
        bad_cast = bad_cast | _uncastable(f, dtype)
    ids = items.select(F.col("id").alias("_item"))
    r = r.join(ids, r["target_id"] == ids["_item"], "left")
    status, reason = _status(
        (_not_admin(), 403, "forbidden"),
        (~F.col("is_obj"), 400, "bad_body"),
        (~any_field, 400, "no_change"),
        (bad_cast, 400, "bad_value"),
        (F.col("_item").isNull(), 404, "unknown_target"),
    )
    return r.withColumn("status", status).withColumn("reason", reason)


def price_edits(items: DataFrame, requests: DataFrame) -> DataFrame:
    """Accepted edits that set or clear an item's price: item_id, seq, ts, price."""
    accepted = _item_edits(items, requests).where(F.col("status").isNull() & _present("price"))
    return accepted.select(F.col("target_id").alias("item_id"), "seq", "ts", typed("price", "decimal(12,2)").alias("price"))


def items_patch(items: DataFrame, requests: DataFrame) -> ChangeResult:
    """Edits from ``item_update`` requests: an absent field keeps, JSON null clears, a value sets.

    Rejected: not admin (403); body not an object, no editable field, or a value
    that cannot be cast (400); unknown item (404).  The last edit of a field wins.
    """
    r = _item_edits(items, requests)
    patches = _last_values(r.where(F.col("status").isNull()), "target_id", ITEM_FIELDS)
    table, returning = _apply_patches(items, patches, ITEM_FIELDS)
    return ChangeResult(table=table, returning=returning.drop("_last_ts"), rejected=_rejections(r))


def _delete(table: DataFrame, requests: DataFrame, kind: str, what: str, allowed: Column | None = None) -> ChangeResult:
    r = requests.where(F.col("kind") == kind).select("seq", "ts", "actor_role", "target_id")
    ids = table.select(F.col("id").alias("_row"))
    r = r.join(ids, r["target_id"] == ids["_row"], "left")
    forbidden = _not_admin() if allowed is None else ~allowed
    candidates = r.where(~forbidden & F.col("_row").isNotNull())
    winners = _first_per_key(candidates, "target_id").select("seq", F.lit(True).alias("_wins"))
    r = r.join(winners, "seq", "left")
    status, reason = _status(
        (forbidden, 403, "forbidden"),
        (F.col("_wins").isNull(), 404, f"{what} not found"),
    )
    r = r.withColumn("status", status).withColumn("reason", reason)
    deleted = r.where(F.col("status").isNull()).select(F.col("target_id").alias("_del"))
    remaining = table.join(deleted, table["id"] == deleted["_del"], "left_anti")
    returning = table.join(deleted, table["id"] == deleted["_del"], "left_semi")
    return ChangeResult(table=remaining, returning=returning, rejected=_rejections(r))


def items_delete(items: DataFrame, requests: DataFrame) -> ChangeResult:
    """Deletes from ``item_delete`` requests; a second delete of one id is 404.  Past sales are untouched."""
    return _delete(items, requests, "item_delete", "item")


# ---------------------------------------------------------------------------------------------
# Offers


def offers_insert(offers: DataFrame, requests: DataFrame, id_base: int | None = None, legacy: bool = False) -> ChangeResult:
    """New offers from ``offer_create`` requests, started as pending with the caller as cashier.

    Needs from_shop and items (truthy; an empty array passes).  The basket and
    discount are stored as JSON text; a falsy discount or method is NULL.  With
    ``legacy=True`` items must be a non-empty array, a missing discount is stored
    as the JSON text ``null``, and no cashier or method is stored.
    """
    r = _requests(requests, "offer_create", ["from_shop", "items", "requested_discount", "payment_method"])
    items_ok = _truthy("items")
    if legacy:
        items_ok = items_ok & F.coalesce(F.size(F.try_variant_get(F.col("v"), "$.items", "array<variant>")) > 0,
                                         F.lit(False))
    status, reason = _status(
        (_not_staff(), 403, "forbidden"),
        (~F.col("is_obj"), 400, "bad_body"),
        (~(_truthy("from_shop") & items_ok), 400, "field_missing"),
    )
    r = r.withColumn("status", status).withColumn("reason", reason)
    ok = r.where(F.col("status").isNull())
    base = _base(offers, id_base)
    discount = (F.when(_present("requested_discount"), _j("requested_discount")).otherwise(F.lit("null"))
                if legacy else F.when(_truthy("requested_discount"), _j("requested_discount")))
    added = ok.select(
        (base + F.col("seq")).cast("bigint").alias("id"),
        _text("from_shop").alias("from_shop"),
        _j("items").alias("items"),
        discount.alias("requested_discount"),
        (F.lit(None).cast("string") if legacy else F.when(_truthy("payment_method"), _text("payment_method")))
        .alias("payment_method"),
        (F.lit(None).cast("bigint") if legacy else F.col("actor_id")).alias("cashier_id"),
        F.lit("pending").alias("status"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
    )
    return ChangeResult(table=offers.unionByName(added), returning=added, rejected=_rejections(r))


def offers_decide(offers: DataFrame, requests: DataFrame, id_base: int | None = None) -> ChangeResult:
    """Approve or reject offers from ``offer_decide`` requests; the last decision wins.

    Rejected: not admin (403); body not an object, falsy offer_id, or a status
    other than exactly approved or rejected (400); unknown offer (404).  There is
    no state machine and stock does not move.  With ``id_base``, an offer numbered above it was made by
    request ``id - id_base`` and is unknown to earlier ones.
    """
    r = _requests(requests, "offer_decide", ["offer_id", "status"])
    r = r.withColumn("_offer", typed("offer_id", "bigint"))
    ids = offers.select(F.col("id").alias("_known"))
    made = F.lit(True) if id_base is None else (ids["_known"] <= id_base) | (ids["_known"] - id_base < r["seq"])
    known = (r["_offer"] == ids["_known"]) & made
    r = r.join(ids, known, "left")
    new_status = _text("status")
    status, reason = _status(
        (_not_admin(), 403, "forbidden"),
        (~F.col("is_obj"), 400, "bad_body"),
        (~_truthy("offer_id"), 400, "field_missing"),
        (~(F.coalesce((J.kind_of(_j("status")) == "STRING") & new_status.isin(DECISIONS), F.lit(False))), 400,
         "status must be approved or rejected"),
        (F.col("_known").isNull(), 404, "unknown_target"),
    )
    r = r.withColumn("status", status).withColumn("reason", reason)
    ok = r.where(F.col("status").isNull())
    last = ok.groupBy(F.col("_offer").alias("_key")).agg(
        F.max(F.struct(F.col("seq"), _text("status").alias("status"), F.col("ts").alias("ts"))).alias("_d")
    )
    j = offers.join(last, offers["id"] == last["_key"], "left")
    cols = [
        F.when(F.col("_d").isNotNull(), F.col("_d.status")).otherwise(F.col("status")).alias("status") if c == "status"
        else F.when(F.col("_d").isNotNull(), F.col("_d.ts")).otherwise(F.col("updated_at")).alias("updated_at")
        if c == "updated_at" else F.col(c)
        for c in offers.columns
    ]
    new = j.select(*cols, F.col("_d").isNotNull().alias("_edited"))
    return ChangeResult(table=new.drop("_edited"), returning=new.where("_edited").drop("_edited"),
                        rejected=_rejections(r))


# ---------------------------------------------------------------------------------------------
# Staff


def _new_users(requests: DataFrame, kinds: list[str], open_registration: bool | None) -> DataFrame:
    """Creation and registration requests with their fields, their own faults and ``_email``."""
    r = requests.where(F.col("kind").isin(kinds)).select(
        "seq", "ts", "actor_id", "actor_role", "target_id", "kind", "body", J.parse(F.col("body")).alias("v"))
    r = r.withColumn("is_obj", J.is_object_text(F.col("body")))
    r = r.select("*", *[J.jtext(J.field(F.col("v"), f)).alias(f"j_{f}")
                        for f in ["email", "password", "role", "name", "surname"]])
    is_open = F.lit(open_registration) if open_registration is not None else (F.col("kind") == "user_register")
    staff_role = F.coalesce((J.kind_of(_j("role")) == "STRING") & _text("role").isin(STAFF_ROLES), F.lit(False))
    role_ok = F.when(is_open, _truthy("role")).otherwise(staff_role)
    pre_status, pre_reason = _status(
        (~is_open & _not_admin(), 403, "forbidden"),
        (~F.col("is_obj"), 400, "bad_body"),
        (~(_truthy("email") & _truthy("password") & _truthy("role")), 400, "field_missing"),
        (~role_ok, 400, "bad_role"),
    )
    return r.withColumn("_pre", pre_status).withColumn("_pre_reason", pre_reason).withColumn("_email", _text("email"))


def _users_added(ok: DataFrame, base: Column) -> DataFrame:
    """The staff rows that accepted creations and registrations add."""
    return ok.select(
        (base + F.col("seq")).cast("bigint").alias("id"),
        F.col("_email").alias("email"),
        _text("role").alias("role"),
        F.when(_truthy("name"), _text("name")).alias("name"),
        F.when(_truthy("surname"), _text("surname")).alias("surname"),
        F.col("ts").alias("created_at"),
    )


def _users_add(users: DataFrame, requests: DataFrame, kind: str | list[str], open_registration: bool | None,
               id_base: int | None, check_taken: bool = True) -> ChangeResult:
    """Add staff from creation and/or registration requests; email claims are shared by all kinds given.

    ``open_registration`` None decides per row: ``user_register`` rows are open,
    ``user_create`` rows need an admin caller and a role of admin or cashier.
    """
    r = _new_users(requests, [kind] if isinstance(kind, str) else kind, open_registration)
    if check_taken:
        held = users.select(F.col("email").alias("_held")).where(F.col("_held").isNotNull()).distinct()
        valid = r.where(F.col("_pre").isNull())
        fresh = valid.join(held, valid["_email"] == held["_held"], "left_anti")
        winners = _first_per_key(fresh, "_email").select("seq", F.lit(True).alias("_wins"))
        r = r.join(winners, "seq", "left")
        taken = F.col("_wins").isNull()
    else:
        taken = F.lit(False)
    status = F.coalesce(F.col("_pre"), F.when(taken, F.lit(409)))
    reason = F.coalesce(F.col("_pre_reason"), F.when(taken, F.lit("email_taken")))
    r = r.withColumn("status", status).withColumn("reason", reason)
    added = _users_added(r.where(F.col("status").isNull()), _base(users, id_base))
    return ChangeResult(table=users.unionByName(added), returning=added, rejected=_rejections(r))


def users_add_all(users: DataFrame, requests: DataFrame, id_base: int | None = None) -> ChangeResult:
    """Admin creations and open registrations together, in ``seq`` order: an email claimed by
    either kind is taken for both."""
    return _users_add(users, requests, ["user_create", "user_register"], None, id_base)


def users_insert(users: DataFrame, requests: DataFrame, id_base: int | None = None) -> ChangeResult:
    """Staff accounts created by admins (``user_create``); a taken email is 409.  Passwords are never stored."""
    return _users_add(users, requests, "user_create", False, id_base)


def users_register(users: DataFrame, requests: DataFrame, id_base: int | None = None, legacy: bool = False) -> ChangeResult:
    """Open self-registration (``user_register``): no caller role needed, any truthy role accepted.
    ``legacy=True`` skips the taken-email check."""
    return _users_add(users, requests, "user_register", True, id_base, check_taken=not legacy)


USER_FIELDS = {"email": "string", "role": "string", "name": "string", "surname": "string"}


def _user_edits(requests: DataFrame) -> DataFrame:
    """The ``user_update`` requests with their fields and their own faults."""
    r = _requests(requests, "user_update", list(USER_FIELDS))
    any_field = F.lit(False)
    for f in USER_FIELDS:
        any_field = any_field | _present(f)
    bad_role = _present("role") & ~F.coalesce(
        (J.kind_of(_j("role")) == "STRING") & _text("role").isin(STAFF_ROLES), F.lit(False))
    status, reason = _status(
        (_not_admin(), 403, "forbidden"),
        (~F.col("is_obj"), 400, "bad_body"),
        (bad_role, 400, "bad_role"),
        (~any_field, 400, "no_change"),
    )
    return r.withColumn("_pre", status).withColumn("_pre_reason", reason)


def users_patch(users: DataFrame, requests: DataFrame) -> ChangeResult:
    """Staff edits (``user_update``) to email, role, name and surname; last edit of a field wins.

    A present role must be exactly admin or cashier (null included).  Email
    uniqueness is not rechecked.
    """
    r = _user_edits(requests)
    ids = users.select(F.col("id").alias("_user"))
    r = r.join(ids, r["target_id"] == ids["_user"], "left")
    unknown = F.col("_user").isNull()
    status = F.coalesce(F.col("_pre"), F.when(unknown, F.lit(404)))
    reason = F.coalesce(F.col("_pre_reason"), F.when(unknown, F.lit("unknown_target")))
    r = r.withColumn("status", status).withColumn("reason", reason)
    patches = _last_values(r.where(F.col("status").isNull()), "target_id", USER_FIELDS)
    table, returning = _apply_patches(users, patches, USER_FIELDS)
    return ChangeResult(table=table, returning=returning.drop("_last_ts"), rejected=_rejections(r))


def users_delete(users: DataFrame, requests: DataFrame) -> ChangeResult:
    """Staff deletions (``user_delete``); returning holds id and email.  Their sales keep the ids."""
    res = _delete(users, requests, "user_delete", "user")
    return ChangeResult(table=res.table, returning=res.returning.select("id", "email"), rejected=res.rejected)


def staff_changes(users: DataFrame, requests: DataFrame, id_base: int | None = None) -> ChangeResult:
    """Staff creations, registrations, edits and deletions interleaved, applied in ``seq`` order.

    A new account needs an email that nobody holds at that point; edits and deletions free emails.  Edits may
    set an email that others hold.  New accounts have id ``id_base + seq``.
    """
    base = _base(users, id_base)
    added = _new_users(requests, ["user_create", "user_register"], None).drop("v", "body", "j_password").checkpoint()
    edits = _user_edits(requests).drop("v", "body").checkpoint()
    gone = requests.where(F.col("kind") == "user_delete").select("seq", "actor_role", "target_id")
    pre, why = _status((_not_admin(), 403, "forbidden"))
    gone = gone.withColumn("_pre", pre).withColumn("_pre_reason", why)
    calls = (_call(added, base + F.col("seq"), F.col("_email"), claims=True, sets=True)
             .unionByName(_call(edits, F.col("target_id"), _text("email"), needs=True, sets=_present("email")))
             .unionByName(_call(gone, F.col("target_id"), F.lit(None), needs=True, removes=True)))
    settled = settle_claims(users.select("id", F.col("email").alias("name")), calls)
    done = settled.where(F.col("code").isNull())
    rows = users.unionByName(_users_added(added.join(done, "seq", "left_semi"), base))
    patches = _last_values(edits.join(done, "seq", "left_semi"), "target_id", USER_FIELDS)
    table, edited = _apply_patches(rows, patches, USER_FIELDS)
    table = table.join(done.where("removes").select("id"), "id", "left_anti")
    requested = [x.select("seq", "_pre", "_pre_reason") for x in (added, edits, gone)]
    outcome = _outcome(requested[0].unionByName(requested[1]).unionByName(requested[2]), settled, "email_taken")
    return ChangeResult(table=table, returning=edited.drop("_last_ts"), rejected=_rejections(outcome))


# ---------------------------------------------------------------------------------------------
# Locations


def _name_rules(r: DataFrame) -> tuple[Column, Column]:
    name = _text("name")
    is_string = F.coalesce(J.kind_of(_j("name")) == "STRING", F.lit(False))
    blank = F.coalesce(name.rlike(JS_BLANK), F.lit(True))
    return (~F.col("is_obj") | ~is_string | blank), name


def locations_insert(locations: DataFrame, requests: DataFrame, id_base: int | None = None) -> ChangeResult:
    """New stores (``location_create``).  Blank names are 400; an exactly equal name held
    before or claimed earlier in the batch is 409.  Names are stored untrimmed."""
    r = _requests(requests, "location_create", ["name"])
    bad_name, name = _name_rules(r)
    r = r.withColumn("_name", name).withColumn("_bad", bad_name)
    valid = r.where(~_not_admin() & ~F.col("_bad"))
    held = locations.select(F.col("name").alias("_held")).distinct()
    fresh = valid.join(held, valid["_name"] == held["_held"], "left_anti")
    winners = _first_per_key(fresh, "_name").select("seq", F.lit(True).alias("_wins"))
    r = r.join(winners, "seq", "left")
    status, reason = _status(
        (_not_admin(), 403, "forbidden"),
        (F.col("_bad"), 400, "field_missing"),
        (F.col("_wins").isNull(), 409, "name_taken"),
    )
    r = r.withColumn("status", status).withColumn("reason", reason)
    base = _base(locations, id_base)
    added = r.where(F.col("status").isNull()).select((base + F.col("seq")).cast("bigint").alias("id"),
                                                     F.col("_name").alias("name"))
    return ChangeResult(table=locations.unionByName(added), returning=added, rejected=_rejections(r))


def _store_requests(requests: DataFrame, kind: str) -> DataFrame:
    r = _requests(requests, kind, ["name"])
    bad_name, name = _name_rules(r)
    r = r.withColumn("_name", name).withColumn("_bad", bad_name)
    pre_status, pre_reason = _status((_not_admin(), 403, "forbidden"),
                                     (F.col("_bad"), 400, "field_missing"))
    return r.withColumn("_pre", pre_status).withColumn("_pre_reason", pre_reason)


def _outcome(r: DataFrame, settled: DataFrame, taken: str) -> DataFrame:
    """Requests with status and reason: their own faults first, then what the claims decided."""
    r = r.join(settled.select("seq", "code"), "seq", "left")
    why = F.when(F.col("code") == 409, F.lit(taken)).when(F.col("code") == 404, F.lit("unknown_target"))
    return r.withColumn("status", F.coalesce("_pre", "code")).withColumn("reason", F.coalesce(F.col("_pre_reason"), why))


def _call(r: DataFrame, id_col: Column, name: Column, claims=False, needs=False, sets=False, removes=False) -> DataFrame:
    """The requests without faults of their own, as calls on the names that rows hold."""
    flags = {"claims": claims, "needs": needs, "sets": sets, "removes": removes}
    return r.where(F.col("_pre").isNull()).select(
        "seq", id_col.cast("bigint").alias("id"), name.cast("string").alias("name"),
        *[(v if isinstance(v, Column) else F.lit(v)).alias(k) for k, v in flags.items()])


def location_changes(locations: DataFrame, requests: DataFrame, id_base: int | None = None,
                     in_use: DataFrame | None = None) -> ChangeResult:
    """Store creations, renames and deletions interleaved, applied in ``seq`` order.

    A created store has id ``id_base + seq`` and can be renamed and deleted by later requests; a name that a
    rename or deletion frees can be taken again.  ``in_use`` holds the ``seq`` and ``reason`` of deletions
    whose store sales or items still use at that point (409); None: no store is in use.
    """
    created = _store_requests(requests, "location_create")
    renamed = _store_requests(requests, "location_rename")
    gone = requests.where(F.col("kind") == "location_delete").select("seq", "actor_role", "target_id")
    gone = (gone.join(in_use, "seq", "left") if in_use is not None
            else gone.withColumn("reason", F.lit(None).cast("string")))
    pre, why = _status((_not_admin(), 403, "forbidden"), (F.col("reason").isNotNull(), 409, "in_use"))
    gone = gone.withColumn("_pre", pre).withColumn("_pre_reason", F.when(pre == 409, F.col("reason")).otherwise(why)).drop("reason")
    calls = (_call(created, _base(locations, id_base) + F.col("seq"), F.col("_name"), claims=True, sets=True)
             .unionByName(_call(renamed, F.col("target_id"), F.col("_name"), claims=True, needs=True, sets=True))
             .unionByName(_call(gone, F.col("target_id"), F.lit(None), needs=True, removes=True)))
    settled = settle_claims(locations.select("id", "name"), calls)
    done = settled.where(F.col("code").isNull())
    last = done.groupBy("id").agg(F.max_by("name", F.when(F.col("sets"), F.col("seq"))).alias("_new"),
                                  F.max("removes").alias("_gone"))
    rows = locations.select("id", "name").join(last, "id", "full").where(~F.coalesce("_gone", F.lit(False)))
    table = rows.select("id", F.coalesce("_new", "name").alias("name"))
    returning = rows.where("_new IS NOT NULL").select("id", F.col("_new").alias("name"))
    requested = [x.select("seq", "_pre", "_pre_reason") for x in (created, renamed, gone)]
    outcome = _outcome(requested[0].unionByName(requested[1]).unionByName(requested[2]), settled, "name_taken")
    return ChangeResult(table=table, returning=returning, rejected=_rejections(outcome))


def locations_rename(locations: DataFrame, requests: DataFrame) -> ChangeResult:
    """Store renames (``location_rename``) applied one by one in ``seq`` order.

    First failing: not admin (403); name absent, not a string or blank (400);
    another store holds exactly this name at that point (409); unknown store (404).
    Renaming a store to its own name is accepted; names are stored untrimmed.
    """
    return location_changes(locations, requests.where(F.col("kind") == "location_rename"))


def locations_delete(locations: DataFrame, sales: DataFrame, items: DataFrame, requests: DataFrame) -> ChangeResult:
    """Store deletions (``location_delete``).  First failing: not admin (403); used by sales
    (409 with sales_count); used by items (409 with items_count); unknown or already deleted (404)."""
    r = requests.where(F.col("kind") == "location_delete").select("seq", "ts", "actor_role", "target_id")
    targets = r.select(F.col("target_id").alias("_t")).where(F.col("_t").isNotNull()).distinct()
    s = sales.select("id", "location_id").join(targets, F.col("location_id") == F.col("_t"), "left_semi")
    sc = s.dropDuplicates(["id"]).groupBy(F.col("location_id").alias("_sl")).agg(F.count(F.lit(1)).alias("sales_count"))
    ic = (items.join(targets, F.col("location_id") == F.col("_t"), "left_semi")
          .groupBy(F.col("location_id").alias("_il")).agg(F.count(F.lit(1)).alias("items_count")))
    r = r.join(sc, r["target_id"] == sc["_sl"], "left").join(ic, r["target_id"] == ic["_il"], "left")
    ids = locations.select(F.col("id").alias("_row"))
    r = r.join(ids, r["target_id"] == ids["_row"], "left")
    in_use = F.col("sales_count").isNotNull() | F.col("items_count").isNotNull()
    candidates = r.where(~_not_admin() & ~in_use & F.col("_row").isNotNull())
    winners = _first_per_key(candidates, "target_id").select("seq", F.lit(True).alias("_wins"))
    r = r.join(winners, "seq", "left")
    status, reason = _status(
        (_not_admin(), 403, "forbidden"),
        (F.col("sales_count").isNotNull(), 409, "used_by_sales"),
        (F.col("items_count").isNotNull(), 409, "used_by_items"),
        (F.col("_wins").isNull(), 404, "unknown_target"),
    )
    r = r.withColumn("status", status).withColumn("reason", reason)
    deleted = r.where(F.col("status").isNull()).select(F.col("target_id").alias("_del"))
    rejected = r.where(F.col("status").isNotNull()).select(
        "seq", F.col("status").cast("int"), "reason",
        F.when(F.col("reason") == "used_by_sales", F.col("sales_count"))
        .when(F.col("reason") == "used_by_items", F.col("items_count")).alias("count"),
    )
    return ChangeResult(
        table=locations.join(deleted, locations["id"] == deleted["_del"], "left_anti"),
        returning=locations.join(deleted, locations["id"] == deleted["_del"], "left_semi"),
        rejected=rejected,
    )


# ---------------------------------------------------------------------------------------------
# Settings

SETTINGS_FIELDS = {
    "shop_name": "string", "tax_rate": "decimal(7,4)", "currency": "string", "receipt_header": "string",
    "receipt_footer": "string", "low_stock_threshold": "int", "locations": "json",
}


def _settings_value(f: str, dtype: str) -> Column:
    if dtype == "json":
        return _j(f)
    return typed(f, dtype)


def settings_upsert(settings: DataFrame, requests: DataFrame, id_base: int | None = None,
                    default_shop_name: str = inventory.DEFAULT_SHOP_NAME) -> ChangeResult:
    """Settings changes (``settings_update``).

    With rows present, each accepted request edits the row with the highest id: a
    present field sets the column (null clears; locations is stored as JSON text,
    null as the text ``null``), no field present is 400, and updated_at is the
    request time.  With an empty table the first accepted request inserts a row
    (falsy fields replaced by the defaults) and later requests edit it.
    """
    r = _requests(requests, "settings_update", list(SETTINGS_FIELDS)).drop("v", "body").checkpoint()
    any_field = bad_cast = bad_insert = F.lit(False)
    for f, dtype in SETTINGS_FIELDS.items():
        any_field = any_field | _present(f)
        if dtype != "json":
            bad_cast = bad_cast | _uncastable(f, dtype)
            bad_insert = bad_insert | (_truthy(f) & _uncastable(f, dtype))  # falsy values become defaults
    pre_status, pre_reason = _status(
        (_not_admin(), 403, "forbidden"),
        (~F.col("is_obj"), 400, "bad_body"),
        (bad_cast, 400, "bad_value"),
    )
    has_rows = settings.agg(F.count(F.lit(1))).scalar() > 0
    first_valid = r.where(~_not_admin() & F.col("is_obj") & ~bad_insert).agg(F.min("seq")).scalar()
    r = r.withColumn("_insert", F.coalesce(~has_rows & (F.col("seq") == first_valid), F.lit(False)))
    r = r.withColumn("_pre", F.when(~F.col("_insert"), pre_status)).withColumn("_pre_reason", F.when(~F.col("_insert"), pre_reason))
    status = F.coalesce(F.col("_pre"), F.when(~F.col("_insert") & ~any_field, F.lit(400)))
    reason = F.coalesce(F.col("_pre_reason"), F.when(~F.col("_insert") & ~any_field, F.lit("no_change")))
    r = r.withColumn("status", status).withColumn("reason", reason)
    ok = r.where(F.col("status").isNull())

    def dflt(f: str, value) -> Column:
        return F.when(_truthy(f), _settings_value(f, SETTINGS_FIELDS[f])).otherwise(value)

    base = _base(settings, id_base)
    inserted = ok.where(F.col("_insert")).select(
        (base + F.col("seq")).cast("bigint").alias("id"),
        dflt("shop_name", F.lit(default_shop_name)).alias("shop_name"),
        dflt("tax_rate", F.lit(inventory.DEFAULT_TAX_RATE)).cast("decimal(7,4)").alias("tax_rate"),
        dflt("currency", F.lit(inventory.DEFAULT_CURRENCY)).alias("currency"),
        dflt("receipt_header", F.lit(inventory.DEFAULT_RECEIPT_HEADER)).alias("receipt_header"),
        dflt("receipt_footer", F.lit(inventory.DEFAULT_RECEIPT_FOOTER)).alias("receipt_footer"),
        dflt("low_stock_threshold", F.lit(inventory.DEFAULT_LOW_STOCK_THRESHOLD)).cast("int").alias("low_stock_threshold"),
        dflt("locations", F.lit(inventory.DEFAULT_LOCATIONS)).alias("locations"),
        F.col("ts").alias("updated_at"),
    )
    table = settings.unionByName(inserted)
    target = table.agg(F.max("id")).scalar()
    edits = ok.where(~F.col("_insert")).withColumn("_target", target)
    fields = {f: ("string" if d == "json" else d) for f, d in SETTINGS_FIELDS.items()}
    aggs = [F.max(F.when(_present(f), F.struct(F.col("seq"), _settings_value(f, d).alias("v")))).alias(f"_last_{f}")
            for f, d in SETTINGS_FIELDS.items()]
    last = edits.groupBy(F.col("_target").alias("_key")).agg(*aggs, F.max_by(F.col("ts"), F.col("seq")).alias("_last_ts"))
    j = table.join(last, table["id"] == last["_key"], "left")
    cols = []
    for c in table.columns:
        if c in fields:
            cols.append(F.when(F.col(f"_last_{c}").isNotNull(), F.col(f"_last_{c}.v")).otherwise(F.col(c))
                        .cast(table.schema[c].dataType).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce(F.col("_last_ts"), F.col("updated_at")).alias("updated_at"))
        else:
            cols.append(F.col(c))
    new = j.select(*cols, F.col("_key").isNotNull().alias("_edited"))
    returning = new.where("_edited").drop("_edited").unionByName(inserted).dropDuplicates(["id"])
    return ChangeResult(table=new.drop("_edited"), returning=returning, rejected=_rejections(r))


ITEM_KINDS = ["item_create", "item_update", "item_delete"]


def item_changes(items: DataFrame, requests: DataFrame, id_base: int | None = None) -> CatalogueChanges:
    """Item creations, edits and deletions interleaved in one batch, applied in ``seq`` order.

    Each kind keeps its own rules.  Order across kinds is resolved per item from
    when it exists: an item created at seq ``c`` (id ``id_base + c``) exists after
    ``c``; it stops existing at the first accepted delete after it began.  An edit
    is accepted only while its item exists, a delete only for the first delete in
    that span; the rest are 404.  The last accepted edit of each field wins.
    """
    created = items_insert(items, requests, id_base=id_base)
    base = F.lit(id_base).cast("bigint") if id_base is not None else _max_id(items)
    added = created.returning.withColumn("_born", F.col("id") - base).checkpoint()
    rows = items.withColumn("_born", F.lit(None).cast("bigint")).unionByName(added)
    alive = rows.select(F.col("id").alias("_row"), "_born")

    d = requests.where(F.col("kind") == "item_delete").select("seq", "actor_role", "target_id")
    d = d.join(alive, d["target_id"] == alive["_row"], "left")
    can_delete = ~_not_admin() & F.col("_row").isNotNull() & (F.col("_born").isNull() | (F.col("seq") > F.col("_born")))
    died = d.where(can_delete).groupBy(F.col("target_id").alias("_t")).agg(F.min("seq").alias("_died")).checkpoint()
    d = d.join(died, d["target_id"] == died["_t"], "left")
    dstatus, dreason = _status((_not_admin(), 403, "forbidden"),
                               (~F.coalesce(F.col("seq") == F.col("_died"), F.lit(False)), 404, "unknown_target"))
    d = d.withColumn("status", dstatus).withColumn("reason", dreason)

    u = _requests(requests, "item_update", list(ITEM_FIELDS)).drop("v", "body").checkpoint()
    any_field = F.lit(False)
    bad_cast = F.lit(False)
    for f, dtype in ITEM_FIELDS.items():
        any_field = any_field | _present(f)
        bad_cast = bad_cast | _uncastable(f, dtype)
    u = u.join(alive, u["target_id"] == alive["_row"], "left").join(died, u["target_id"] == died["_t"], "left")
    exists = (F.col("_row").isNotNull() & (F.col("_born").isNull() | (F.col("seq") > F.col("_born")))
              & (F.col("_died").isNull() | (F.col("seq") < F.col("_died"))))
    ustatus, ureason = _status(
        (_not_admin(), 403, "forbidden"),
        (~F.col("is_obj"), 400, "bad_body"),
        (~any_field, 400, "no_change"),
        (bad_cast, 400, "bad_value"),
        (~exists, 404, "unknown_target"),
    )
    u = u.withColumn("status", ustatus).withColumn("reason", ureason).checkpoint()
    patches = _last_values(u.where(F.col("status").isNull()), "target_id", ITEM_FIELDS)
    patched, edited = _apply_patches(rows.drop("_born"), patches, ITEM_FIELDS)
    gone = died.select(F.col("_t").alias("_gone"))
    table = patched.join(gone, patched["id"] == gone["_gone"], "left_anti")
    rejected = created.rejected.unionByName(_rejections(d)).unionByName(_rejections(u))
    yes, none = F.lit(True), F.lit(None)
    events = (
        added.select(F.col("_born").alias("seq"), "id", yes.alias("exists"), yes.alias("restocks"), "quantity",
                     yes.alias("moves"), "location_id")
        .unionByName(u.where(F.col("status").isNull()).select(
            "seq", F.col("target_id").alias("id"), yes.alias("exists"), _present("quantity").alias("restocks"),
            typed("quantity", "int").alias("quantity"), _present("location_id").alias("moves"),
            typed("location_id", "bigint").alias("location_id")))
        .unionByName(died.select(
            F.col("_died").alias("seq"), F.col("_t").alias("id"), F.lit(False).alias("exists"), yes.alias("restocks"),
            none.cast("int").alias("quantity"), yes.alias("moves"), none.cast("bigint").alias("location_id"))))
    return CatalogueChanges(table=table, returning=edited.drop("_last_ts"), rejected=rejected, events=events)
