"""A plain-Python model of the shop's request rules, applied one request at a time.

Used only by tests as an independent brute-force check of the bulk Spark jobs.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

MISSING = object()
WHOLE = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def parse(body):
    try:
        return json.loads(body, parse_float=Decimal)
    except (TypeError, ValueError):
        return MISSING


def truthy(v) -> bool:
    if v is MISSING or v is None or v is False:
        return False
    if isinstance(v, str):
        return v != ""
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        return v != 0
    return True


def text(v):
    if v is MISSING or v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else str(v)
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v)


def whole(v):
    t = text(v)
    if t is None or not WHOLE.match(t):
        return None
    return int(t.strip())


def get(obj, key):
    return obj.get(key, MISSING) if isinstance(obj, dict) else MISSING


def serial_checkout(requests, stock):
    """requests: list of dicts (seq, actor_role, body) in any order; stock: {id: quantity or None}.

    Returns ({seq: (status, line_pos, item_id, available, requested)}, final stock).
    """
    left = {k: (0 if v is None else v) for k, v in stock.items()}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        seq = r["seq"]
        if r["actor_role"] not in ("admin", "cashier"):
            out[seq] = ("forbidden", None, None, None, None)
            continue
        b = parse(r["body"])
        if not isinstance(b, dict):
            out[seq] = ("bad_body", None, None, None, None)
            continue
        items = get(b, "items")
        if not isinstance(items, list) or len(items) == 0:
            out[seq] = ("no_items", None, None, None, None)
            continue
        if not truthy(get(b, "total")) or not truthy(get(b, "payment_method")):
            out[seq] = ("no_total_or_method", None, None, None, None)
            continue
        if not truthy(get(b, "location_id")) or not truthy(get(b, "served_by_cashier_id")):
            out[seq] = ("no_location_or_server", None, None, None, None)
            continue
        taken = {}
        result = None
        for pos, line in enumerate(items):
            idv, qv = get(line, "id"), get(line, "qty")
            q = whole(qv)
            iid = whole(idv)
            if not truthy(idv) or q is None or q <= 0:
                result = ("invalid_line", pos, iid, None, None)
                break
            if iid not in left:
                result = ("unknown_item", pos, iid, None, None)
                break
            avail = left[iid] - taken.get(iid, 0)
            if q > avail:
                result = ("insufficient_stock", pos, iid, avail, q)
                break
            taken[iid] = taken.get(iid, 0) + q
        if result is None:
            for iid, q in taken.items():
                left[iid] -= q
            result = ("accepted", None, None, None, None)
        out[seq] = result
    return out, left


JS_BLANK = re.compile("^[\\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]*$")
NUMBER = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def cast(v, dtype):
    """A JSON value cast to a column type; raises ValueError when it cannot be."""
    if v is None:
        return None
    if dtype == "string":
        return text(v)
    t = text(v)
    if dtype in ("int", "bigint"):
        if t is None or not WHOLE.match(t):
            raise ValueError(t)
        n = int(t.strip())
        if dtype == "int" and not -2**31 <= n < 2**31:
            raise ValueError(t)
        return n
    if dtype.startswith("decimal"):
        if t is None or not NUMBER.match(t):
            raise ValueError(t)
        p, s = (int(x) for x in dtype[8:-1].split(","))
        try:
            d = Decimal(t.strip()).quantize(Decimal(1).scaleb(-s))
        except InvalidOperation as e:
            raise ValueError(t) from e
        if abs(d) >= Decimal(10) ** (p - s):
            raise ValueError(t)
        return d
    raise AssertionError(dtype)


def castable(v, dtype) -> bool:
    try:
        cast(v, dtype)
        return True
    except ValueError:
        return False


def _sorted(reqs, kind):
    return sorted((r for r in reqs if r["kind"] == kind), key=lambda r: r["seq"])


def serial_items_insert(items, reqs, fields, base):
    out, rej = dict(items), {}
    for r in _sorted(reqs, "item_create"):
        b = parse(r["body"])
        if r["actor_role"] != "admin":
            rej[r["seq"]] = 403
            continue
        if not isinstance(b, dict) or not truthy(get(b, "name")) or not truthy(get(b, "price")):
            rej[r["seq"]] = 400
            continue
        if any(truthy(get(b, f)) and not castable(get(b, f), t) for f, t in fields.items()):
            rej[r["seq"]] = 400
            continue
        row = {f: (cast(get(b, f), t) if truthy(get(b, f)) else None) for f, t in fields.items()}
        row["name"] = text(get(b, "name"))
        row["description"] = row["description"] if truthy(get(b, "description")) else ""
        row["quantity"] = row["quantity"] if truthy(get(b, "quantity")) else 0
        row["id"] = base + r["seq"]
        row["created_at"] = r["ts"]
        out[row["id"]] = row
    return out, rej


def serial_patch(table, reqs, kind, fields, role_check=None):
    out, rej = {k: dict(v) for k, v in table.items()}, {}
    for r in _sorted(reqs, kind):
        b = parse(r["body"])
        if r["actor_role"] != "admin":
            rej[r["seq"]] = 403
            continue
        if not isinstance(b, dict):
            rej[r["seq"]] = 400
            continue
        if role_check and "role" in b and b["role"] not in ("admin", "cashier"):
            rej[r["seq"]] = 400
            continue
        present = [f for f in fields if f in b]
        if not present or any(b[f] is not None and not castable(b[f], fields[f]) for f in present):
            rej[r["seq"]] = 400
            continue
        if r["target_id"] not in out:
            rej[r["seq"]] = 404
            continue
        for f in present:
            out[r["target_id"]][f] = cast(b[f], fields[f])
    return out, rej


def serial_delete(table, reqs, kind):
    out, rej = dict(table), {}
    for r in _sorted(reqs, kind):
        if r["actor_role"] != "admin":
            rej[r["seq"]] = 403
        elif r["target_id"] not in out:
            rej[r["seq"]] = 404
        else:
            del out[r["target_id"]]
    return out, rej


def serial_users_add(users, reqs, kind, base, open_registration):
    out, rej = dict(users), {}
    held = {u["email"] for u in users.values() if u["email"] is not None}
    for r in _sorted(reqs, kind):
        b = parse(r["body"])
        if not open_registration and r["actor_role"] != "admin":
            rej[r["seq"]] = 403
            continue
        if not isinstance(b, dict) or not all(truthy(get(b, f)) for f in ("email", "password", "role")):
            rej[r["seq"]] = 400
            continue
        if not open_registration and b["role"] not in ("admin", "cashier"):
            rej[r["seq"]] = 400
            continue
        email = text(b["email"])
        if email in held:
            rej[r["seq"]] = 409
            continue
        held.add(email)
        out[base + r["seq"]] = {"id": base + r["seq"], "email": email, "role": text(b["role"]),
                                "name": text(b["name"]) if truthy(get(b, "name")) else None,
                                "surname": text(b["surname"]) if truthy(get(b, "surname")) else None,
                                "created_at": r["ts"]}
    return out, rej


def _bad_name(b):
    return not isinstance(b, dict) or not isinstance(get(b, "name"), str) or bool(JS_BLANK.match(b["name"]))


def serial_locations_insert(locs, reqs, base):
    out, rej = dict(locs), {}
    for r in _sorted(reqs, "location_create"):
        b = parse(r["body"])
        if r["actor_role"] != "admin":
            rej[r["seq"]] = 403
        elif _bad_name(b):
            rej[r["seq"]] = 400
        elif b["name"] in out.values():
            rej[r["seq"]] = 409
        else:
            out[base + r["seq"]] = b["name"]
    return out, rej


def serial_locations_rename(locs, reqs):
    out, rej = dict(locs), {}
    for r in _sorted(reqs, "location_rename"):
        b = parse(r["body"])
        if r["actor_role"] != "admin":
            rej[r["seq"]] = 403
        elif _bad_name(b):
            rej[r["seq"]] = 400
        elif any(n == b["name"] and i != r["target_id"] for i, n in out.items()):
            rej[r["seq"]] = 409
        elif r["target_id"] not in out:
            rej[r["seq"]] = 404
        else:
            out[r["target_id"]] = b["name"]
    return out, rej


def serial_locations_delete(locs, sale_locations, item_locations, reqs):
    out, rej = dict(locs), {}
    for r in _sorted(reqs, "location_delete"):
        t = r["target_id"]
        if r["actor_role"] != "admin":
            rej[r["seq"]] = 403
        elif t in sale_locations:
            rej[r["seq"]] = 409
        elif t in item_locations:
            rej[r["seq"]] = 409
        elif t not in out:
            rej[r["seq"]] = 404
        else:
            del out[t]
    return out, rej


def serial_offers_decide(offers, reqs):
    out, rej = {k: dict(v) for k, v in offers.items()}, {}
    for r in _sorted(reqs, "offer_decide"):
        b = parse(r["body"])
        if r["actor_role"] != "admin":
            rej[r["seq"]] = 403
            continue
        if (not isinstance(b, dict) or not truthy(get(b, "offer_id"))
                or get(b, "status") not in ("approved", "rejected")):
            rej[r["seq"]] = 400
            continue
        oid = whole(b["offer_id"])
        if oid not in out:
            rej[r["seq"]] = 404
            continue
        out[oid]["status"] = b["status"]
        out[oid]["updated_at"] = r["ts"]
    return out, rej


def serial_item_changes(items, reqs, fields, base):
    """Item creates, edits and deletes interleaved, applied one by one in seq order."""
    out, rej = {k: dict(v) for k, v in items.items()}, {}
    kinds = ("item_create", "item_update", "item_delete")
    for r in sorted((r for r in reqs if r["kind"] in kinds), key=lambda r: r["seq"]):
        if r["kind"] == "item_create":
            added, bad = serial_items_insert({}, [r], fields, base)
            rej.update(bad)
            out.update(added)
        elif r["kind"] == "item_update":
            new, bad = serial_patch(out, [r], "item_update", fields)
            rej.update(bad)
            out = new
        else:
            new, bad = serial_delete(out, [r], "item_delete")
            rej.update(bad)
            out = new
    return out, rej


def serial_stock_check(requests, stock):
    """Each line of each parsable sale request tested alone against current stock."""
    out = {}
    for r in requests:
        b = parse(r["body"])
        if not isinstance(b, dict) or not isinstance(get(b, "items"), list):
            continue
        taken = {}
        for pos, line in enumerate(b["items"]):
            q = whole(get(line, "qty"))
            iid = whole(get(line, "id"))
            if not truthy(get(line, "id")) or q is None or q <= 0:
                out[(r["seq"], pos)] = ("invalid_line", iid, None, q)
            elif iid not in stock:
                out[(r["seq"], pos)] = ("unknown_item", iid, None, q)
            else:
                avail = (stock[iid] or 0) - taken.get(iid, 0)
                out[(r["seq"], pos)] = ("insufficient_stock" if q > avail else "ok", iid, avail, q)
                taken[iid] = taken.get(iid, 0) + q
    return out


def js_number(v):
    """A JSON value read as a JavaScript number; None stands for NaN."""
    if v is MISSING or isinstance(v, (list, dict)):
        return None
    if v is None:
        return Decimal(0)
    if isinstance(v, bool):
        return Decimal(1 if v else 0)
    if isinstance(v, (int, float, Decimal)):
        return Decimal(str(v))
    t = v.strip()
    if t == "":
        return Decimal(0)
    return Decimal(t) if NUMBER.match(t) else None


def serial_checkout_legacy(requests, stock):
    left = dict(stock)
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        seq = r["seq"]
        if r["actor_role"] not in ("admin", "cashier"):
            out[seq] = ("forbidden", None, None, None)
            continue
        b = parse(r["body"])
        total = get(b, "total")
        if (not isinstance(b, dict) or not isinstance(get(b, "items"), list)
                or isinstance(total, bool) or not isinstance(total, (int, float, Decimal))
                or not truthy(get(b, "payment_method"))):
            out[seq] = ("bad_request", None, None, None)
            continue
        taken, result = {}, None
        for pos, line in enumerate(b["items"]):
            q, i = js_number(get(line, "qty")), js_number(get(line, "id"))
            iid = int(i) if i is not None and i == i.to_integral_value() else None
            if q is None or i is None or q != q.to_integral_value() or q <= 0 or i != i.to_integral_value():
                result = ("invalid_line", pos, iid, None)
                break
            q = int(q)
            if left.get(iid) is None or left[iid] - taken.get(iid, 0) < q:
                result = ("insufficient_stock", pos, iid, None)
                break
            taken[iid] = taken.get(iid, 0) + q
        if result is None:
            for iid, q in taken.items():
                left[iid] -= q
            result = ("accepted", None, None, "card" if b["payment_method"] == "card" else "cash")
        out[seq] = result
    return out, left


SETTINGS_TYPES = {"shop_name": "string", "tax_rate": "decimal(7,4)", "currency": "string",
                  "receipt_header": "string", "receipt_footer": "string", "low_stock_threshold": "int"}
SETTINGS_DEFAULTS = {"shop_name": "My Shop", "tax_rate": Decimal(0), "currency": "GEL",
                     "receipt_header": "Thank you for shopping with us!", "receipt_footer": "Please come again",
                     "low_stock_threshold": 5}


def serial_settings(settings, reqs, base):
    out, rej = {k: dict(v) for k, v in settings.items()}, {}
    for r in _sorted(reqs, "settings_update"):
        b = parse(r["body"])
        if r["actor_role"] != "admin":
            rej[r["seq"]] = 403
            continue
        if not isinstance(b, dict) or any(f in b and b[f] is not None and not castable(b[f], t)
                                          for f, t in SETTINGS_TYPES.items()):
            rej[r["seq"]] = 400
            continue
        if not out:
            row = {f: (cast(b[f], t) if truthy(get(b, f)) else SETTINGS_DEFAULTS[f]) for f, t in SETTINGS_TYPES.items()}
            row["locations"] = json.dumps(b["locations"]) if truthy(get(b, "locations")) else "[]"
            row["id"], row["updated_at"] = base + r["seq"], r["ts"]
            out[row["id"]] = row
            continue
        present = [f for f in [*SETTINGS_TYPES, "locations"] if f in b]
        if not present:
            rej[r["seq"]] = 400
            continue
        row = out[max(out)]
        for f in present:
            row[f] = json.dumps(b[f]) if f == "locations" else cast(b[f], SETTINGS_TYPES[f])
        row["updated_at"] = r["ts"]
    return out, rej


def serial_locations_create_rename(locs, reqs, base):
    """Creations and renames interleaved; a created store can be renamed later."""
    out, rej = dict(locs), {}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        if r["kind"] == "location_create":
            out, refused = serial_locations_insert(out, [r], base)
        elif r["kind"] == "location_rename":
            out, refused = serial_locations_rename(out, [r])
        else:
            continue
        rej.update(refused)
    return out, rej


def serial_replay(tables, calls, base, fields, user_fields):
    """Every kind of call applied one by one in seq order.  ``tables``: {table: {id: row}}, changed in place.

    ``base``: {table: id base}.  Returns {seq: code or None}.
    """
    items, users, stores, offers = (tables[t] for t in ("stock_items", "staff", "shop_locations", "shop_offers"))
    sold_at = {r["location_id"] for r in tables["pos_sales"].values()}
    codes = {}
    for r in sorted(calls, key=lambda r: r["seq"]):
        seq, kind, one, target = r["seq"], r["kind"], [r], r["target_id"]
        rejected, new = {}, None
        if kind == "sale_create":
            lines = get(parse(r["body"]), "items")
            named = {whole(get(x, "id")) for x in lines} if isinstance(lines, list) else set()
            out, left = serial_checkout(one, {i: items[i]["quantity"] for i in named if i in items})
            status = out[seq][0]
            if status == "accepted":
                for i, n in left.items():
                    items[i]["quantity"] = n
                sold_at.add(whole(parse(r["body"])["location_id"]))
                tables["pos_sales"][base["pos_sales"] + seq] = {"location_id": whole(parse(r["body"])["location_id"])}
            else:
                rejected = {seq: {"forbidden": 403, "unknown_item": 404}.get(status, 400)}
        elif kind == "item_create":
            new, rejected = serial_items_insert({}, one, fields, base["stock_items"])
            items.update(new)
        elif kind in ("item_update", "user_update"):
            table = items if kind == "item_update" else users
            new, rejected = serial_patch({target: table[target]} if target in table else {}, one, kind,
                                         fields if kind == "item_update" else user_fields, kind == "user_update")
            table.update(new)
        elif kind in ("item_delete", "user_delete"):
            table = items if kind == "item_delete" else users
            if r["actor_role"] != "admin":
                rejected = {seq: 403}
            elif table.pop(target, None) is None:
                rejected = {seq: 404}
        elif kind in ("user_create", "user_register"):
            new, rejected = serial_users_add(users, one, kind, base["staff"], kind == "user_register")
            users.update(new)
        elif kind == "location_create":
            new, rejected = serial_locations_insert(stores, one, base["shop_locations"])
            stores.update(new)
        elif kind == "location_rename":
            new, rejected = serial_locations_rename(stores, one)
            stores.update(new)
        elif kind == "location_delete":
            new, rejected = serial_locations_delete(
                stores, sold_at - {None}, {x["location_id"] for x in items.values()} - {None}, one)
            if not rejected:
                del stores[target]
        elif kind == "offer_create":
            b = parse(r["body"])
            if r["actor_role"] not in ("admin", "cashier"):
                rejected = {seq: 403}
            elif not truthy(get(b, "from_shop")) or not truthy(get(b, "items")):
                rejected = {seq: 400}
            else:
                offers[base["shop_offers"] + seq] = {"status": "pending", "updated_at": r["ts"]}
        elif kind == "offer_decide":
            named = whole(get(parse(r["body"]), "offer_id"))
            new, rejected = serial_offers_decide({named: offers[named]} if named in offers else {}, one)
            offers.update(new)
        elif kind == "settings_update":
            new, rejected = serial_settings(tables["shop_settings"], one, base["shop_settings"])
            tables["shop_settings"].update(new)
        else:
            rejected = {seq: 404}
        codes[seq] = rejected.get(seq)
    return codes
