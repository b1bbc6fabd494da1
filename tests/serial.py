"""Plain-Python serial replays of the request rules, used as brute-force
checks of the distributed jobs on small tables."""

from __future__ import annotations

import pandas as pd


def stock_moves(products: pd.DataFrame, requests: pd.DataFrame) -> dict[int, tuple]:
    stock = {int(r.id): int(r.current_stock) for r in products.itertuples() if r.is_active is True}
    out = {}
    for r in requests.drop_duplicates("seq").sort_values("seq").itertuples():
        q = None if pd.isna(r.quantity) else int(r.quantity)
        notes_long = isinstance(r.notes, str) and len(r.notes) > 500
        if pd.isna(r.product_id) or q is None or q < 1 or r.transaction_type not in ("inward", "outward") or notes_long:
            out[r.seq] = (False, "invalid", None, None)
            continue
        pid = int(r.product_id)
        if pid not in stock:
            out[r.seq] = (False, "not_found", None, None)
            continue
        bal = stock[pid]
        if r.transaction_type == "outward" and q > bal:
            out[r.seq] = (False, "insufficient_stock", None, None)
            continue
        new = bal + q if r.transaction_type == "inward" else bal - q
        stock[pid] = new
        out[r.seq] = (True, None, bal, new)
    return out


def settle_carts(demand: pd.DataFrame) -> dict[int, bool]:
    """Serial cart acceptance over ``seq, product_id, qty, _stock`` rows."""
    left: dict[int, int] = {}
    out = {}
    demand = demand.rename(columns={"_stock": "stock"})
    for seq, rows in demand.sort_values(["seq", "product_id"]).groupby("seq", sort=True):
        fits = all(left.setdefault(int(r.product_id), int(r.stock)) >= int(r.qty) for r in rows.itertuples())
        if fits:
            for r in rows.itertuples():
                left[int(r.product_id)] -= int(r.qty)
        out[int(seq)] = fits
    return out


def _num(v):
    """A number given as a JSON number or numeric text, else None."""
    import re

    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return v
    if isinstance(v, str) and re.fullmatch(r"[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?", v):
        return float(v)
    return None


def _whole(v):
    import re

    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v.is_integer() else None
    if isinstance(v, str) and re.fullmatch(r"[-+]?[0-9]+", v):
        return int(v)
    return None


def _email_ok(text: str) -> bool:
    import re

    return re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", text) is not None


def _text(v):
    import json

    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def cart_errors(body: str) -> set[str]:
    """Failing fields of one checkout body."""
    import json

    try:
        v = json.loads(body)
    except (TypeError, ValueError):
        return {"body"}
    if not isinstance(v, dict):
        return {"body"}
    bad = set()
    if v.get("paymentMethod") not in ("cash", "card", "bank_transfer") or not isinstance(v.get("paymentMethod"), str):
        bad.add("paymentMethod")
    items = v.get("items")
    if not isinstance(items, list) or not items:
        bad.add("items")
    for i, it in enumerate(items if isinstance(items, list) else []):
        it = it if isinstance(it, dict) else {}
        if it.get("productId") is None:
            bad.add(f"items[{i}].productId")
        q = _whole(it.get("quantity"))
        if q is None or q < 1:
            bad.add(f"items[{i}].quantity")
        p = _num(it.get("unitPrice"))
        if p is None or p < 0:
            bad.add(f"items[{i}].unitPrice")
    for k in ("subtotal", "tax", "totalAmount"):
        n = _num(v.get(k))
        if n is None or n < 0:
            bad.add(k)
    name = _text(v.get("customerName"))
    if name is not None and len(name.strip()) > 255:
        bad.add("customerName")
    email = _text(v.get("customerEmail"))
    if email not in (None, "") and not _email_ok(email.strip().lower()):
        bad.add("customerEmail")
    phone = _text(v.get("customerPhone"))
    if phone is not None and len(phone) > 50:
        bad.add("customerPhone")
    return bad


def lockouts(attempts, staff) -> dict[int, tuple]:
    """Serial lockout replay over access-log rows (pandas frames)."""
    import pandas as pd

    a = attempts[(attempts.resource == "auth") & (attempts.action == "login") & attempts.user_id.notna()
                 & attempts.login_outcome.notna()].drop_duplicates("seq").sort_values(["user_id", "ts", "seq"])
    users = {int(r.id): r for r in staff.itertuples()}
    out = {}
    lock = pd.Timedelta(minutes=15)
    state = {}
    for r in a.itertuples():
        uid = int(r.user_id)
        if uid not in users:
            out[int(r.seq)] = ("unknown_user", None, None, None)
            continue
        u = users[uid]
        if uid not in state:
            state[uid] = [0 if pd.isna(u.failed_attempts) else int(u.failed_attempts),
                          None if pd.isna(u.locked_until) else u.locked_until,
                          None if pd.isna(u.last_login) else u.last_login]
        s = state[uid]
        t, kind = r.ts, r.login_outcome
        if s[1] is not None and s[1] > t and kind != "unlock":
            outcome = "refused"
        elif kind == "success":
            outcome, s[0], s[1], s[2] = "success", 0, None, t
        elif kind == "bad_password":
            s[0] += 1
            if s[0] >= 5:
                outcome, s[1] = "locked", t + lock
            else:
                outcome = "failed"
        elif kind == "bad_second_factor":
            outcome = "second_factor_failed"
        elif kind == "unlock" and u.is_active is True:
            outcome, s[0], s[1], s[2] = "unlocked", 0, None, t
        else:
            outcome = "refused"
        out[int(r.seq)] = (outcome, s[0], s[1], s[2])
    return out


def _blank(v) -> bool:
    return v is None or _text(v).strip() == ""


def _load_object(body):
    import json

    if body is None:
        return {}, False
    try:
        v = json.loads(body)
    except ValueError:
        return None, True
    return (v, False) if isinstance(v, dict) else (None, True)


def admin_errors(kind: str, body) -> set[str]:
    v, malformed = _load_object(body)
    if malformed:
        return {"body"}
    bad = set()

    def num_bad(x):
        n = _num(x)
        return n is None or n < 0

    def whole_bad(x):
        n = _whole(x)
        return n is None or n < 0

    roles = ("admin", "inventory_manager", "sales_staff")
    if kind == "create_product":
        for k in ("name", "sku"):
            if _blank(v.get(k)):
                bad.add(k)
        if num_bad(v.get("unit_price")):
            bad.add("unit_price")
        if v.get("cost_price") is not None and num_bad(v["cost_price"]):
            bad.add("cost_price")
        for k in ("current_stock", "minimum_stock"):
            if v.get(k) is not None and whole_bad(v[k]):
                bad.add(k)
    elif kind == "update_product":
        if "name" in v and _blank(v["name"]):
            bad.add("name")
        if "unit_price" in v and num_bad(v["unit_price"]):
            bad.add("unit_price")
        if v.get("cost_price") is not None and num_bad(v["cost_price"]):
            bad.add("cost_price")
        if "minimum_stock" in v and whole_bad(v["minimum_stock"]):
            bad.add("minimum_stock")
    elif kind == "refund_sale":
        if v.get("reason") is not None and len(_text(v["reason"])) > 500:
            bad.add("reason")
    elif kind in ("register_user", "update_user", "update_profile"):
        def given(k):
            return v.get(k) is not None and _text(v[k]) != ""

        check_all = kind == "register_user"
        e = v.get("email")
        if (check_all and e is None) or ((check_all or given("email")) and e is not None
                                          and not _email_ok(_text(e).strip().lower())):
            bad.add("email")
        u = v.get("username")
        if (check_all and u is None) or ((check_all or given("username")) and u is not None
                                          and not 3 <= len(_text(u).strip()) <= 50):
            bad.add("username")
        r = v.get("role")
        if r is not None and (check_all or given("role")) and r not in roles:
            bad.add("role")
    return bad


def create_products(products, requests) -> dict[int, tuple]:
    skus = set(products.sku.dropna())
    out = {}
    reqs = requests[requests.kind == "create_product"].drop_duplicates("seq").sort_values("seq")
    for r in reqs.itertuples():
        body = None if pd.isna(r.body) else r.body
        v, malformed = _load_object(body)
        if malformed or body is None:
            out[int(r.seq)] = (False, "malformed")
            continue
        if admin_errors("create_product", body):
            out[int(r.seq)] = (False, "invalid")
            continue
        sku = _text(v.get("sku")).strip()
        if sku in skus:
            out[int(r.seq)] = (False, "duplicate_sku")
            continue
        skus.add(sku)
        out[int(r.seq)] = (True, None)
    return out


def register_users(staff, requests) -> dict[int, tuple]:
    emails = {e.lower() for e in staff.email.dropna()}
    names = set(staff.username.dropna())
    out = {}
    reqs = requests[requests.kind == "register_user"].drop_duplicates("seq").sort_values("seq")
    for r in reqs.itertuples():
        body = None if pd.isna(r.body) else r.body
        v, malformed = _load_object(body)
        if malformed or body is None:
            out[int(r.seq)] = (False, "malformed")
            continue
        if admin_errors("register_user", body):
            out[int(r.seq)] = (False, "invalid")
            continue
        e, u = _text(v["email"]).strip().lower(), _text(v["username"]).strip()
        if e in emails or u in names:
            out[int(r.seq)] = (False, "duplicate")
            continue
        emails.add(e)
        names.add(u)
        out[int(r.seq)] = (True, None)
    return out


PATCH_FIELDS = ["name", "sku", "description", "category", "unit_price", "cost_price", "minimum_stock", "maximum_stock", "location"]


def patch_products(products, requests) -> dict[int, tuple]:
    sku_of = {int(r.id): r.sku for r in products.itertuples()}
    out = {}
    reqs = requests[requests.kind == "update_product"].drop_duplicates("seq").sort_values("seq")
    for r in reqs.itertuples():
        body = None if pd.isna(r.body) else r.body
        v, malformed = _load_object(body)
        if malformed or body is None:
            out[int(r.seq)] = (False, "malformed")
            continue
        target = None if pd.isna(r.target_id) else int(r.target_id)
        if target not in sku_of:
            out[int(r.seq)] = (False, "not_found")
            continue
        if not any(k in v for k in PATCH_FIELDS):
            out[int(r.seq)] = (False, "empty")
            continue
        if admin_errors("update_product", body) or ("sku" in v and _blank(v["sku"])):
            out[int(r.seq)] = (False, "invalid")
            continue
        if "sku" in v:
            new = _text(v["sku"])
            if any(s == new and pid != target for pid, s in sku_of.items()):
                out[int(r.seq)] = (False, "duplicate_sku")
                continue
            sku_of[target] = new
        out[int(r.seq)] = (True, None)
    return out


def patch_users(staff, requests) -> dict[int, tuple]:
    users = {int(r.id): {"email": r.email.lower(), "username": r.username, "role": r.role} for r in staff.itertuples()}
    out = {}
    roles = ("admin", "inventory_manager", "sales_staff")
    reqs = requests[requests.kind.isin(["update_user", "update_profile"])].drop_duplicates("seq").sort_values("seq")
    for r in reqs.itertuples():
        body = None if pd.isna(r.body) else r.body
        v, malformed = _load_object(body)
        if malformed or body is None:
            out[int(r.seq)] = (False, "malformed")
            continue
        profile = r.kind == "update_profile"
        target = int(r.actor_id) if profile else (None if pd.isna(r.target_id) else int(r.target_id))
        if target not in users:
            out[int(r.seq)] = (False, "not_found")
            continue

        def given(k):
            x = v.get(k)
            return None if x is None or _text(x) == "" else _text(x)

        email = given("email")
        email = email.lower() if email is not None else None
        name = given("username")
        role = None if profile else given("role")
        if ((email is not None and not _email_ok(email)) or (name is not None and not 3 <= len(name) <= 50)
                or (role is not None and role not in roles)):
            out[int(r.seq)] = (False, "invalid")
            continue
        if (not profile and target == int(r.actor_id) and role is not None and role != "admin"
                and users[target]["role"] == "admin"):
            out[int(r.seq)] = (False, "self_demotion")
            continue
        clash = any(uid != target and ((email is not None and u["email"] == email) or (name is not None and u["username"] == name))
                    for uid, u in users.items())
        if clash:
            out[int(r.seq)] = (False, "duplicate")
            continue
        for k, x in (("email", email), ("username", name), ("role", role)):
            if x is not None:
                users[target][k] = x
        out[int(r.seq)] = (True, None)
    return out


def cart_lines(body: str) -> list[tuple] | None:
    """Typed lines of one checkout body, or None when it is not a JSON object."""
    import json
    from decimal import ROUND_HALF_UP, Decimal

    try:
        v = json.loads(body, parse_float=Decimal)
    except ValueError:
        return None
    if not isinstance(v, dict):
        return None

    def whole(x):
        if isinstance(x, bool) or not isinstance(x, (int, Decimal)):
            return None
        return int(x) if x == int(x) else None

    def money(x):
        if isinstance(x, bool) or not isinstance(x, (int, Decimal)):
            return None
        q = Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        return q if abs(q) < Decimal("100000000") else None

    def text(x):
        return x if isinstance(x, str) else None

    head = (text(v.get("customerName")), text(v.get("customerEmail")), text(v.get("customerPhone")),
            text(v.get("paymentMethod")), money(v.get("subtotal")), money(v.get("tax")), money(v.get("discount")),
            money(v.get("totalAmount")))
    items = v.get("items")
    if not isinstance(items, list) or not items:
        return [(None, None, None, None, None, *head)]
    out = []
    for i, it in enumerate(items, start=1):
        it = it if isinstance(it, dict) else {}
        q = whole(it.get("quantity"))
        q = q if q is not None and -2**31 <= q < 2**31 else None
        out.append((i, whole(it.get("productId")), q, money(it.get("unitPrice")), money(it.get("totalPrice")), *head))
    return out
