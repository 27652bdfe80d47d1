"""A one-change-at-a-time model of the medicine form, for checking batch results.

It walks the distinct changes in seq order and applies each alone, exactly as
the form and its database would, keeping the table in a Python dict. Tests run
it on small inputs only.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

OPS = ("INSERT", "UPDATE", "DELETE")
LIMIT = Decimal("99999999.99")


def money(x):
    if x is None or (isinstance(x, float) and (math.isnan(x) or math.isinf(x))):
        return None
    d = Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) <= LIMIT else None


def apply_one_by_one(medicines, products, changes, log_start=0):
    """medicines: {id: (m_name, price, product_id)}; products: set of ids;
    changes: iterable of (seq, op, medicine_id, m_name, price, product_id).
    Returns (table, log rows, outcomes {seq: (outcome, rule, medicine_id)})."""
    table = dict(medicines)
    next_id = max(table, default=0)
    log, outcomes = [], {}
    log_id = log_start
    for seq, op, mid, name, price, pid in sorted(set(changes), key=lambda r: r[0]):
        def post():
            if name is None or price is None:
                return "not_null"
            if len(name) > 100:
                return "length"
            if money(price) is None:
                return "decimal_range"
            if pid is not None and pid not in products:
                return "foreign_key"
            return None
        if op not in OPS:
            outcomes[seq] = ("rejected", "op", None if op == "INSERT" else mid)
            continue
        if op in ("UPDATE", "DELETE") and (mid is None or mid < 1):
            outcomes[seq] = ("rejected", "input_bounds", mid)
            continue
        if op in ("INSERT", "UPDATE") and ((price is not None and price < 0) or (pid is not None and pid < 1)):
            outcomes[seq] = ("rejected", "input_bounds", None if op == "INSERT" else mid)
            continue
        if op == "INSERT":
            rule = post()
            if rule:
                outcomes[seq] = ("rejected", rule, None)
            else:
                next_id += 1
                table[next_id] = (name, money(price), pid)
                outcomes[seq] = ("applied", None, next_id)
            continue
        if mid not in table:
            outcomes[seq] = ("no_match", None, mid)
            continue
        if op == "DELETE":
            del table[mid]
            outcomes[seq] = ("applied", None, mid)
            continue
        rule = post()
        if rule:
            outcomes[seq] = ("rejected", rule, mid)
            continue
        log_id += 1
        log.append((log_id, "UPDATE", mid, *table[mid]))
        table[mid] = (name, money(price), pid)
        outcomes[seq] = ("applied", None, mid)
    return table, log, outcomes
