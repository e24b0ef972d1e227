"""A sequential model of the order lifecycle: commands applied one at a time.

It is the plain reading of the rules, with dicts for orders and lines, and
serves as the brute-force check of the bulk Spark version.
"""

from __future__ import annotations

from decimal import Decimal

KINDS = ("create", "decide", "fulfil", "complete", "invoice", "note")
DECIDERS = ("Administrator", "warehouse-manager")
FLAGS = ("Not Flagged", "Invoiced", "Not Invoiced")


def missing(c) -> bool:
    k = c["kind"]
    if k == "create":
        return c["customer_id"] is None or c["items"] is None
    if k == "decide":
        return c["order_id"] is None or c["status"] is None
    if k == "fulfil":
        items = c["items"]
        return (c["order_id"] is None or items is None or len(items) == 0
                or any(i is None or i["product_code"] is None or i["quantity"] is None for i in items))
    return c["order_id"] is None


def run(commands, orders, lines, users, customers, products):
    """Apply commands in seq order. Returns outcomes, final orders and lines, new orders, events."""
    orders = {o["order_id"]: dict(o) for o in orders}
    by_order = {}
    for line in lines:
        by_order.setdefault(line["order_id"], []).append(dict(line))
    roles = {u["mobile_number"]: u["user_type"] for u in users}
    names = {u["mobile_number"]: u["user_name"] for u in users}
    prices = {p["product_code"]: p["price_per_unit"] for p in products}
    n_orders, max_id, created = len(orders), max(orders), 0
    outcomes, new, events, shipments = {}, {}, [], {}
    seen = {}
    for c in commands:
        seen.setdefault(c["seq"], c)
    for seq in sorted(seen):
        c = seen[seq]
        k, o = c["kind"], c["order_id"]
        role = roles.get(c["actor_mobile"])
        reason = None
        if k not in KINDS:
            reason = "kind"
        elif missing(c):
            reason = "missing"
        elif role is None or (k in ("decide", "fulfil", "complete") and role not in DECIDERS) \
                or (k == "invoice" and role != "contributor"):
            reason = "role"
        elif k == "decide" and c["status"] not in ("Accepted", "Rejected"):
            reason = "value"
        elif (k == "create" and c["customer_id"] not in customers) or (k != "create" and o not in orders):
            reason = "order"
        elif (k == "decide" and orders[o]["order_status"] != "Pending") \
                or (k in ("fulfil", "complete") and orders[o]["order_status"] not in ("Accepted", "Partial")) \
                or (k == "invoice" and orders[o]["invoice_status"] not in FLAGS):
            reason = "state"
        elif k == "fulfil" and any(all(l["product_code"] != i["product_code"] for l in by_order.get(o, []))
                                   for i in c["items"]):
            reason = "product"
        elif k == "create" and any(i["product_code"] not in prices for i in c["items"]):
            reason = "product"
        elif k == "create" and sum((prices[i["product_code"]] * i["quantity"] for i in c["items"]),
                                   Decimal(0)) >= 100_000_000:
            reason = "amount"
        outcomes[seq] = (k, o, reason is None, reason)
        if reason is not None:
            continue
        note = None
        if k == "create":
            created += 1
            amount = sum((prices[i["product_code"]] * i["quantity"] for i in c["items"]), Decimal(0))
            new[seq] = dict(order_id=max_id + created, order_number=f"SB-{1000 + n_orders + created}",
                            customer_id=c["customer_id"], total_items=len(c["items"]),
                            total_quantity=sum(i["quantity"] for i in c["items"]),
                            total_amount=amount, sales_agent_mobile=c["actor_mobile"], created_at=c["ts"])
            action, message = "Created", "Order created"
        elif k == "decide":
            orders[o]["order_status"] = c["status"]
            orders[o]["processed_by"] = c["actor_mobile"]
            action, message = c["status"], "Order " + c["status"]
        elif k == "fulfil":
            for i in c["items"]:
                for line in by_order.get(o, []):
                    if line["product_code"] == i["product_code"] and line["fulfilled"] is not None:
                        line["fulfilled"] += i["quantity"]
            # SQL semantics: NULL plus a quantity stays NULL, and sums skip NULLs.
            total = sum(line["fulfilled"] for line in by_order.get(o, []) if line["fulfilled"] is not None)
            done = total >= orders[o]["total_quantity"]
            orders[o].update(total_fulfilled=total, order_status="Completed" if done else "Partial",
                             notes=c["notes"], processed_by=c["actor_mobile"])
            shipments[seq] = "Final Completion" if done else "Partial Fulfillment"
            action, message, note = "Partial", "Partial fulfillment done", c["notes"]
        elif k == "complete":
            for line in by_order.get(o, []):
                line["fulfilled"] = line["quantity"]
            orders[o].update(total_fulfilled=orders[o]["total_quantity"], order_status="Completed",
                             processed_by=c["actor_mobile"])
            action, message = "Completed", "Order Completed"
        elif k == "invoice":
            flag = "Not Invoiced" if orders[o]["invoice_status"] == "Invoiced" else "Invoiced"
            orders[o]["invoice_status"] = flag
            action, message = "Invoice Updated", "Order marked as " + flag
        else:
            action, message, note = "Note Added", "Note Added", c["notes"]
        events.append((seq, o if k != "create" else new[seq]["order_id"], action, message, note,
                       c["actor_mobile"], names.get(c["actor_mobile"]), c["ts"]))
    final_lines = [line for ls in by_order.values() for line in ls]
    return outcomes, orders, final_lines, new, events, shipments
