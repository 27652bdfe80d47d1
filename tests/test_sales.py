"""Sales against list prices, on a small made-up history."""

import datetime as dt
import random
from decimal import Decimal as D

from fixtures import edge, frame

from medledger.operators import sales
from medledger.schema import ORDER_LINES


def test_list_prices_equal_a_search_line_by_line(spark):
    r = random.Random(6)
    day = lambda: r.choice([None, *[dt.datetime(2026, 1, d) for d in range(1, 9)]])
    log = [(i, "UPDATE", r.choice([None, 1, 1, 1, 2, 50]), "m", r.choice([None, D(i)]), 1, day()) for i in range(1, 80)]  # times go back and tie
    orders = [(i, day(), D("1.00"), 1, 1) for i in range(1, 40)]
    lines = [(i, r.randrange(1, 42), r.choice([None, 1, 1, 2, 3, 50, 51]), r.choice([None, 0, 2, -1]), D("9.99")) for i in range(300)]
    db = {**edge(spark), "medicine_log": frame(spark, "medicine_log", log), "purchase_orders": frame(spark, "purchase_orders", orders),
          "order_lines": spark.createDataFrame(lines, ORDER_LINES.schema)}
    today, dates = {m.medicine_id: m.price for m in db["medicines"].collect()}, {o[0]: o[1] for o in orders}

    def expected(line_id, order_id, medicine, quantity, amount):
        date = dates.get(order_id)
        price = None
        if date and medicine:
            later = [x[4] for x in log if x[2] == medicine and x[6] and x[6] > date]
            price = later[0] if later else today.get(medicine)
        total = None if price is None or quantity is None else price * quantity
        return line_id, price, total, None if total is None else amount - total

    for size in (1 << 20, 11):
        assert sorted(tuple(x) for x in sales.sales_at_list_price(db, size).collect()) == [expected(*x) for x in lines]
