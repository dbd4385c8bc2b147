"""Retry pairing in payment_recovery equals the plain greedy rule on random histories."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from revlens.operators import revenue


def greedy_recovery(rows, retry_days=3):
    """The rule as stated: open attempts in (date, id) order each take the
    earliest unpaired paid charge of the same subscription and amount dated
    after it and at most ``retry_days`` later (ties by id)."""
    seen, distinct = set(), []
    for r in rows:
        if r[0] not in seen:
            seen.add(r[0])
            distinct.append(r)
    out = {}
    for sub in {r[1] for r in distinct}:
        mine = sorted((r for r in distinct if r[1] == sub), key=lambda r: (r[2], r[0]))
        opens = [r for r in mine if r[4] == "open"]
        if not opens:
            continue
        paid = [r for r in mine if r[4] == "paid"]
        used = set()
        n_rec, rec, outstanding = 0, Decimal("0"), Decimal("0")
        for o in opens:
            match = next(
                (p for p in paid if p[0] not in used and p[3] == o[3] and o[2] < p[2] <= o[2] + dt.timedelta(days=retry_days)),
                None,
            )
            if match is None:
                outstanding += o[3]
            else:
                used.add(match[0])
                n_rec += 1
                rec += o[3]
        out[sub] = (len(opens), n_rec, rec, outstanding)
    return out


def _random_history(rng: random.Random):
    rows, cid = [], 0
    base = dt.date(2024, 1, 1)
    for sub in range(1, 13):
        for _ in range(rng.randint(0, 14)):
            cid += 1
            day = base + dt.timedelta(days=rng.randint(0, 20))
            amount = Decimal(rng.choice(["100.00", "100.00", "250.50"]))
            status = rng.choice(["open", "open", "paid", "paid", "paid", "void"])
            rows.append((cid, sub, day, amount, status))
            if rng.random() < 0.1:
                rows.append((cid, sub, day, amount, status))
    return rows


def test_recovery_matches_greedy_rule(spark):
    schema = (
        "charge_id long, subscription_id long, customer_email string, charge_date date, amount decimal(18,2), "
        "currency string, status string, kind string, description string, attempt int, payment_method string"
    )
    rng = random.Random(7)
    for _ in range(6):
        rows = _random_history(rng)
        df = spark.createDataFrame(
            [(c, s, None, d, a, "usd", st, "subscription", None, 1, "card") for c, s, d, a, st in rows]
            + [(10_000, None, None, dt.date(2024, 1, 2), Decimal("5.00"), "usd", "open", "one_time", "setup", 1, "card")],
            schema,
        )
        got = {
            r.subscription_id: (r.failed_attempts, r.recovered_attempts, r.recovered_amount, r.outstanding_amount)
            for r in revenue.payment_recovery(df).collect()
        }
        assert got == greedy_recovery(rows)
