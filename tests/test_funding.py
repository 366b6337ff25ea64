"""Coins followed from purchase to gift, against a plain loop over each user's events."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sightline.plans import funding, gifts, publish, recharge
from sightline.sources.tables import read_table
from tests.conftest import data_root

START = dt.datetime(2026, 3, 28)


def plain_ledger(orders, sends):
    """Rows (txn_id, order_no, coins) and returned coins (order_no, time, coins), by one loop per user."""
    events = defaultdict(list)
    for order in orders:
        if order["paid_at"] and order["coins"] > 0:
            events[order["user_id"]].append((order["paid_at"], 0, order["order_no"], order))
            if order["refunded_at"]:
                events[order["user_id"]].append((max(order["paid_at"], order["refunded_at"]), 1, order["order_no"], order))
    for send in sends:
        if send["coins"] > 0:
            events[send["sender_id"]].append((send["sent_at"], 2, send["txn_id"], send))
    spent, returned = [], []
    for user in events:
        left = {}
        for at, step, key, event in sorted(events[user], key=lambda e: e[:3]):
            if step == 0:
                left[key] = event["coins"]
            elif step == 1:
                returned.append((key, at, left[key]))
                left[key] = 0
            else:
                wanted = event["coins"]
                for order in left:
                    part = min(wanted, left[order])
                    if part:
                        spent.append((key, order, part))
                        left[order] -= part
                        wanted -= part
                if wanted:
                    spent.append((key, None, wanted))
    return spent, returned


def made_up_tables(folder, seed=3):
    """Made-up logs with refunds of partly spent orders, refunds before the payment, equal times and repeated rows."""
    rng = random.Random(seed)
    status, sends = [], []
    for number in range(300):
        user, coins = rng.randint(1, 12), rng.choice([0, 5, 60, 300])
        at = START + dt.timedelta(hours=rng.randint(0, 2000))
        row = {"order_no": f"R{number:04}", "user_id": user, "amount": Decimal(rng.randint(1, 900)) / 100, "coins": coins,
               "pay_channel": "card", "platform": "ios"}
        times = {"created": at, "paid": at}
        if number % 4 == 0:
            times["refunded"] = at + dt.timedelta(hours=rng.randint(-3, 400))
        if number % 11 == 0:
            del times["paid"]
            times.pop("refunded", None)
        status += [row | {"status": s, "status_at": t} for s, t in times.items()] * (1 + (number % 9 == 0))
    for number in range(900):
        row = {"txn_id": number, "sender_id": rng.randint(1, 14), "streamer_id": rng.randint(100, 104), "session_id": None,
               "gift_id": 1, "quantity": rng.choice([1, 2, 10, 66]), "unit_coins": rng.choice([0, 1, 3]), "channel": "room",
               "sent_at": START + dt.timedelta(hours=rng.randint(0, 2000))}
        sends += [row] * (1 + (number % 8 == 0))
    streamers = [{"streamer_id": s, "agency_id": None, "signed_at": START, "category": "talk", "level": 1,
                  "status": "active", "revenue_share": 0.25 + s % 3 / 8} for s in range(100, 104)]
    for name, rows in (("recharges", status), ("gift_sends", sends), ("streamers", streamers)):
        schema = pq.read_schema(os.path.join(data_root(), "odd", f"{name}.parquet"))
        rng.shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder


def inputs(spark, folder):
    orders = [r.asDict() for r in recharge.current_orders_of(read_table(spark, folder, "recharges")).collect()]
    sends = [r.asDict() for r in gifts.transactions_of(read_table(spark, folder, "gift_sends")).collect()]
    return orders, sends


@pytest.fixture(scope="module", params=["made up", "odd", "sf0.001"])
def folder(request, tmp_path_factory):
    if request.param != "made up":
        return os.path.join(data_root(), request.param)
    return made_up_tables(str(tmp_path_factory.mktemp("coins")))


def test_ledger_matches_a_plain_loop(spark, folder):
    orders, sends = inputs(spark, folder)
    by_no, by_txn = {o["order_no"]: o for o in orders}, {s["txn_id"]: s for s in sends}
    got = {(r.txn_id, r.order_no): r for r in funding.gift_funding_ledger(spark, folder).collect()}
    spent, _ = plain_ledger(orders, sends)
    assert sorted(map(repr, ((*k, r.coins) for k, r in got.items()))) == sorted(map(repr, spent))
    for (txn, order_no), row in got.items():
        send, order = by_txn[txn], by_no.get(order_no)
        assert (row.sender_id, row.streamer_id, row.sent_at) == (send["sender_id"], send["streamer_id"], send["sent_at"])
        assert row.refunded == bool(order and order["refunded_at"])
        assert row.amount == pytest.approx(float(order["amount"]) * row.coins / order["coins"] if order else 0)


def test_liability_balances_in_every_month(spark, folder):
    orders, sends = inputs(spark, folder)
    spent, returned = plain_ledger(orders, sends)
    sent_at, by_no = {s["txn_id"]: s["sent_at"] for s in sends}, {o["order_no"]: o for o in orders}
    flows = [(o["paid_at"], o["order_no"], o["coins"], 0) for o in orders if o["paid_at"] and o["coins"] > 0]
    flows += [(sent_at[txn], order, n, 1) for txn, order, n in spent if order] + [(at, o, n, 2) for o, at, n in returned if n]
    left, expected = defaultdict(int), {}
    for month in sorted({f"{at:%Y-%m}" for at, *_ in flows}):
        sums = [0, 0, 0]
        for at, order, n, kind in flows:
            if f"{at:%Y-%m}" == month:
                sums[kind] += n
                left[order] += n if kind == 0 else -n
        assert min(left.values()) >= 0
        money = sum(float(by_no[o]["amount"]) * n / by_no[o]["coins"] for o, n in left.items())
        expected[month] = (*sums, sum(left.values()), pytest.approx(money, abs=1e-6),
                           len({by_no[o]["user_id"] for o, n in left.items() if n}))
    assert {r.month: tuple(r)[1:] for r in funding.coin_liability_monthly(spark, folder).collect()} == expected


def test_refunds_are_clawed_back_and_debts_carried(spark, folder):
    orders, sends = inputs(spark, folder)
    by_no, by_txn = {o["order_no"]: o for o in orders}, {s["txn_id"]: s for s in sends}
    share = {r.streamer_id: r.revenue_share for r in read_table(spark, folder, "streamers").collect()}
    groups, balance = defaultdict(list), defaultdict(float)
    for txn, order, n in plain_ledger(orders, sends)[0]:
        streamer = by_txn[txn]["streamer_id"]
        if order and by_no[order]["refunded_at"] and streamer in share:
            groups[streamer, f"{by_no[order]['refunded_at']:%Y-%m}"].append((txn, order, n))
    expected = {key: (len({t for t, _, _ in rows}), len({o for _, o, _ in rows}), sum(n for _, _, n in rows),
                      pytest.approx(sum(n for _, _, n in rows) * share[key[0]])) for key, rows in groups.items()}
    got = funding.refund_clawback_monthly(spark, folder).collect()
    assert {(r.streamer_id, r.month): tuple(r)[2:] for r in got} == expected

    for (streamer, _), rows in groups.items():
        balance[streamer] -= sum(n for _, _, n in rows) * share[streamer]
    for send in sends:
        if send["streamer_id"] in share:
            balance[send["streamer_id"]] += send["coins"] * share[send["streamer_id"]]
    debt, paid = defaultdict(float), defaultdict(float)
    for row in sorted(funding.monthly_payout_run(spark, folder).collect(), key=lambda r: r.month):
        assert row.carried_in == pytest.approx(debt[row.streamer_id], abs=1e-6)
        now = debt[row.streamer_id] + row.earned - row.clawed_back
        assert (row.paid, row.carried_out) == (pytest.approx(max(now, 0), abs=1e-6), pytest.approx(min(now, 0), abs=1e-6))
        debt[row.streamer_id] = row.carried_out
        paid[row.streamer_id] += row.paid
    for streamer, total in balance.items():
        assert paid[streamer] + debt[streamer] == pytest.approx(total, abs=1e-6)


def test_empty_logs_have_no_rows(spark, tmp_path):
    made_up_tables(str(tmp_path))
    for name in ("recharges", "gift_sends"):
        path = str(tmp_path / f"{name}.parquet")
        pq.write_table(pq.read_table(path).slice(0, 0), path)
    for job in (funding.gift_funding_ledger, funding.coin_liability_monthly, funding.refund_clawback_monthly,
                funding.monthly_payout_run):
        assert job(spark, str(tmp_path)).count() == 0


def test_payout_table_is_the_same_after_another_run(spark, scratch, tmp_path):
    folder = made_up_tables(str(tmp_path))
    tables = []
    for _ in range(2):
        publish.publish_monthly_payout_run(spark, folder, scratch + "/payouts")
        publish.publish_gift_funding_ledger(spark, folder, scratch + "/funding")
        tables.append([sorted(map(repr, spark.read.parquet(scratch + "/" + t).collect())) for t in ("payouts", "funding")])
    assert tables[0] == tables[1]
    assert len(tables[0][0]) == funding.monthly_payout_run(spark, folder).count()
