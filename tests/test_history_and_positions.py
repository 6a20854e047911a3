"""Extended history, position ledgers, wallets, drift and walk-forward returns against SQL and brute force."""

import collections
import datetime as dt
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.constants import FEATURE_COLUMNS
from marketlens.plans import backtest, drift, history, models, walk_forward, wallets
from marketlens.sources import schemas, sinks, tables
from tests.compare import assert_same
from tests.conftest import data_root, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extended_ticks_match_sql_and_stay_when_run_again(spark, scale):
    store, root = tempfile.mkdtemp(prefix="run-", dir="/tmp"), data_root(scale)
    first = jobs.extend_history(spark, root, store)
    assert first.columns == schemas.TICK_SCHEMA.names
    assert_same(first, duck(root), history.EXTENDED_TICKS_SQL, history.TICK_KEY)
    transactions = sinks.read_replaced(spark, f"{store}/chain_transactions").drop("date")
    again = jobs.extend_history(spark, root, store)
    assert again.exceptAll(first).isEmpty() and first.exceptAll(again).isEmpty()
    later = sinks.read_replaced(spark, f"{store}/chain_transactions").drop("date")
    assert later.exceptAll(transactions).isEmpty() and transactions.exceptAll(later).isEmpty()
    landed = tables.transactions(spark, root)
    assert landed.where("x.hash is not null").select("x.hash").subtract(later.select("x.hash")).isEmpty()
    assert later.where("x.hash is null").count() == landed.where("x.hash is null").count()
    hashes = later.where("x.hash is not null").select("x.hash")
    assert hashes.count() == hashes.distinct().count()


def test_history_wins_then_the_first_delivery(spark):
    stored = spark.createDataFrame([(1, "stored"), (1, "stored")], "key int, value string")
    sent = spark.createDataFrame([(1, "sent", 0), (2, "late", 9), (2, "early", 3), (3, None, 1)], "key int, value string, at int")
    merged = history.merge_earliest(stored, sent.select("key", "value", F.struct("at").alias("delivery")), ["key"])
    assert sorted(map(tuple, merged.collect())) == [(1, "stored"), (2, "early"), (3, None)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_positions_match_sql(spark, scale):
    assert_same(jobs.position_ledger(spark, data_root(scale)), duck(data_root(scale)), backtest.POSITION_LEDGER_SQL,
                ["product_id", "buy_trade_id"])


def _wallets(rows):
    """Totals per wallet by union and find over all distinct rows."""
    parent, flows, hashes = {}, collections.defaultdict(lambda: [0, 0]), collections.defaultdict(set)

    def find(a):
        while parent.setdefault(a, a) != a:
            a = parent[a]
        return a

    distinct = {repr(row): row.x for row in rows if row.x is not None}.values()
    for x in distinct:
        spent = [i.prev_out for i in x.inputs or [] if i.prev_out and i.prev_out.addr]
        for side, entries in enumerate((spent, [o for o in x.out or [] if o and o.addr])):
            for entry in entries:
                flows[entry.addr][side] += entry.value or 0
                hashes[entry.addr] |= {x.hash} - {None}
                a, b = find(entry.addr), find(spent[0].addr if side == 0 else entry.addr)
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for address in flows:
        groups[find(address)].append(address)
    return {(wallet, len(members), len(set().union(*[hashes[m] for m in members])), *[sum(flows[m][s] for m in members) for s in (0, 1)])
            for wallet, members in groups.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_wallets_match_union_and_find(spark, scale):
    landed = tables.transactions(spark, data_root(scale))
    assert {tuple(row) for row in wallets.wallet_flows(landed).collect()} == _wallets(landed.collect())


def test_a_long_chain_and_a_common_address_are_one_wallet(spark):
    """Addresses made up for the test."""
    def spend(hash_, *addresses):
        ins = [(1, (True, 1, 0, a, 5, 0, ""), "") for a in addresses]
        return ("utx", (0, 1, 1, ins, 1_770_000_000, 1, 1, hash_, 1, None, [(False, 1, 0, None, 0, 0, ""), (False, 1, 0, "", 7, 1, "")]))

    rows = [spend(f"c{i}", f"a{i:03}", f"a{i + 1:03}") for i in range(60)] + [spend(f"h{i}", "b", f"b{i}") for i in range(60)]
    rows += [spend(None, "lone"), ("utx", None)]
    found = {tuple(row) for row in wallets.wallet_flows(spark.createDataFrame(rows, schemas.TRANSACTION_SCHEMA)).collect()}
    assert found == {("a000", 61, 60, 600, 0), ("b", 61, 60, 600, 0), ("lone", 1, 0, 5, 0)}


def test_drift_matches_brute_force(spark):
    rng, nan = random.Random(5), float("nan")
    kinds = {"same": lambda live: rng.choice([0.0, -0.0, 1.0]), "moved": lambda live: rng.gauss(live, 1),
             "odd": lambda live: rng.choice([nan, 1e-12, -3.5, 2.0 + live])}
    sides = [[tuple(make(live) for make in kinds.values()) for _ in range(300 - 100 * live)] for live in (0, 1)]
    frames = [spark.createDataFrame(rows, ", ".join(f"{name} double" for name in kinds)) for rows in sides]
    found = {row.feature: row for row in drift.feature_drift(*frames, list(kinds)).collect()}
    for i, name in enumerate(kinds):
        columns = [[math.inf if math.isnan(row[i]) else round(row[i], 9) for row in rows] for rows in sides]
        want = max(abs(sum(v <= x for v in columns[0]) / 300 - sum(v <= x for v in columns[1]) / 200) for x in columns[0] + columns[1])
        assert found[name].distance == pytest.approx(want) and (found[name].train_rows, found[name].live_rows) == (300, 200)
        numbers = [row[i] for row in sides[1] if not math.isnan(row[i])]
        assert found[name].live_mean == pytest.approx(sum(numbers) / len(numbers))
    empty = drift.feature_drift(frames[0], frames[1].limit(0), list(kinds)).collect()
    assert len(empty) == 3 and all(row.distance is None and row.live_rows == 0 and row.live_mean is None for row in empty)


def _weeks(spark, changed_from=None):
    """Four weeks of ticks; from one day on, prices can be made different."""
    rng, rows = random.Random(1), []
    for i in range(400):
        day = i * 28 // 400
        price = rng.uniform(1, 2) * (3 if changed_from is not None and day >= changed_from and i % 2 else 1)
        at = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc) + dt.timedelta(days=day, seconds=i)
        rows.append(("A-B", i, at, "ticker", price, *[0.0] * (len(FEATURE_COLUMNS) - 1)))
    names = ", ".join(f"{name} double" for name in FEATURE_COLUMNS)
    return spark.createDataFrame(rows, f"product_id string, trade_id long, timestamp timestamp, event string, {names}")


def test_later_weeks_never_change_earlier_scores(spark):
    def run(features):
        rows = walk_forward.labelled_weeks(features).cache()
        scores = walk_forward.score_weeks(rows, f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/scores")
        return rows, sorted(walk_forward.running_returns(scores).collect(), key=lambda row: row.trade_id)

    rows, plain = run(_weeks(spark))
    _, changed = run(_weeks(spark, changed_from=21))
    assert {str(row.week) for row in plain} == {"2026-02-09", "2026-02-16", "2026-02-23"}
    before = [row for row in plain if row.trade_id < 298]
    assert before == [row for row in changed if row.trade_id < 298] and plain != changed
    following = {row.trade_id: row.next_price / row.price for row in rows.collect()}
    holding, worth = False, 1.0
    for row in plain:
        holding = {"BUY": True, "SELL": False}.get(row.decision, holding)
        worth *= following[row.trade_id] if holding else 1
        assert row.roi == pytest.approx(worth - 1)
        assert row.decision == ("BUY" if row.probability >= row.upper else "SELL" if row.probability <= row.lower else "NOTHING")
    past = rows.where("week < '2026-02-16'")
    scored = sorted(r.probability for r in models.probability_scores(models.fit(models.logistic(), past), past).collect())
    week = next(row for row in plain if str(row.week) == "2026-02-16")
    assert week.train_rows == len(scored)
    assert week.lower == pytest.approx(scored[math.ceil(len(scored) * 0.1) - 1])
    assert week.upper == pytest.approx(scored[math.ceil(len(scored) * 0.9) - 1])
