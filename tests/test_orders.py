"""Order data given away, and what changed in it, against plain Python."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from comparing import rows
from tablekeep.operators.changes import apply_changes, row_changes
from tablekeep.plans import audits, orders
from tablekeep.schemas import LINEITEM, ORDERS
from tablekeep.streaming import jobs

DAY = dt.datetime(2024, 5, 17, 9)


def order(key, customer=1, status="O", price=10.0, date=DAY):
    return key, customer, status, price, date, "LOW"


def line(key, number=1, price=100.0, discount=0.5):
    return key, 1, 1, number, 1.0, price, discount, 0.0, "N", "O", DAY


def released(con, k):
    """Groups of at least k customers, from the finest level to the coarsest."""
    left = con.execute("""SELECT r_name, n_name, c_mktsegment, c_acctbal, count(o_orderkey), coalesce(sum(o_totalprice), 0)
        FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey
        LEFT JOIN orders ON o_custkey = c_custkey GROUP BY c_custkey, r_name, n_name, c_mktsegment, c_acctbal""").fetchall()
    out = {}
    for level, used in enumerate(((0, 1, 2, 3), (0, 2, 3), (0, 2), (0,)), 1):
        groups = defaultdict(list)
        for c in left:
            known = c[3] is not None and math.isfinite(c[3])
            values = (*c[:3], math.floor(c[3] / 1000) * 1000 if known else None)
            groups[tuple(v if i in used else None for i, v in enumerate(values))].append(c)
        out |= {(level, *g): (len(m), sum(c[4] for c in m), sum(c[5] for c in m)) for g, m in groups.items() if len(m) >= k}
        left = [c for m in groups.values() if len(m) < k for c in m]
    return out


@pytest.mark.parametrize("k", [10, 60])
def test_no_group_is_small(spark, odd, k):
    con = duckdb.connect()
    for t in ("customer", "orders", "nation", "region"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd}/{t}.parquet'")
    got = {tuple(r[:5]): tuple(r[5:]) for r in orders.customer_statistics_release(spark, odd, k).collect()}
    want = released(con, k)
    assert got.keys() == want.keys() and len({g[0] for g in got}) > 1
    for group, counts in got.items():
        assert counts == pytest.approx(want[group])


def test_balances_round_down(spark):
    cases = {-0.5: -1000, 0.0: 0, 999.99: 0, 1000.0: 1000, -1000.0: -1000, math.nan: None, math.inf: None, None: None}
    df = spark.createDataFrame([(a,) for a in cases], "amount double")
    assert [r[0] for r in df.select(orders._thousands(df.amount)).collect()] == list(cases.values())


def test_shared_tables_join_as_before(spark, odd, out_dir):
    got = orders.shareable_order_tables(spark, odd, out_dir + "/a").collect()
    con = duckdb.connect()
    want = con.execute(f"""SELECT o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, c_mktsegment,
        (SELECT count(*) FROM '{odd}/lineitem.parquet' WHERE l_orderkey = o_orderkey)
        FROM '{odd}/orders.parquet' LEFT JOIN '{odd}/customer.parquet' ON c_custkey = o_custkey""").fetchall()
    assert Counter(map(repr, (tuple(r)[2:] for r in got))) == Counter(map(repr, (r[1:] for r in want)))
    sizes = lambda keys: sorted(Counter(k for k in keys if k is not None).values())
    assert sizes(r.customer_token for r in got) == sizes(r[0] for r in want)
    assert len({r.order_token for r in got}) == len(got)
    copy = spark.read.parquet(out_dir + "/a/customer.parquet")
    assert not {"c_name", "c_custkey"} & set(copy.columns)
    again = orders.shareable_order_tables(spark, odd, out_dir + "/b")
    assert not {r.order_token for r in got} & {r.order_token for r in again.collect()}


def test_row_changes_and_back(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "n int, s string")
    new = spark.createDataFrame([(1, "a"), (2, None), (2, None), (2, None), (4, None)], "n int, s string")
    changes = row_changes(old, new)
    assert rows(changes) == [(1, "a", -1), (2, None, 2), (3, "c", -1), (4, None, 1)]
    assert rows(apply_changes(old, changes)) == rows(new)
    assert row_changes(old, old).isEmpty()


def test_changed_orders(spark, out_dir):
    version = lambda o, l: {"orders": spark.createDataFrame(o, ORDERS), "lineitem": spark.createDataFrame(l, LINEITEM)}
    old = version([order(1), order(2), order(3), order(4, status=None), order(5)],
                  [line(1), line(1), line(2), line(3), line(3, 2), line(9)])
    new = version([order(2), order(3, status="X"), order(4, status=None), order(5), order(6)],
                  [line(1), line(2), line(2), line(2, 2), line(3), line(3, 2), line(6), line(9), line(9)])
    got = orders.export_order_changes(old, new, out_dir + "/changes")
    assert rows(got.select("o_orderkey", "change", "lines_added", "lines_removed", "o_orderstatus")) == [
        (1, "removed", 0, 2, "O"), (2, "changed", 2, 0, "O"), (3, "changed", 0, 0, "X"), (6, "added", 1, 0, "O")]
    assert orders.export_order_changes(new, new, out_dir + "/none").isEmpty()


def test_changes_shuffle_rows_by_order_only(spark, out_dir, monkeypatch, capsys):
    """Rows dealt out by order are compared where they are, not shuffled again by all their columns."""
    compared = []
    monkeypatch.setattr(orders, "row_changes", lambda *versions: compared.append(row_changes(*versions)) or compared[-1])
    version = {"orders": spark.createDataFrame([order(1)], ORDERS), "lineitem": spark.createDataFrame([line(1)], LINEITEM)}
    orders.export_order_changes(version, version, out_dir + "/changes")
    for changes in compared:
        changes.explain()
    plans = capsys.readouterr().out
    assert len(compared) == 4 and "hashpartitioning(l_orderkey" in plans
    assert not re.search(r"hashpartitioning\([^)]*(l_partkey|o_custkey)", plans)


def test_revenue_in_any_order_of_arrival(spark, out_dir):
    june = DAY.replace(month=6)
    drops = [([order(1)], [line(1), line(2), line(3), line(8)]), ([order(2, date=june), order(4, date=None)], [line(1), line(4)]),
             ([order(3), order(5, date=june)], [line(1, 2, None), line(2, 2, 30.0, 0.0)])]
    paths = [f"{out_dir}/{name}" for name in ("orders", "lines")]
    for i, drop in enumerate(drops):
        for path, data, schema in zip(paths, drop, (ORDERS, LINEITEM)):
            spark.createDataFrame(data, schema).write.parquet(f"{path}/{i}")
        jobs.order_revenue(spark, *[p + "/*" for p in paths], out_dir + "/sink", out_dir + "/checkpoint")
    assert rows(jobs.read_order_revenue(spark, out_dir + "/sink")) == [
        (dt.date(2024, 5, 1), 2, 4, 150.0), (dt.date(2024, 6, 1), 2, 2, 80.0)]


def test_profile_of_odd_values(spark):
    long = "x" * 5000
    table = spark.createDataFrame([(0.0, "a", 1), (-0.0, "A", 1), (math.nan, " \t", None), (math.nan, "", 2), (None, None, 1),
                                   (1.5, long + "1", 3), (0.1, long + "2", 3), (0.0, long + "1", 3)], "d double, `s.t` string, n int")
    got = audits.profile_columns({"t": table, "none": table.limit(0)})
    assert rows(got) == sorted([("t", "d", 8, 1, 0, 4, 3), ("t", "s.t", 8, 1, 2, 6, 2), ("t", "n", 8, 1, 0, 3, 3),
                                *[("none", c, 0, 0, 0, 0, 0) for c in ("d", "s.t", "n")]])
