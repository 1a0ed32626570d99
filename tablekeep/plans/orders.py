"""Giving order data away: statistics about groups of customers, copies without
real keys, and only what changed since the last export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekeep.functions.redact import secret_digest
from tablekeep.operators.changes import apply_changes, row_changes
from tablekeep.session import run_folder
from tablekeep.sources.tables import read_table

# Up to which level a published group tells each of these apart.
DETAIL = {"region": 4, "nation": 1, "segment": 3, "balance_from": 2}


def _thousands(amount: Column) -> Column:
    """The greatest multiple of 1000 not above the amount; null if there is none."""
    whole = F.floor(F.when(~F.isnan(amount) & (F.abs(amount) < float("inf")), amount))
    return whole - F.pmod(whole, F.lit(1000))


def publishable_groups(cells: DataFrame, k: int) -> DataFrame:
    """The finest groups with at least `k` customers, made of cells that hold
    the columns of DETAIL and sums over their customers. Cells too small for
    one level are put together at the next; what is left at the end is dropped."""
    cells = cells.withColumn("level", F.lit(None).cast("int"))
    for level in range(1, max(DETAIL.values()) + 1):
        waiting = F.col("level").isNull()
        group = Window.partitionBy(waiting, *[c for c, last in DETAIL.items() if last >= level])
        cells = cells.withColumn("level", F.when(waiting & (F.sum("customers").over(group) >= k), level).otherwise(F.col("level")))
    names = [F.when(F.col("level") <= last, F.col(c)).alias(c) for c, last in DETAIL.items()]
    return cells.filter("level is not null").groupBy("level", *names).agg(
        *[F.sum(c).alias(c) for c in ("customers", "orders", "order_value")])


def customer_statistics_release(spark: SparkSession, root: str, k: int = 10, out: str | None = None) -> DataFrame:
    """Customers, orders and order value per group of at least `k` customers, as
    detailed as that allows, written under `out` and read back.

    Customers are counted once per region, nation, segment and balance; the
    levels then work on these counts, never on customers. The job fails if a
    written group is too small."""
    customer, orders, nation, region = (read_table(spark, root, t) for t in ("customer", "orders", "nation", "region"))
    places = nation.join(region, F.col("n_regionkey") == F.col("r_regionkey"), "left").select(
        F.col("n_nationkey").alias("c_nationkey"), F.col("r_name").alias("region"), F.col("n_name").alias("nation"))
    spent = orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(F.count("*").alias("orders"), F.sum("o_totalprice").alias("order_value"))
    cells = customer.join(spent, "c_custkey", "left").join(places, "c_nationkey", "left").groupBy(
        "region", "nation", F.col("c_mktsegment").alias("segment"), _thousands(F.col("c_acctbal")).alias("balance_from")).agg(
        F.count("*").alias("customers"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("order_value"), F.lit(0.0)).alias("order_value"))
    out = out or run_folder(spark, "customer_statistics")
    publishable_groups(cells, k).write.parquet(out)
    release = spark.read.parquet(out)
    if not release.filter(F.col("customers") < k).isEmpty():
        raise RuntimeError(f"{out} holds groups of fewer than {k} customers")
    return release


def share_order_tables(spark: SparkSession, root: str, out: str) -> None:
    """Copies of customers, orders and lines under `out`, with tokens for keys and
    without names.

    Tokens are digests under two random keys that are gone after the run, one for customers
    and one for orders, so equal numbers of the two don't show. Rows are dealt
    out anew, since their old order would give the keys away."""
    digests = {"customer_token": secret_digest(), "order_token": secret_digest()}
    keys = {"customer": {"c_custkey": "customer_token"}, "lineitem": {"l_orderkey": "order_token"},
            "orders": {"o_orderkey": "order_token", "o_custkey": "customer_token"}}

    def token(key: str, name: str) -> Column:
        text = F.col(key).cast("string")
        return F.when(text.isNotNull(), F.lower(F.hex(digests[name](F.coalesce(text, F.lit("")))))).alias(name)
    for name, tokens in keys.items():
        table = read_table(spark, root, name).drop("c_name")
        copy = table.select(*[token(c, tokens[c]) if c in tokens else c for c in table.columns])
        copy.repartition(*copy.columns).sortWithinPartitions(*tokens.values()).write.parquet(f"{out}/{name}.parquet")


def shareable_order_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every order of the copies made by `share_order_tables`, with its customer's
    segment and its number of lines."""
    out = out or run_folder(spark, "shareable_orders")
    share_order_tables(spark, root, out)
    customer, orders, lineitem = (read_table(spark, out, t) for t in ("customer", "orders", "lineitem"))
    lines = lineitem.groupBy("order_token").agg(F.count("*").alias("lines"))
    return orders.join(customer.select("customer_token", "c_mktsegment"), "customer_token", "left").join(lines, "order_token", "left").select(
        "order_token", "customer_token", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority", "c_mktsegment",
        F.coalesce("lines", F.lit(0)).alias("lines"))


def export_order_changes(old: dict[str, DataFrame], new: dict[str, DataFrame], out: str) -> DataFrame:
    """One row per order that differs between two versions of `orders` and
    `lineitem`: whether it was added, removed or changed, how many lines it
    gained and lost, and its columns as they are now, or were before removal.

    The changed rows of both tables are written under `out`, with the copies to
    add or take away. They are applied to the old version, and the job fails
    unless that gives the new one. Lines without an order are left out.

    Everything is dealt out by order key first. Equal rows then are in one
    place already, so comparing and applying shuffle no row again."""
    spark = new["orders"].sparkSession
    own = lambda v: v["lineitem"].repartition("l_orderkey").join(
        v["orders"].select(F.col("o_orderkey").alias("l_orderkey")), "l_orderkey", "left_semi")
    versions = {"orders": ("o_orderkey", *[v["orders"].repartition("o_orderkey") for v in (old, new)]), "lineitem": ("l_orderkey", own(old), own(new))}
    changed = {}
    for name, (key, before, after) in versions.items():
        row_changes(before, after).write.parquet(f"{out}/{name}.parquet")
        changed[name] = read_table(spark, out, name)
        if not row_changes(apply_changes(before, changed[name].repartition(key)), after).isEmpty():
            raise RuntimeError(f"the changes in {out}/{name}.parquet do not lead to the new version")

    lines = changed["lineitem"].groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.sum(F.greatest("copies", F.lit(0))).alias("lines_added"), F.sum(F.greatest(-F.col("copies"), F.lit(0))).alias("lines_removed"))
    columns = [c for c in new["orders"].columns if c != "o_orderkey"]
    orders = changed["orders"].groupBy("o_orderkey").agg(
        F.min("copies").alias("least"), F.min_by(F.struct(*columns), "copies").alias("was"))
    now = new["orders"].select("o_orderkey", F.struct(*columns).alias("now"))
    change = F.when(F.col("now").isNull(), "removed").when(F.col("least") > 0, "added").otherwise("changed")
    return orders.join(lines, "o_orderkey", "full").join(now, "o_orderkey", "left").select(
        "o_orderkey", change.alias("change"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lines_added", "lines_removed")],
        F.coalesce("now", "was").alias("row")).select("o_orderkey", "change", "lines_added", "lines_removed", "row.*")
