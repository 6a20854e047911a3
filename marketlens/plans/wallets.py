"""Chain addresses grouped into wallets by shared spending.

Whoever signs a transaction holds the keys of all its input addresses, so
these belong to one wallet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.components import connected_groups
from marketlens.sources.storage import kept


def _entries(transactions: DataFrame) -> DataFrame:
    """One row per input or output with an address, and the least input address of its transaction."""
    def side(outputs, spent: bool):
        named = F.filter(F.coalesce(outputs, F.array()), lambda o: F.coalesce(o["addr"] != "", F.lit(False)))
        amount, nothing = (lambda o: F.coalesce(o["value"], F.lit(0))), F.lit(0).cast("long")
        return F.transform(named, lambda o: F.struct(
            o["addr"].alias("address"), (amount(o) if spent else nothing).alias("spent"),
            (nothing if spent else amount(o)).alias("received"), F.lit(spent).alias("signed")))

    rows = transactions.where("x is not null").distinct()
    inputs, outputs = side(F.col("x.inputs.prev_out"), True), side(F.col("x.out"), False)
    rows = rows.select(F.col("x.hash").alias("hash"), inputs.alias("inputs"), outputs.alias("outputs"))
    signer = F.array_min("inputs.address").alias("signer")
    return rows.select("hash", signer, F.inline(F.concat("inputs", "outputs")))


def wallet_flows(transactions: DataFrame) -> DataFrame:
    """Per wallet, its addresses and transactions and what it spent and received in satoshi.

    A wallet is named by its least address. Amounts are summed per address
    before they are joined to wallets, so a very common address is one row
    by then.
    """
    entries = kept(_entries(transactions), "entries")
    wallets = connected_groups(entries.where("signed").select("signer", "address")).toDF("address", "wallet")
    wallet = F.coalesce("wallet", "address").alias("wallet")
    sums = [F.sum(F.col(name).cast("decimal(20,0)")).alias(name) for name in ("spent", "received")]
    flows = entries.groupBy("address").agg(*sums).join(wallets, "address", "left").groupBy(wallet).agg(
        F.count("*").alias("addresses"), *[F.sum(name).cast("decimal(38,0)").alias(name) for name in ("spent", "received")])
    # All inputs of a transaction are one wallet's, so its least input address stands for them.
    seen = entries.select("hash", F.when(F.col("signed"), F.col("signer")).otherwise(F.col("address")).alias("address"))
    seen = seen.where("hash is not null").distinct().join(wallets, "address", "left").select(wallet, "hash").distinct()
    counts = seen.groupBy("wallet").agg(F.count("*").alias("transactions"))
    return flows.join(counts, "wallet", "left").select(
        "wallet", "addresses", F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"), "spent", "received")
