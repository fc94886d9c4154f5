"""Settles every ledger and feed row exactly once, by ever weaker evidence.

1. One-to-one pairs of equal id, exact or within the amount tolerance (``matching.assign_one_to_one``).
2. ``fuzzy``: of the rows left, pairs of equal id that also differ in date or account by little.
3. ``wrong_id``: of the rows still left, pairs of equal client, account, day and amount, whatever their ids.
4. ``open``: rows without a partner.

Each step takes pairs greedily in a fixed order, so the result does not depend
on how rows are distributed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators import matching, reconcile
from fundlens.schemas import RECON_COLUMNS
from fundlens.sources import storage

SETTLED = ["status", "client_id", "ledger_id", "ledger_amount", "feed_id", "feed_amount"]


def _left_over(versions: DataFrame, pairs: DataFrame) -> DataFrame:
    """``versions`` with as many copies ``n`` as ``pairs`` (rows ``ledger`` and ``feed``) leave of them."""
    sides = {reconcile.LEDGER_SOURCE: "ledger", reconcile.FEED_SOURCE: "feed"}
    used = reduce(DataFrame.unionByName, [pairs.select(F.lit(key).alias("adapterid"), f"{side}.*") for key, side in sides.items()])
    used = used.groupBy("adapterid", *RECON_COLUMNS).agg(F.count(F.lit(1)).alias("used"))
    left = (versions.join(used, ["adapterid", *RECON_COLUMNS], "left")
            .withColumn("n", F.col("n") - F.coalesce("used", F.lit(0))).drop("used").filter("n > 0"))
    return storage.store(left, "left_over")


def _fuzzy(left: DataFrame, tolerance_pct) -> DataFrame:
    """Pairs of ``left`` that agree within the fuzzy limits, one to one."""
    found = matching.fuzzy_pairs(left, tolerance_pct)
    row = lambda side: F.struct("id", "client_id", *[F.col(f"{side}_{c}").alias(c) for c in RECON_COLUMNS[2:]])
    order = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in ("id", "transaction_date", "account_number", "amount")])
    copies = lambda key, side, name: left.filter(F.col("adapterid") == key).select(
        F.struct(*RECON_COLUMNS).alias(side), F.col("n").alias(name))
    edges = (found.select(row("ledger").alias("v1"), row("feed").alias("v2"), F.abs("day_shift").alias("days"), "account_edits",
                          F.abs(F.col("ledger_amount") - F.col("feed_amount")).alias("gap"))
             .join(copies(reconcile.LEDGER_SOURCE, "v1", "n_1"), "v1").join(copies(reconcile.FEED_SOURCE, "v2", "n_2"), "v2")
             .withColumn("rank", F.struct("days", "account_edits", "gap", order("v1"), order("v2"))))
    rounds = matching.assignment_rounds(storage.store(edges, "fuzzy_candidates"))
    accepted = reduce(DataFrame.unionByName, rounds) if rounds else edges.select("v1", "v2", F.lit(0).alias("k")).limit(0)
    return (accepted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("k").cast("int"))))
            .select(F.lit("fuzzy").alias("status"), F.col("v1").alias("ledger"), F.col("v2").alias("feed")))


def _by_fingerprint(left: DataFrame) -> DataFrame:
    """The first ledger row of a fingerprint with its first feed row, the second with the second, and the rest alone."""
    earlier = (Window.partitionBy("adapterid", "hash_val").orderBy("id", "transaction_date")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    places = left.withColumn("_before", before).withColumn(
        "_place", F.explode(F.sequence(F.col("_before") + 1, F.col("_before") + F.col("n"))))
    side = lambda key, name: places.filter(F.col("adapterid") == key).select(
        "hash_val", "_place", F.struct(*RECON_COLUMNS).alias(name))
    both = side(reconcile.LEDGER_SOURCE, "ledger").join(side(reconcile.FEED_SOURCE, "feed"), ["hash_val", "_place"], "full")
    paired = F.col("ledger").isNotNull() & F.col("feed").isNotNull()
    return both.select(F.when(paired, "wrong_id").otherwise("open").alias("status"), "ledger", "feed")


def settle(staged: DataFrame, tolerance_pct=reconcile.DEFAULT_TOLERANCE_PCT) -> DataFrame:
    """Every staged row in exactly one output row, paired with its counterpart or alone with status ``open``."""
    assigned = matching.assign_one_to_one(staged, tolerance_pct, keep_open=True)
    side = lambda name: F.struct("id", *[F.col(f"{name}_{c}").alias(c) for c in RECON_COLUMNS[1:]])
    paired = assigned.filter("match_tier is not null").select(
        F.col("match_tier").alias("status"), side("ledger").alias("ledger"), side("feed").alias("feed"))
    in_ledger = F.col("ledger_amount").isNotNull()
    alone = assigned.filter("match_tier is null").select(
        F.when(in_ledger, reconcile.LEDGER_SOURCE).otherwise(reconcile.FEED_SOURCE).alias("adapterid"), "id",
        *[F.coalesce(f"ledger_{c}", f"feed_{c}").alias(c) for c in RECON_COLUMNS[1:]])
    left = reconcile.staged_versions(alone)
    fuzzy = storage.store(_fuzzy(left, tolerance_pct), "fuzzy")
    rest = _by_fingerprint(_left_over(left, fuzzy))
    return (paired.unionByName(fuzzy).unionByName(rest)
            .select("status", F.coalesce("ledger.client_id", "feed.client_id").alias("client_id"),
                    F.col("ledger.id").alias("ledger_id"), F.col("ledger.amount").alias("ledger_amount"),
                    F.col("feed.id").alias("feed_id"), F.col("feed.amount").alias("feed_amount")))
