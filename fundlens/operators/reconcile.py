"""Reconciliation of the bank ledger against the transaction feed.

Staging brings every source to one schema: ``id, adapterid, client_id,
account_number, transaction_date, amount, hash_val``.  Source 1 is the ledger
(rows with a null field are set aside), source 2 the well-formed feed lines.
``hash_val`` fingerprints client, account, calendar day and amount.

A *pair* is a source-1 row and a source-2 row with the same id that match
exactly (equal fingerprints, so the time of day is ignored) or, with a
tolerance ``p``, have equal client, account and full timestamp and amounts
within ``p`` percent of the larger magnitude.  Every pair is a row (repeated
ids multiply) carrying source 1's values.

Scale: both sides are shuffled once on ``(id, client, account, day)`` and
matched by a sort-merge equi-join whose residual holds the two tiers, so
exact and tolerant matches share one join and a hot id is compared only
within its client, account and day (see ``pair_join``); a hot key is split
further by adaptive skew-join handling.  Reports
about unmatched rows first cut the other side down to the ids that need
explaining, then aggregate per key, so no id's rows are gathered as a list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.money import gap_percent, row_fingerprint, within_tolerance
from fundlens.schemas import RECON_COLUMNS
from fundlens.sources import feed, storage

LEDGER_SOURCE = 1
FEED_SOURCE = 2
DEFAULT_TOLERANCE_PCT = 10
SWEEP_TOLERANCES = (0, 1, 2, 5, 10, 20)


def complete_rows(df: DataFrame) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in RECON_COLUMNS])


def ledger_rejects(ledger: DataFrame) -> DataFrame:
    """Ledger rows with a null field, with the first null column as the reason."""
    reason = reduce(lambda acc, c: acc.when(F.col(c).isNull(), F.lit(f"null_{c}")),
                    RECON_COLUMNS[1:], F.when(F.col(RECON_COLUMNS[0]).isNull(), F.lit(f"null_{RECON_COLUMNS[0]}")))
    return ledger.filter(~complete_rows(ledger)).select(*RECON_COLUMNS, reason.alias("reason"))


def stage_sources(sources: dict[int, DataFrame]) -> DataFrame:
    """Stack any number of sources, tagging each row with its ``adapterid`` and fingerprint.

    Each source carries the five transaction columns; rows with a null field
    are left out (a fingerprint over a null would silently skip it).
    """
    parts = [
        df.select(*RECON_COLUMNS).filter(complete_rows(df))
        .select("id", F.lit(adapter).cast("int").alias("adapterid"),
                "client_id", "account_number", "transaction_date", "amount",
                row_fingerprint().alias("hash_val"))
        for adapter, df in sorted(sources.items())
    ]
    return reduce(DataFrame.unionByName, parts)


def stage_banking(ledger: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Staging of the ledger (source 1) and the parsed feed lines (source 2)."""
    return stage_sources({LEDGER_SOURCE: ledger, FEED_SOURCE: feed.parse_feed(feed_lines)})


def _sides(staged: DataFrame, base: int, other_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    s1 = staged.filter(F.col("adapterid") == base).select(
        "id", *[F.col(c).alias(f"{c}_1") for c in ("client_id", "account_number", "transaction_date",
                                                   "amount", "hash_val")])
    s2 = staged.filter(F.col("adapterid") != base).select(
        F.col("id").alias("id_2"), *[F.col(c).alias(f"{c}_2") for c in other_cols])
    return s1, s2


def pair_condition(tolerance_pct) -> Column:
    """What a pair must meet besides the keys of ``pair_join``: equal amounts, or equal times and close amounts.

    With equal client, account and day, equal amounts mean equal fingerprints,
    so the long fingerprints are only shipped for exact matching.
    """
    if tolerance_pct is None:
        return F.col("hash_val_1") == F.col("hash_val_2")
    return ((F.col("amount_1") == F.col("amount_2"))
            | ((F.col("transaction_date_1") == F.col("transaction_date_2"))
               & within_tolerance("amount_1", "amount_2", tolerance_pct)))


def pair_join(tolerance_pct) -> Column:
    """Join condition of a pair: equality keys the shuffle can use, then the residual.

    Equal fingerprints mean equal client, account, day and amount, and a
    tolerant pair has equal client, account and time, so every pair agrees
    on ``(id, client, account, day)``.  Those four are the join keys: rows
    of one id are compared only within their client, account and day, and
    a hot id spreads over as many tasks as it has such groups.  Exact-only
    matching joins on ``(id, fingerprint)`` and ships nothing else.
    """
    if tolerance_pct is None:
        return (F.col("id") == F.col("id_2")) & pair_condition(None)
    keys = ((F.col("id") == F.col("id_2"))
            & (F.col("client_id_1") == F.col("client_id_2"))
            & (F.col("account_number_1") == F.col("account_number_2"))
            & (F.to_date("transaction_date_1") == F.to_date("transaction_date_2")))
    return keys & pair_condition(tolerance_pct)


ALL_FIELDS = ["client_id", "account_number", "transaction_date", "amount", "hash_val"]


def _joined(staged: DataFrame, tolerance_pct, base: int, how: str = "inner") -> DataFrame:
    other = ["hash_val"] if tolerance_pct is None else ALL_FIELDS
    s1, s2 = _sides(staged, base, other)
    return s1.join(s2, pair_join(tolerance_pct), how)


def _base_values(df: DataFrame) -> DataFrame:
    return df.select("id", *[F.col(f"{c}_1").alias(c) for c in RECON_COLUMNS[1:]])


def match_pairs(staged: DataFrame, tolerance_pct=None, base: int = LEDGER_SOURCE) -> DataFrame:
    """One row per pair, carrying the base source's values.

    ``tolerance_pct=None`` keeps only exact (fingerprint) matches; for those
    the other side ships only ``id`` and ``hash_val`` through the shuffle.
    """
    return _base_values(_joined(staged, tolerance_pct, base))


def reconcile_exact(staged: DataFrame) -> DataFrame:
    return match_pairs(staged, None)


def reconcile_tolerance(staged: DataFrame, tolerance_pct=DEFAULT_TOLERANCE_PCT) -> DataFrame:
    return match_pairs(staged, tolerance_pct)


def matched_rows(staged: DataFrame, tolerance_pct=DEFAULT_TOLERANCE_PCT,
                 base: int = LEDGER_SOURCE) -> DataFrame:
    """Base-source rows in at least one pair (semi join: each row once, repeats kept)."""
    return _base_values(_joined(staged, tolerance_pct, base, "left_semi"))


def unmatched_rows(staged: DataFrame, tolerance_pct=DEFAULT_TOLERANCE_PCT,
                   base: int = LEDGER_SOURCE) -> DataFrame:
    """Base-source rows in no pair, repeats kept."""
    return _base_values(_joined(staged, tolerance_pct, base, "left_anti"))


def pair_amount_gap(staged: DataFrame, base: int = LEDGER_SOURCE) -> DataFrame:
    """Every same-id pair across sources with its relative amount gap (percent of the larger)."""
    s1, s2 = _sides(staged, base, ALL_FIELDS)
    pairs = s1.join(s2, F.col("id") == F.col("id_2"))
    same = ((F.col("client_id_1") == F.col("client_id_2"))
            & (F.col("account_number_1") == F.col("account_number_2"))
            & (F.col("transaction_date_1") == F.col("transaction_date_2")))
    return pairs.select("id", "amount_1", "amount_2",
                        gap_percent("amount_1", "amount_2").alias("gap_pct"),
                        same.alias("same_fields"))


def staged_versions(staged: DataFrame) -> DataFrame:
    """Distinct staged rows with their multiplicity ``n``, stored for reuse.

    Reports that look at a row's partners several ways work on versions: an
    exactly repeated row is joined once and weighted by ``n``, and every
    branch reads only the columns it needs of the stored versions instead of
    staging the sources again.  Fingerprints follow from the other fields, so
    they are neither shuffled nor stored.
    """
    versions = storage.store(staged.groupBy("adapterid", *RECON_COLUMNS).agg(F.count(F.lit(1)).alias("n")),
                             "staged_versions")
    return versions.select("adapterid", *RECON_COLUMNS, row_fingerprint().alias("hash_val"), "n")


def _version_sides(versions: DataFrame, side: int) -> tuple[DataFrame, DataFrame]:
    """Versions of ``side`` (suffix ``_1``) and of every other source (suffix ``_2``)."""
    mine = versions.filter(F.col("adapterid") == side).select(
        "id", *[F.col(c).alias(f"{c}_1") for c in ALL_FIELDS], F.col("n").alias("n_1"))
    other = versions.filter(F.col("adapterid") != side).select(
        F.col("id").alias("id_2"), *[F.col(c).alias(f"{c}_2") for c in ALL_FIELDS], F.col("n").alias("n_2"))
    return mine, other


def _repeat(df: DataFrame, n: str) -> DataFrame:
    """Each row ``n`` times (versions back to rows)."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(n).cast("int")))).drop("_copy", n)


def daily_reconciliation_rate(staged: DataFrame, tolerance_pct=DEFAULT_TOLERANCE_PCT) -> DataFrame:
    """Per booking date: staged ledger rows, rows in at least one pair, and the rate."""
    mine, other = _version_sides(staged_versions(staged), LEDGER_SOURCE)
    day = F.to_date("transaction_date_1").alias("txn_date")
    total = mine.groupBy(day).agg(F.sum("n_1").alias("ledger_rows"))
    matched = (mine.join(other, pair_join(tolerance_pct), "left_semi")
               .groupBy(day).agg(F.sum("n_1").alias("matched_rows")))
    return (total.join(matched, "txn_date", "left")
            .select("txn_date", F.col("ledger_rows").cast("long").alias("ledger_rows"),
                    F.coalesce("matched_rows", F.lit(0)).cast("long").alias("matched_rows"))
            .withColumn("match_rate", F.col("matched_rows").cast("double") / F.col("ledger_rows")))


# Reasons by how much the closest counterpart shares, as the grouping ids of a
# rollup over (id, client, account, time): 0 shares all four, 7 only the id.
REASONS = {0: "amount", 1: "date", 3: "account", 7: "client"}


def _unmatched_side(versions: DataFrame, tolerance_pct, side: int) -> DataFrame:
    """Rows of source ``side`` in no pair, each with why and its number of counterparts.

    The counterparts are counted once per level of agreement, and each
    unmatched row looks all its levels up in a single join.
    """
    mine, other = _version_sides(versions, side)
    unmatched = mine.join(other, pair_join(tolerance_pct), "left_anti").select(
        "id", *[F.col(f"{c}_1").alias(c) for c in RECON_COLUMNS[1:]], "n_1")
    unmatched = storage.store(unmatched, "unmatched_rows")
    keys = ["id", "client_id", "account_number", "transaction_date"]
    # Only counterparts of ids that need explaining are counted.
    found = (other.join(unmatched.select(F.col("id").alias("id_2")).distinct(), "id_2", "left_semi")
             .rollup(*[F.col(f"{c}_2") for c in keys])
             .agg(F.grouping_id().alias("level_2"), F.sum("n_2").alias("rows")))
    asked = unmatched.withColumn("level", F.explode(F.array(*map(F.lit, REASONS))))
    # A key is null on the levels that leave it out.
    shared = [F.when(F.col("level") < limit, F.col(c)).eqNullSafe(F.col(f"{c}_2"))
              for c, limit in zip(keys[1:], (7, 3, 1))]
    level = F.when(F.col("rows").isNotNull(), F.col("level"))
    closest = (asked.join(found, reduce(Column.__and__, shared, (F.col("id") == F.col("id_2"))
                                        & (F.col("level") == F.col("level_2"))), "left")
               .groupBy(*RECON_COLUMNS, "n_1").agg(F.min(level).alias("level"), F.max("rows").alias("rows")))
    reason = reduce(lambda so_far, k: so_far.when(F.col("level") == k, REASONS[k]), REASONS,
                    F.when(F.col("level").isNull(), "missing"))
    rows = closest.select(F.lit(side).cast("int").alias("adapterid"), *RECON_COLUMNS, reason.alias("reason"),
                          F.coalesce("rows", F.lit(0)).cast("long").alias("counterparts"), "n_1")
    return _repeat(rows, "n_1")


def unmatched_report(staged: DataFrame, tolerance_pct=DEFAULT_TOLERANCE_PCT) -> DataFrame:
    """Staged rows of either source in no pair, with the reason and number of counterparts.

    Reasons, from the closest counterpart: ``amount`` (same client, account
    and time), ``date`` (same client and account), ``account`` (same client),
    ``client`` (only the id agrees) and ``missing`` (no row with that id).
    """
    versions = staged_versions(staged)
    return (_unmatched_side(versions, tolerance_pct, LEDGER_SOURCE)
            .unionByName(_unmatched_side(versions, tolerance_pct, FEED_SOURCE)))


def tolerance_sweep(staged: DataFrame, tolerances=SWEEP_TOLERANCES) -> DataFrame:
    """Matched pairs and ids at each tolerance, from a single join.

    Pairs at a tolerance are a subset of pairs at any larger one, so one join
    at the largest tolerance finds them all.  The join runs on versions and
    weights each version pair by ``n_1 * n_2``; pairs are then flagged per
    tolerance, summed per id and finally over ids (no distinct count).
    """
    tolerances = sorted(tolerances)
    mine, other = _version_sides(staged_versions(staged), LEDGER_SOURCE)
    pairs = mine.join(other, pair_join(max(tolerances)))
    weight = F.col("n_1") * F.col("n_2")
    flags = [(pair_condition(p).cast("long") * weight).alias(f"f{i}") for i, p in enumerate(tolerances)]
    per_pair = pairs.select("id", *flags)
    per_id = per_pair.groupBy("id").agg(*[F.sum(f"f{i}").alias(f"p{i}") for i in range(len(tolerances))])
    totals = per_id.agg(
        *[F.sum(f"p{i}").alias(f"pairs{i}") for i in range(len(tolerances))],
        *[F.count_if(F.col(f"p{i}") > 0).alias(f"ids{i}") for i in range(len(tolerances))])
    rows = F.explode(F.array(*[
        F.struct(F.lit(p).cast("int").alias("tolerance_pct"),
                 F.coalesce(F.col(f"pairs{i}"), F.lit(0)).cast("long").alias("matched_pairs"),
                 F.coalesce(F.col(f"ids{i}"), F.lit(0)).cast("long").alias("matched_ids"))
        for i, p in enumerate(tolerances)]))
    return totals.select(rows.alias("x")).select("x.*")


def duplicate_transaction_ids(ledger: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Per source, ids occurring more than once and how many distinct versions they carry.

    Source 1 is the whole ledger (nulls kept, a null counting as a value),
    source 2 the well-formed feed lines.  Two grouped aggregates: versions per
    (source, id, fields), then per (source, id).
    """
    sources = (ledger.select(F.lit(LEDGER_SOURCE).alias("adapterid"), *RECON_COLUMNS)
               .unionByName(feed.parse_feed(feed_lines)
                            .select(F.lit(FEED_SOURCE).alias("adapterid"), *RECON_COLUMNS)))
    versions = sources.groupBy("adapterid", *RECON_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    return (versions.groupBy("adapterid", "id")
            .agg(F.sum("c").cast("long").alias("occurrences"),
                 F.count(F.lit(1)).cast("long").alias("versions"))
            .filter(F.col("occurrences") > 1)
            .select(F.col("adapterid").cast("int").alias("adapterid"), "id", "occurrences", "versions"))


# --- What the operators return, as DuckDB SQL, tolerance 10% --------------------------------------

STAGING_CTES = f"""{feed.FEED_CTES},
staged AS (
    SELECT id, 1 AS adapterid, client_id, account_number, transaction_date, amount FROM bank_transactions
    WHERE id IS NOT NULL AND client_id IS NOT NULL AND account_number IS NOT NULL
      AND transaction_date IS NOT NULL AND amount IS NOT NULL
    UNION ALL
    SELECT id, 2, client_id, account_number, transaction_date, amount FROM feed_good),
staging AS (
    SELECT id, CAST(adapterid AS INTEGER) AS adapterid, client_id, account_number, transaction_date, amount,
           sha1(CAST(client_id AS VARCHAR) || '|' || account_number || '|' || strftime(transaction_date, '%Y-%m-%d')
                || '|' || CAST(amount AS VARCHAR)) AS hash_val
    FROM staged)"""

_EXACT = "s1.hash_val = s2.hash_val"
_SAME = ("s1.client_id = s2.client_id AND s1.account_number = s2.account_number "
         "AND s1.transaction_date = s2.transaction_date")


def tolerant_sql(p: str) -> str:
    return (f"({_EXACT} OR ({_SAME} AND abs(s1.amount - s2.amount) * 100 "
            f"<= {p} * greatest(abs(s1.amount), abs(s2.amount))))")


_S1 = "s1.id, s1.client_id, s1.account_number, s1.transaction_date, s1.amount"

STAGING_SQL = f"""WITH {STAGING_CTES}
SELECT * FROM staging"""

EXACT_MATCHES_SQL = f"""WITH {STAGING_CTES}
SELECT {_S1} FROM staging s1 JOIN staging s2 ON s2.id = s1.id AND s2.adapterid <> 1 AND {_EXACT}
WHERE s1.adapterid = 1"""

TOLERANT_MATCHES_SQL = f"""WITH {STAGING_CTES}
SELECT {_S1} FROM staging s1 JOIN staging s2 ON s2.id = s1.id AND s2.adapterid <> 1 AND {tolerant_sql('10')}
WHERE s1.adapterid = 1"""

PAIR_GAPS_SQL = f"""WITH {STAGING_CTES}
SELECT s1.id, s1.amount AS amount_1, s2.amount AS amount_2,
       CASE WHEN greatest(abs(s1.amount), abs(s2.amount)) = 0 THEN 0.0
            ELSE CAST(abs(s1.amount - s2.amount) * 100 AS DOUBLE) / CAST(greatest(abs(s1.amount), abs(s2.amount)) AS DOUBLE)
       END AS gap_pct,
       ({_SAME}) AS same_fields
FROM staging s1 JOIN staging s2 ON s2.id = s1.id AND s2.adapterid <> 1 WHERE s1.adapterid = 1"""

DAILY_MATCH_RATE_SQL = f"""WITH {STAGING_CTES},
flagged AS (
    SELECT CAST(s1.transaction_date AS DATE) AS txn_date,
           EXISTS (SELECT 1 FROM staging s2 WHERE s2.id = s1.id AND s2.adapterid <> 1 AND {tolerant_sql('10')}) AS hit
    FROM staging s1 WHERE s1.adapterid = 1)
SELECT txn_date, CAST(count(*) AS BIGINT) AS ledger_rows, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS matched_rows,
       CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) AS match_rate
FROM flagged GROUP BY txn_date"""

UNMATCHED_ROWS_SQL = f"""WITH {STAGING_CTES},
flagged AS (
    SELECT s1.*,
           EXISTS (SELECT 1 FROM staging s2 WHERE s2.id = s1.id AND s2.adapterid <> s1.adapterid
                   AND {tolerant_sql('10')}) AS hit,
           (SELECT count(*) FROM staging s2 WHERE s2.id = s1.id AND s2.adapterid <> s1.adapterid) AS counterparts,
           EXISTS (SELECT 1 FROM staging s2 WHERE s2.id = s1.id AND s2.adapterid <> s1.adapterid AND {_SAME}) AS same_time,
           EXISTS (SELECT 1 FROM staging s2 WHERE s2.id = s1.id AND s2.adapterid <> s1.adapterid
                   AND s1.client_id = s2.client_id AND s1.account_number = s2.account_number) AS same_account,
           EXISTS (SELECT 1 FROM staging s2 WHERE s2.id = s1.id AND s2.adapterid <> s1.adapterid
                   AND s1.client_id = s2.client_id) AS same_client
    FROM staging s1)
SELECT adapterid, id, client_id, account_number, transaction_date, amount,
       CASE WHEN counterparts = 0 THEN 'missing' WHEN same_time THEN 'amount' WHEN same_account THEN 'date'
            WHEN same_client THEN 'account' ELSE 'client' END AS reason,
       CAST(counterparts AS BIGINT) AS counterparts
FROM flagged WHERE NOT hit"""

TOLERANCE_SWEEP_SQL = f"""WITH {STAGING_CTES},
tolerances AS (SELECT * FROM (VALUES (0), (1), (2), (5), (10), (20)) t(p)),
pairs AS (
    SELECT t.p, s1.id FROM tolerances t, staging s1
    JOIN staging s2 ON s2.id = s1.id AND s2.adapterid <> 1
    WHERE s1.adapterid = 1 AND {tolerant_sql('t.p')})
SELECT CAST(t.p AS INTEGER) AS tolerance_pct, CAST(count(x.id) AS BIGINT) AS matched_pairs,
       CAST(count(DISTINCT x.id) AS BIGINT) AS matched_ids
FROM tolerances t LEFT JOIN pairs x ON x.p = t.p GROUP BY t.p"""

DUPLICATE_IDS_SQL = f"""WITH {feed.FEED_CTES},
sources AS (
    SELECT 1 AS adapterid, id, client_id, account_number, transaction_date, amount FROM bank_transactions
    UNION ALL SELECT 2, id, client_id, account_number, transaction_date, amount FROM feed_good),
versions AS (
    SELECT adapterid, id, client_id, account_number, transaction_date, amount, count(*) AS c FROM sources GROUP BY ALL)
SELECT CAST(adapterid AS INTEGER) AS adapterid, id, CAST(sum(c) AS BIGINT) AS occurrences,
       CAST(count(*) AS BIGINT) AS versions
FROM versions GROUP BY adapterid, id HAVING sum(c) > 1"""
