"""Tolerant and one-to-one matching of ledger rows against feed rows.

Two refinements of the id-keyed reconciliation in ``reconcile``:

* ``fuzzy_pairs`` also forgives small disagreements in the booking date (the
  feed may book a transaction a day late) and in the account number text
  (a mistyped digit, stray spaces), on top of the relative amount tolerance.
  Every candidate shares the transaction id and client and lies within a
  few days, so the pairing is one sort-merge equi-join on id, client and
  week bucket with the tolerances as its residual.

* ``assign_one_to_one`` turns the many-to-many candidate pairs of an id into a
  one-to-one assignment.  Candidates are ordered by tier (exact before
  tolerant), then by the absolute amount gap, then by the two row versions;
  the assignment is the greedy one in that order.  A candidate without a
  rival is taken at once.  The others are assigned in rounds:
  in each round every ledger version and every feed version picks its best
  remaining candidate (a grouped ``min``, reduced map-side), candidates that
  are picked from both ends are accepted, and the capacities (multiplicities
  of exactly repeated rows) shrink.  A pair that is best for both its rows
  comes first among all pairs touching either row, so accepting it agrees
  with the greedy order; the globally best remaining pair is always accepted,
  so the rounds end.  Each round's state is checkpointed into the shared
  checkpoint folder to cut the lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.money import gap_percent, within_tolerance
from fundlens.operators.reconcile import DEFAULT_TOLERANCE_PCT, FEED_SOURCE, LEDGER_SOURCE, pair_condition
from fundlens.session import work_root
from fundlens.sources import storage

DEFAULT_MAX_DAY_SHIFT = 1
DEFAULT_MAX_ACCOUNT_EDITS = 1
FIELDS = ["client_id", "account_number", "transaction_date", "amount"]


def account_key(account: Column | str) -> Column:
    """Account number text with all whitespace removed, for comparison."""
    c = F.col(account) if isinstance(account, str) else account
    return F.regexp_replace(c, r"\s+", "")


def _side(staged: DataFrame, source: int, suffix: str, cols: list[str]) -> DataFrame:
    keep = F.col("adapterid") == source if source == LEDGER_SOURCE else F.col("adapterid") != LEDGER_SOURCE
    out = staged.filter(keep).select(
        F.col("id").alias("id" if suffix == "1" else "id_2"),
        *[F.col(c).alias(f"{c}_{suffix}") for c in cols])
    return out


WEEK_DAYS = 7


def _week(day_number: Column) -> Column:
    """Week bucket of a day number (days since 1970-01-01)."""
    return F.floor(day_number / WEEK_DAYS).cast("long")


def fuzzy_pairs(staged: DataFrame, amount_pct=DEFAULT_TOLERANCE_PCT,
                max_day_shift: int = DEFAULT_MAX_DAY_SHIFT,
                max_account_edits: int = DEFAULT_MAX_ACCOUNT_EDITS) -> DataFrame:
    """Ledger-feed pairs with the same id that agree up to the given tolerances.

    A pair must have the same client, booking days at most ``max_day_shift``
    days apart, account numbers (whitespace ignored) at most
    ``max_account_edits`` single-character edits apart, and amounts within
    ``amount_pct`` percent of the larger magnitude.  Every pair is a row
    (repeated rows multiply).  The join keys are id, client and week: each
    ledger row is repeated for the week buckets its day window touches and
    each feed row lies in one, so a pair is found once, and an id's rows
    are compared only within a client and week.  ``match_kind`` is ``exact`` for equal
    fingerprints and otherwise lists the fields that needed a tolerance,
    e.g. ``date+amount``.
    """
    cols = FIELDS + ["hash_val"]
    day_1 = F.unix_date(F.to_date("transaction_date_1"))
    # Every week bucket the ledger row's day window touches (one or two for short windows).
    s1 = (_side(staged, LEDGER_SOURCE, "1", cols)
          .withColumn("week", F.explode(F.sequence(_week(day_1 - max_day_shift), _week(day_1 + max_day_shift)))))
    s2 = (_side(staged, FEED_SOURCE, "2", cols)
          .withColumn("week_2", _week(F.unix_date(F.to_date("transaction_date_2")))))
    day_shift = F.datediff(F.to_date("transaction_date_2"), F.to_date("transaction_date_1"))
    edits = F.levenshtein(account_key("account_number_1"), account_key("account_number_2"),
                          max_account_edits)
    cond = ((F.col("id") == F.col("id_2"))
            & (F.col("client_id_1") == F.col("client_id_2"))
            & (F.col("week") == F.col("week_2"))
            & (F.abs(day_shift) <= max_day_shift)
            & (edits >= 0)
            & within_tolerance("amount_1", "amount_2", amount_pct))
    pairs = s1.join(s2, cond)
    kinds = F.concat_ws(
        "+",
        F.when(F.col("day_shift") != 0, F.lit("date")),
        F.when(F.col("account_number_1") != F.col("account_number_2"), F.lit("account")),
        F.when(F.col("amount_1") != F.col("amount_2"), F.lit("amount")))
    return (pairs
            .withColumn("day_shift", day_shift)
            .select("id",
                    F.col("client_id_1").alias("client_id"),
                    F.col("account_number_1").alias("ledger_account_number"),
                    F.col("account_number_2").alias("feed_account_number"),
                    F.col("transaction_date_1").alias("ledger_transaction_date"),
                    F.col("transaction_date_2").alias("feed_transaction_date"),
                    F.col("amount_1").alias("ledger_amount"),
                    F.col("amount_2").alias("feed_amount"),
                    F.col("day_shift").cast("int").alias("day_shift"),
                    F.levenshtein(account_key("account_number_1"),
                                  account_key("account_number_2")).alias("account_edits"),
                    gap_percent("amount_1", "amount_2").alias("amount_gap_pct"),
                    F.when(F.col("hash_val_1") == F.col("hash_val_2"), F.lit("exact"))
                    .otherwise(kinds).alias("match_kind")))


def _version_key(prefix: str) -> Column:
    """A text key naming one distinct staged row (id and every field)."""
    return F.sha1(F.encode(F.concat_ws(
        "|", F.col("id").cast("string"), F.col("client_id").cast("string"), F.col("account_number"),
        *[F.col(f"{c}_{prefix}").cast("string") for c in VERSION]), "UTF-8"))


GROUP = ["id", "client_id", "account_number"]
VERSION = ["transaction_date", "amount"]


def version_groups(staged: DataFrame) -> DataFrame:
    """Distinct ledger rows (suffix ``_1``) and feed rows (``_2``) with their copies ``n``, stored for reuse.

    Only rows of the same id, client, account and day can be a pair, so rows
    are dealt by these once.  A group's only ledger row and only feed row share
    an output row.  A group with more rows has an output row for each and is
    ``contested``, unless all of them are of one side.
    """
    group = [*GROUP, "day"]
    from_ledger = F.col("adapterid") == LEDGER_SOURCE
    versions = (staged.select(from_ledger.alias("from_ledger"), *GROUP, *VERSION, F.to_date("transaction_date").alias("day"))
                .repartition(*group).groupBy("from_ledger", *group, *VERSION).agg(F.count(F.lit(1)).alias("n")))
    whole = Window.partitionBy(*group)
    version = F.struct(*VERSION, "n")
    found = (versions.withColumn("v1", F.when(F.col("from_ledger"), version))
             .withColumn("v2", F.when(~F.col("from_ledger"), version))
             .select("*", F.count("v1").over(whole).alias("in_ledger"), F.count("v2").over(whole).alias("in_feed"),
                     F.max("v2").over(whole).alias("partner")))
    couple = (F.col("in_ledger") == 1) & (F.col("in_feed") == 1)
    sides = (found.filter(F.col("from_ledger") | ~couple)
             .withColumn("v2", F.when(couple, F.col("partner")).otherwise(F.col("v2"))))
    return storage.store(sides.select(
        *GROUP, *[F.col(f"v{k}.{c}").alias(f"{c}_{k}") for k in (1, 2) for c in (*VERSION, "n")],
        (~couple & (F.col("in_ledger") > 0) & (F.col("in_feed") > 0)).alias("contested")), "version_groups")


def candidate_edges(contested: DataFrame, tolerance_pct=DEFAULT_TOLERANCE_PCT) -> DataFrame:
    """Candidate pairs between the ledger and feed versions of contested groups.

    Columns: the shared fields, both versions' own fields and multiplicities
    (``n_1``, ``n_2``), their keys ``v1``/``v2``, and ``rank``, the total order
    in which the greedy assignment takes candidates: exact ones first, then by
    the absolute amount gap.
    """
    day = lambda k: F.to_date(f"transaction_date_{k}").alias("day")
    side = lambda k: contested.filter(F.col(f"n_{k}").isNotNull()).select(
        *GROUP, day(k), *[f"{c}_{k}" for c in (*VERSION, "n")], _version_key(str(k)).alias(f"v{k}"))
    pairs = side(1).join(side(2), [*GROUP, "day"]).filter(pair_condition(tolerance_pct))
    tier = F.when(F.col("amount_1") == F.col("amount_2"), F.lit(0)).otherwise(F.lit(1)).alias("tier")
    gap = F.abs(F.col("amount_1") - F.col("amount_2")).alias("gap")
    return pairs.drop("day").withColumn("rank", F.struct(tier, gap, "v1", "v2"))


def assignment_rounds(edges: DataFrame) -> list[DataFrame]:
    """Accepted ``(v1, v2, k)`` per round, until no candidate is left."""
    spark = edges.sparkSession
    work_root(spark)
    # ``edges`` is checkpointed by the caller; the first state is a projection of it.
    state = edges.select("v1", "v2", "rank", F.col("n_1").alias("cap_1"), F.col("n_2").alias("cap_2"))
    accepted_rounds = []
    while not state.isEmpty():
        best_1 = state.groupBy("v1").agg(F.min("rank").alias("rank"))
        best_2 = state.groupBy("v2").agg(F.min("rank").alias("rank"))
        mutual = best_1.join(best_2, ["rank"]).select("rank")
        accepted = (state.join(mutual, "rank", "left_semi")
                    .select("v1", "v2", "rank", F.least("cap_1", "cap_2").alias("k"))
                    .checkpoint())
        accepted_rounds.append(accepted.select("v1", "v2", "k"))
        used_1 = accepted.select("v1", F.col("k").alias("k_1"))
        used_2 = accepted.select("v2", F.col("k").alias("k_2"))
        state = (state.join(used_1, "v1", "left").join(used_2, "v2", "left")
                 .select("v1", "v2", "rank",
                         (F.col("cap_1") - F.coalesce("k_1", F.lit(0))).alias("cap_1"),
                         (F.col("cap_2") - F.coalesce("k_2", F.lit(0))).alias("cap_2"))
                 .filter((F.col("cap_1") > 0) & (F.col("cap_2") > 0))
                 .checkpoint())
    return accepted_rounds


def _not_taken(contested: DataFrame, accepted: DataFrame, k: int) -> DataFrame:
    """Versions of side ``k`` in contested groups with the copies ``n`` that ``accepted`` leaves of them."""
    taken = accepted.groupBy(f"v{k}").agg(F.sum("k").alias("taken"))
    return (contested.filter(F.col(f"n_{k}").isNotNull()).withColumn(f"v{k}", _version_key(str(k))).join(taken, f"v{k}", "left")
            .select(*GROUP, *[f"{c}_{k}" for c in VERSION], (F.col(f"n_{k}") - F.coalesce("taken", F.lit(0))).alias("k")))


def assign_one_to_one(staged: DataFrame, tolerance_pct=DEFAULT_TOLERANCE_PCT, keep_open: bool = False) -> DataFrame:
    """One-to-one pairs of ledger and feed rows with the same id, exact before tolerant.

    Each ledger row and each feed row is in at most one pair.  Within an id,
    pairs are taken greedily: exact fingerprint matches first, then tolerant
    matches (same client, account and time, amounts within
    ``tolerance_pct``) by smallest amount gap; remaining ties are broken by
    the rows' values, so the result is deterministic.  One output row per
    pair of rows; exactly repeated rows are assigned as copies.  With
    ``keep_open``, rows without a partner follow, with nulls for the other
    side and for ``match_tier``.
    """
    work_root(staged.sparkSession)
    groups = version_groups(staged)
    contested, settled = groups.filter("contested"), groups.filter("not contested")
    edges = storage.store(candidate_edges(contested, tolerance_pct), "candidate_edges")
    rounds = assignment_rounds(edges)
    accepted = reduce(DataFrame.unionByName, rounds) if rounds else edges.select("v1", "v2", F.lit(0).alias("k")).limit(0)
    columns = [*GROUP, *[f"{c}_{k}" for k in (1, 2) for c in VERSION], "k"]
    # Without a rival on either side, a candidate needs no round.
    agree = F.coalesce(pair_condition(tolerance_pct), F.lit(False))
    copies = F.when(agree, F.least("n_1", "n_2")).otherwise(F.lit(0))
    parts = [settled.filter(agree).withColumn("k", copies).select(*columns), edges.join(accepted, ["v1", "v2"]).select(*columns)]
    if keep_open:
        alone = [settled.withColumn("k", F.col(f"n_{k}") - copies).select(*GROUP, *[f"{c}_{k}" for c in VERSION], "k")
                 .unionByName(_not_taken(contested, accepted, k)) for k in (1, 2)]
        parts += [part.filter("k > 0") for part in alone]
    pairs = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    field = lambda c, k: F.col(f"{c}_{k}") if c in VERSION else F.when(F.col(f"amount_{k}").isNotNull(), F.col(c))
    tier = F.when(F.col("amount_1") == F.col("amount_2"), "exact").when(F.col("amount_1") != F.col("amount_2"), "tolerant")
    return (pairs.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("k").cast("int"))))
            .select("id", *[field(c, k).alias(f"{side}_{c}") for k, side in ((1, "ledger"), (2, "feed")) for c in FIELDS],
                    tier.alias("match_tier"), F.abs(F.col("amount_1") - F.col("amount_2")).alias("amount_gap")))


SWEEP_DAY_SHIFTS = (0, 1, 2, 3)
SWEEP_ACCOUNT_EDITS = (0, 1, 2)


def fuzzy_tolerance_sweep(staged: DataFrame, amount_pct=DEFAULT_TOLERANCE_PCT,
                          day_shifts=SWEEP_DAY_SHIFTS, account_edits=SWEEP_ACCOUNT_EDITS) -> DataFrame:
    """Matched pairs and ids for every combination of day window and account edit limit.

    Pairs under tighter limits are a subset of pairs under the loosest ones,
    so a single ``fuzzy_pairs`` join at the largest window and edit limit
    finds them all; each pair is flagged per combination, summed per id and
    then over ids.  Columns: ``max_day_shift, max_account_edits,
    matched_pairs, matched_ids``.
    """
    combos = [(d, e) for d in sorted(day_shifts) for e in sorted(account_edits)]
    pairs = fuzzy_pairs(staged, amount_pct, max(day_shifts), max(account_edits))
    flags = [((F.abs("day_shift") <= d) & (F.col("account_edits") <= e)).cast("long").alias(f"f{i}")
             for i, (d, e) in enumerate(combos)]
    per_id = (pairs.select("id", *flags)
              .groupBy("id").agg(*[F.sum(f"f{i}").alias(f"p{i}") for i in range(len(combos))]))
    totals = per_id.agg(*[F.sum(f"p{i}").alias(f"pairs{i}") for i in range(len(combos))],
                        *[F.count_if(F.col(f"p{i}") > 0).alias(f"ids{i}") for i in range(len(combos))])
    rows = F.explode(F.array(*[
        F.struct(F.lit(d).cast("int").alias("max_day_shift"), F.lit(e).cast("int").alias("max_account_edits"),
                 F.coalesce(F.col(f"pairs{i}"), F.lit(0)).cast("long").alias("matched_pairs"),
                 F.coalesce(F.col(f"ids{i}"), F.lit(0)).cast("long").alias("matched_ids"))
        for i, (d, e) in enumerate(combos)]))
    return totals.select(rows.alias("x")).select("x.*")


# --- What the operators return, as DuckDB SQL -----------------------------------------------------
# The fuzzy pairs at 10% amount tolerance, one day and one account edit, and
# the sweep over day windows 0 to 3 and edit limits 0 to 2.

def _fuzzy_pairs_sql(max_day_shift: int, max_account_edits: int) -> str:
    from fundlens.operators.reconcile import STAGING_CTES
    return f"""WITH {STAGING_CTES},
fuzzy AS (
    SELECT s1.id, s1.client_id,
           s1.account_number AS ledger_account_number, s2.account_number AS feed_account_number,
           s1.transaction_date AS ledger_transaction_date, s2.transaction_date AS feed_transaction_date,
           s1.amount AS ledger_amount, s2.amount AS feed_amount,
           CAST(datediff('day', CAST(s1.transaction_date AS DATE), CAST(s2.transaction_date AS DATE)) AS INTEGER)
               AS day_shift,
           CAST(levenshtein(regexp_replace(s1.account_number, '\\s+', '', 'g'),
                            regexp_replace(s2.account_number, '\\s+', '', 'g')) AS INTEGER) AS account_edits,
           CASE WHEN greatest(abs(s1.amount), abs(s2.amount)) = 0 THEN 0.0
                ELSE CAST(abs(s1.amount - s2.amount) * 100 AS DOUBLE)
                     / CAST(greatest(abs(s1.amount), abs(s2.amount)) AS DOUBLE) END AS amount_gap_pct,
           s1.hash_val = s2.hash_val AS same_fingerprint
    FROM staging s1 JOIN staging s2 ON s2.id = s1.id AND s2.adapterid <> 1 AND s2.client_id = s1.client_id
    WHERE s1.adapterid = 1
      AND abs(s1.amount - s2.amount) * 100 <= 10 * greatest(abs(s1.amount), abs(s2.amount)))
SELECT id, client_id, ledger_account_number, feed_account_number, ledger_transaction_date,
       feed_transaction_date, ledger_amount, feed_amount, day_shift, account_edits, amount_gap_pct,
       CASE WHEN same_fingerprint THEN 'exact' ELSE concat_ws('+',
           CASE WHEN day_shift <> 0 THEN 'date' END,
           CASE WHEN ledger_account_number <> feed_account_number THEN 'account' END,
           CASE WHEN ledger_amount <> feed_amount THEN 'amount' END) END AS match_kind
FROM fuzzy WHERE abs(day_shift) <= {max_day_shift} AND account_edits <= {max_account_edits}"""


FUZZY_PAIRS_SQL = _fuzzy_pairs_sql(DEFAULT_MAX_DAY_SHIFT, DEFAULT_MAX_ACCOUNT_EDITS)

FUZZY_TOLERANCE_SWEEP_SQL = f"""WITH pairs AS ({_fuzzy_pairs_sql(max(SWEEP_DAY_SHIFTS), max(SWEEP_ACCOUNT_EDITS))}),
limits AS (SELECT d, e FROM range(0, {max(SWEEP_DAY_SHIFTS) + 1}) t(d), range(0, {max(SWEEP_ACCOUNT_EDITS) + 1}) u(e))
SELECT CAST(l.d AS INTEGER) AS max_day_shift, CAST(l.e AS INTEGER) AS max_account_edits,
       CAST(count(p.id) AS BIGINT) AS matched_pairs, CAST(count(DISTINCT p.id) AS BIGINT) AS matched_ids
FROM limits l LEFT JOIN pairs p ON abs(p.day_shift) <= l.d AND p.account_edits <= l.e
GROUP BY l.d, l.e"""
