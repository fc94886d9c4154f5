"""The daily CSV transaction feed.

A feed file is comma-separated and unquoted, with one header line.  Data lines
carry ``id, client_id, account_number, transaction_date, amount``; extra fields
are ignored.  Parsing rules:

* ``id`` and ``client_id``: integers after trimming spaces;
* ``account_number``: taken as is (non-empty);
* ``transaction_date``: ``yyyy-M-d`` (one- or two-digit month and day), at midnight;
* ``amount``: a decimal after trimming, with at most four decimals.

A line with fewer than five fields, or an empty or unparsable field, is
malformed.  Malformed lines never fail a run; they are set aside with a reason.

The feed arrives either as a table of raw lines (``file_name, line_no, line``)
or as CSV files; both become the same lines frame and share one parser, all
in built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HEADER = "id,client_id,account_number,transaction_date,amount"
FIELDS = 5
# Digits with an optional sign and at most four decimals.
AMOUNT_PATTERN = r"^[+-]?([0-9]+([.][0-9]{0,4})?|[.][0-9]{1,4})\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DATE_PATTERN = "yyyy-M-d"
DATE_DIGITS = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def parse_columns(line: Column) -> dict[str, Column]:
    """Typed fields and a malformation reason (null when well formed) for a raw line."""
    parts = F.split(line, ",", -1)
    n = F.size(parts)
    raw_id, raw_client, account, raw_date, raw_amount = (_field(parts, i) for i in range(FIELDS))
    # A cast alone would also accept tabs, fractions and the like.
    id_, client = (F.when(F.trim(x).rlike(INTEGER_PATTERN), F.trim(x).try_cast("bigint")) for x in (raw_id, raw_client))
    # Parsed and cut to the day in the same session zone, so the day is exact.
    date = F.when(raw_date.rlike(DATE_DIGITS), F.try_to_timestamp(raw_date, F.lit(DATE_PATTERN))
                  .cast("date").cast("timestamp_ntz"))
    amount_text = F.trim(raw_amount)
    amount = F.when(amount_text.rlike(AMOUNT_PATTERN), amount_text.try_cast("decimal(18,4)"))
    reason = (F.when(n < FIELDS, F.lit("too_few_fields"))
              .when(id_.isNull(), F.lit("bad_id"))
              .when(client.isNull(), F.lit("bad_client_id"))
              .when(account.isNull() | (account == ""), F.lit("empty_account"))
              .when(date.isNull(), F.lit("bad_date"))
              .when(amount.isNull(), F.lit("bad_amount")))
    return {"id": id_, "client_id": client, "account_number": account,
            "transaction_date": date, "amount": amount, "reason": reason}


def data_lines(lines: DataFrame) -> DataFrame:
    """All lines but the header, which is line 1 of each file whatever it says."""
    return lines.filter(~F.col("line_no").eqNullSafe(1))


def parse_with_reason(lines: DataFrame) -> DataFrame:
    """All data lines with typed fields and ``reason`` (null for well-formed lines)."""
    cols = parse_columns(F.col("line"))
    return data_lines(lines).select(
        "file_name", "line_no", "line",
        *[cols[c].alias(c) for c in ("id", "client_id", "account_number", "transaction_date", "amount")],
        cols["reason"].alias("reason"))


TYPED = ("id", "client_id", "account_number", "transaction_date", "amount")


def parse_feed(lines: DataFrame) -> DataFrame:
    """Well-formed data lines as typed transactions, keeping ``file_name`` and ``line_no``.

    Each line yields an array of one typed row when well formed and null
    otherwise, and ``explode`` turns that into zero or one rows.  A filter on
    the reason would be folded into the parse by the optimizer and repeat the
    split, pattern match and date parse for every condition; the generator
    evaluates them once per line.
    """
    cols = parse_columns(F.col("line"))
    typed = F.when(cols["reason"].isNull(), F.array(F.struct(*[cols[c].alias(c) for c in TYPED])))
    return (data_lines(lines)
            .select("file_name", "line_no", F.explode(typed).alias("t"))
            .select("file_name", "line_no", *[F.col(f"t.{c}").alias(c) for c in TYPED]))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Malformed data lines: ``file_name, line_no, line, reason``."""
    return (parse_with_reason(lines).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def located_lines(raw: DataFrame) -> DataFrame:
    """Lines of a text scan with their file and the split they were read from."""
    path = F.col("_metadata.file_path")
    # Files laid out as ``file_name=<name>/part-*`` carry their name in the folder.
    folder = F.regexp_extract(path, r"file_name=([^/]+)/", 1)
    return raw.select(F.when(folder != "", folder).otherwise(F.col("_metadata.file_name")).alias("file_name"),
                      path.alias("path"), F.col("_metadata.file_block_start").alias("split_start"),
                      F.col("value").alias("line"))


def numbered_lines(located: DataFrame) -> DataFrame:
    """``located_lines`` as a lines frame, each line with its number in the file.

    Row ids grow along a split.  A line's number is its place in the split
    plus the lines of the file's earlier splits, so only one row per split is
    gathered and a large file is still read by many tasks.
    """
    rows = located.withColumn("row", F.monotonically_increasing_id())
    splits = rows.groupBy("path", "split_start").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
    up_to_here = F.sum("lines").over(Window.partitionBy("path").orderBy("split_start"))
    shifts = splits.select("path", "split_start", (up_to_here - F.col("lines") - F.col("first") + 1).alias("shift"))
    return rows.join(shifts, ["path", "split_start"]).select(
        "file_name", (F.col("row") + F.col("shift")).alias("line_no"), "line")


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV feed files under ``path`` as a lines frame.

    The files are read as text, not through the CSV reader, because the rules
    above need the raw fields and the raw line for the quarantine.
    """
    return numbered_lines(located_lines(spark.read.text(path)))


# --- What the operators return, as DuckDB SQL -----------------------------------------------------
# Common table expressions parsing ``transaction_file_lines``: ``feed_parsed``
# has every data line with an ``ok`` flag, ``feed_good`` the well-formed ones.
FEED_CTES = r"""feed_split AS (
    SELECT file_name, line_no, line, string_split(line, ',') AS p FROM transaction_file_lines WHERE line_no <> 1),
feed_parsed AS (
    SELECT file_name, line_no, line, len(p) AS n,
           TRY_CAST(trim(p[1]) AS BIGINT) AS id,
           TRY_CAST(trim(p[2]) AS BIGINT) AS client_id,
           p[3] AS account_number,
           CAST(CAST(try_strptime(p[4], '%Y-%m-%d') AS DATE) AS TIMESTAMP) AS transaction_date,
           CASE WHEN regexp_full_match(trim(p[5]), '[+-]?([0-9]+([.][0-9]{0,4})?|[.][0-9]{1,4})')
                THEN TRY_CAST(trim(p[5]) AS DECIMAL(18,4)) END AS amount
    FROM feed_split),
feed_checked AS (
    SELECT *, (n >= 5 AND id IS NOT NULL AND client_id IS NOT NULL AND account_number IS NOT NULL
               AND account_number <> '' AND transaction_date IS NOT NULL AND amount IS NOT NULL) AS ok
    FROM feed_parsed),
feed_good AS (SELECT * FROM feed_checked WHERE ok)"""

FEED_PARSE_SQL = f"""WITH {FEED_CTES}
SELECT file_name, line_no, id, client_id, account_number, transaction_date, amount FROM feed_good"""
