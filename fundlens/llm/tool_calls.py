"""Tool calls of chats linked to their results, ordered, validated and written as canonical JSON.

``calls`` has one row per call: conv_id, turn, call_id, tool, arguments (JSON
text) and needs (ids of calls whose results it uses).  ``results`` has conv_id,
turn, call_id and content.

Calls and results are hash-joined on chat and call id.  Of calls that share an
id the earliest is linked to the earliest result; the others, and results
without a call, are rows of their own.

Sorting a chat by ``step`` and turn puts every call after what it needs.  Where
all needs of a chat point to earlier turns, the turns are such an order already
and every step is 0, however long its chains.  In other chats a call's step is
one more than the highest step of the calls it needs, and calls in or behind a
cycle have none.  Each round settles one step of these chats and is stored; the
rounds end with their longest chain.  Needs that name no call are ignored.

In canonical JSON keys are sorted, there is no white space, and equal numbers
have one text.  Numbers with an exponent are read as double-precision numbers.

Everything is a DataFrame expression.  Defined cases: null ids are ids like
others; null arguments are invalid; very long texts are kept whole; repeated
rows have the status ``repeated``; further columns are ignored; empty tables
give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.sources.storage import store

CALL = ["conv_id", "call_id"]
# Kinds of numbers that a schema may call NUMBER.
NUMBERS = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|FLOAT|DOUBLE)$"
# Pieces of JSON text without white space: texts, numbers, and what stands between them.
PIECES = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.E-]*+|[^"0-9-]++'
# Plain notation is used up to this many digits before the point, and zeros after it.
MOST_DIGITS, MOST_ZEROS = 38, 6


def _one_text(number: Column) -> Column:
    """The canonical text of a JSON number: plain digits, or ``d.ddE+n`` for very large and small ones."""
    part = lambda pattern: F.regexp_extract(number, pattern, 1)
    whole, fraction = part(r"^-?([0-9]+)"), part(r"\.([0-9]+)")
    written = F.concat(whole, fraction)
    significant = F.ltrim(written, F.lit("0"))
    digits = F.rtrim(significant, F.lit("0"))
    # Where the point stands, counted from the first digit that is not 0.
    point = (F.length(whole) + F.coalesce(part(r"E(-?[0-9]+)$").try_cast("int"), F.lit(0))
             - F.length(written) + F.length(significant))
    size = F.length(digits)
    text = (F.when((point > MOST_DIGITS) | (point < -MOST_ZEROS), F.concat(
                F.substring(digits, 1, 1), F.when(size > 1, F.concat(F.lit("."), F.substr(digits, F.lit(2)))).otherwise(""),
                F.lit("E"), (point - 1).cast("string")))
            .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
            .when(point >= size, F.concat(digits, F.repeat(F.lit("0"), point - size)))
            .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1))))
    return F.when(size == 0, "0").otherwise(F.concat(F.when(number.startswith("-"), "-").otherwise(""), text))


def canonical_json(value: Column) -> Column:
    """Text of a variant with sorted keys, no white space, and one text for equal numbers."""
    text = F.to_json(value)
    rewritten = F.array_join(F.transform(
        F.regexp_extract_all(text, F.lit(PIECES), F.lit(0)),
        lambda x: F.when(x.rlike("^[0-9-]"), _one_text(x)).otherwise(x)), "")
    # Only double-precision numbers are written in more than one way: with an exponent, or with .0 at the end.
    return F.when(text.rlike(r"[0-9]E|\.0(?![0-9])"), rewritten).otherwise(text)


def _problems(arguments: Column, value: Column, tool: Column, schemas: dict[str, dict[str, tuple[str, bool]]]) -> Column:
    """Fields that break the tool's schema: missing, of another type, or not declared."""
    def of(fields: dict[str, tuple[str, bool]]) -> Column:
        found = []
        for name, (kind, required) in sorted(fields.items()):
            quote = '"' if "'" in name else "'"
            found_kind = F.schema_of_variant(F.try_variant_get(value, f"$[{quote}{name}{quote}]", "variant"))
            fits = found_kind.rlike(NUMBERS) if kind == "NUMBER" else found_kind == kind
            wrong = F.coalesce(~fits, F.lit(required))
            found.append(F.when(wrong, F.lit(name)))
        declared = F.array(*[F.lit(name) for name in sorted(fields)])
        unknown = F.array_except(F.json_object_keys(arguments), declared)
        return F.concat(F.filter(F.array(*found), lambda x: x.isNotNull()), F.coalesce(unknown, F.array(F.lit("?"))))

    choice = F.when(value.isNull(), F.array(F.lit("?")))
    for name, fields in schemas.items():
        choice = choice.when(tool == name, of(fields))
    return choice.otherwise(F.array(F.lit("?")))


def _steps(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, step)`` of every call that no cycle holds back."""
    needs = (calls.select("conv_id", "call_id", "turn", F.explode(F.array_distinct("needs")).alias("needed"))
             .join(calls.select("conv_id", F.col("call_id").alias("needed"), F.col("turn").alias("needed_turn")),
                   ["conv_id", "needed"]))
    needs = store(needs, "tool_needs")
    # Chats in which a call needs one that is not of an earlier turn.
    tangled = store(needs.filter(~F.coalesce(F.col("needed_turn") < F.col("turn"), F.lit(False)))
                    .select("conv_id").distinct(), "tool_tangled_chats")
    in_turn = calls.select(*CALL).join(tangled, "conv_id", "left_anti").withColumn("step", F.lit(0))
    if tangled.isEmpty():
        return in_turn
    calls = calls.join(tangled, "conv_id", "left_semi")
    needs = store(needs.join(tangled, "conv_id", "left_semi").select(*CALL, "needed"), "tool_tangled_needs")
    waiting = needs.groupBy(*CALL).agg(F.count(F.lit(1)).alias("open"))
    done = store(calls.select(*CALL).join(needs, CALL, "left_anti").withColumn("step", F.lit(0)), "tool_steps")
    step, latest = 0, done
    while not latest.isEmpty():
        step += 1
        met = (needs.join(latest.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"])
               .groupBy(*CALL).agg(F.count(F.lit(1)).alias("met")))
        waiting = store(waiting.join(met, CALL, "left").select(
            *CALL, (F.col("open") - F.coalesce("met", F.lit(0))).alias("open")), "tool_waiting")
        latest = waiting.filter("open = 0").select(*CALL, F.lit(step).alias("step"))
        waiting = waiting.filter("open > 0")
        done = done.unionByName(latest)
    return in_turn.unionByName(done)


def link_tool_calls(calls: DataFrame, results: DataFrame,
                    schemas: dict[str, dict[str, tuple[str, bool]]]) -> DataFrame:
    """One row per call, and per result that no call takes: conv_id, call_id, tool, turn, step, problems, result_turn, status and ``record``.

    ``schemas`` gives each tool's fields with their types (as ``schema_of_variant``
    names them, or ``NUMBER`` for any number) and whether they are required.
    ``record`` is the call with its result as canonical JSON.  ``status`` is
    ``repeated`` (an earlier call, or for a result an earlier result, has the
    id), ``uncalled`` (a result without a call), ``invalid``, ``cyclic`` or
    ``unanswered``, the first that applies, else ``ok``.
    """
    named = lambda df: df.withColumns({"call_id": F.coalesce("call_id", F.lit("")),
                                       "conv_id": F.coalesce(F.col("conv_id").cast("string"), F.lit(""))})
    calls = store(named(calls).select(*CALL, "turn", "tool", "arguments", "needs")
                  .withColumn("_call", F.monotonically_increasing_id()), "tool_calls")
    results = store(named(results).select(*CALL, F.col("turn").alias("result_turn"), "content")
                    .withColumn("_result", F.monotonically_increasing_id()), "tool_results")
    rank = F.struct("turn", F.xxhash64("tool", "arguments", "needs").alias("hash"), "_call", "needs")
    first = store(calls.groupBy(*CALL).agg(F.min(rank).alias("c"))
                  .select(*CALL, "c._call", "c.turn", "c.needs"), "tool_first_calls")
    answers = (results.groupBy(*CALL).agg(F.min(F.struct("result_turn", F.xxhash64("content").alias("hash"), "_result"))
                                          .alias("r")).select(*CALL, "r._result"))
    # Rows without a partner get a negative number of their own, so that they spread over the tasks of a join.
    links = store(first.select(*CALL, "_call").join(answers.hint("shuffle_hash"), CALL, "full").join(_steps(first), CALL, "left").select(
        F.coalesce("_call", -1 - F.col("_result")).alias("_call"),
        F.coalesce("_result", -1 - F.col("_call")).alias("_result"), "step", F.lit(True).alias("_linked")), "tool_links")
    joined = (calls.drop("needs").join(links, "_call", "full")
              .withColumn("_result", F.coalesce("_result", -1 - F.col("_call")))
              .join(results.withColumnsRenamed({"conv_id": "_conv_id", "call_id": "_call_id"}), "_result", "full")
              .withColumns({"conv_id": F.coalesce("conv_id", "_conv_id"), "call_id": F.coalesce("call_id", "_call_id")}))
    value, called = F.try_parse_json("arguments"), F.coalesce(F.col("_call") >= 0, F.lit(False))
    joined = joined.withColumn("problems", F.when(called, _problems(F.col("arguments"), value, F.col("tool"), schemas))
                               .otherwise(F.array().cast("array<string>")))
    parts = {"arguments": canonical_json(value), "id": F.to_json(F.array("call_id")), "result": F.to_json(F.array("content")),
             "tool": F.to_json(F.array("tool"))}
    # Texts are written as one-element arrays, whose brackets go; keys stand in alphabetical order.
    record = F.concat(F.lit("{"), F.concat_ws(",", *[
        F.concat(F.lit(f'"{k}":'), F.coalesce(v if k == "arguments" else F.regexp_extract(v, r"(?s)^\[(.*)\]$", 1),
                                              F.lit("null"))) for k, v in parts.items()]), F.lit("}"))
    status = (F.when(F.col("_linked").isNull(), "repeated").when(~called, "uncalled")
              .when(F.size("problems") > 0, "invalid").when(F.col("step").isNull(), "cyclic")
              .when(F.col("_conv_id").isNull(), "unanswered").otherwise("ok"))
    return joined.select("conv_id", "call_id", "tool", "turn", "step", "problems", "result_turn",
                         status.alias("status"), record.alias("record"))
