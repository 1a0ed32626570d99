"""Validation rules, row filters and the rule funnel.

A rule is a (name, failed) pair where ``failed`` is a boolean Column. A row
is labelled with the first rule it fails; a rule whose result is null counts
as failed, since it could not be decided.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.functions.text import col_, trim_space
from tablekeep.functions.times import parse_utc_text
from tablekeep.operators.keys import MAX_KEY_LEN

Rule = tuple[str, Column]


def reject_reason(rules: Sequence[Rule]) -> Column:
    """Name of the first failed rule, null when all pass."""
    expr = None
    for name, failed in reversed(list(rules)):
        cond = F.coalesce(failed, F.lit(True))
        expr = F.when(cond, F.lit(name)) if expr is None else \
            F.when(cond, F.lit(name)).otherwise(expr)
    return expr if expr is not None else F.lit(None).cast("string")


def rule_funnel(df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """Rows seen, passed and rejected per rule, in one aggregation pass.

    With ``by`` the counts are columns per group; without it the result has
    one row per outcome ('seen', 'passed', then each rule), zeros included.
    """
    reason = reject_reason(rules)
    names = [n for n, _ in rules]
    staged = df.select(*by, reason.alias("_reason"))
    aggs = [F.count(F.lit(1)).alias("seen"),
            F.count_if(F.col("_reason").isNull()).alias("passed")]
    aggs += [F.count_if(F.col("_reason") == F.lit(n)).alias(n) for n in names]
    if by:
        return staged.groupBy(*by).agg(*aggs)
    wide = staged.agg(*aggs)
    outcomes = ["seen", "passed"] + names
    stack = "stack({}, {}) as (outcome, rows)".format(
        len(outcomes), ", ".join(f"'{o}', `{o}`" for o in outcomes))
    return wide.selectExpr(stack).select("outcome", F.col("rows").cast("bigint"))


def require_text(df: DataFrame, c: str, max_len: int) -> DataFrame:
    """Keep rows whose trimmed value has 1 to max_len characters."""
    return df.filter(F.coalesce(F.length(trim_space(c)).between(1, max_len), F.lit(False)))


def exclude_values(df: DataFrame, c: Column | str, values: Iterable[str]) -> DataFrame:
    """NOT IN; a null value is dropped too."""
    return df.filter(F.coalesce(~col_(c).isin(list(values)), F.lit(False)))


def exclude_prefixes(df: DataFrame, c: Column | str, prefixes: Iterable[str]) -> DataFrame:
    """Drop values starting with any prefix; a null value is dropped too."""
    c = col_(c)
    hit = F.lit(False)
    for p in prefixes:
        hit = hit | c.startswith(p)
    return df.filter(F.coalesce(~hit, F.lit(False)))


def filter_key(df: DataFrame, expr: Column, value) -> DataFrame:
    """Rows whose derived key equals a bound value."""
    return df.filter(F.coalesce(expr == F.lit(value), F.lit(False)))


def filter_range(df: DataFrame, c: str, lo, hi) -> DataFrame:
    """Inclusive range; null is dropped. Pushed down to the Parquet scan."""
    return df.filter(F.col(c).between(F.lit(lo), F.lit(hi)))


# The standard rules for staged intake rows, in order.
INTAKE_RULES = ("missing_entry", "too_long", "no_separator", "bad_time")


def with_rule_fields(df: DataFrame, entry: str = "entry") -> DataFrame:
    """Add _trimmed (the entry without edge white space) and _key (it, lower-
    cased), which intake_rules reads. Computed once in their own projection,
    so the rules, which use each several times, do not repeat the work."""
    return (df.withColumn("_trimmed", trim_space(entry))
            .withColumn("_key", F.lower(F.col("_trimmed"))))


def intake_rules(entry: str = "entry", loaded_at: str = "loaded_at",
                 max_len: int = MAX_KEY_LEN) -> list[Rule]:
    """Rules over a frame prepared with with_rule_fields. no_separator fails
    a key without ':' or with an empty handle (':' first) or empty group
    (':' last)."""
    trimmed, key = F.col("_trimmed"), F.col("_key")
    pos = F.instr(key, ":")
    return [
        ("missing_entry", F.col(entry).isNull() | (trimmed == F.lit(""))),
        ("too_long", F.length(trimmed) > F.lit(max_len)),
        ("no_separator", (pos <= F.lit(1)) | (pos >= F.length(key))),
        ("bad_time", parse_utc_text(loaded_at).isNull()),
    ]
