"""Masking and counting of mail addresses and other personal data in free text.

Only masked text and counts ever leave these functions; matched addresses
are never returned or written.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Callable
from functools import partial

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A mail address: 1-64 local characters, '@', a 1-63 character label, then
# 1 to 8 more labels each after a dot (ASCII letters, digits, '_' and '-').
ADDRESS_PATTERN = r"[\w.%+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}"
MASK = "[EMAIL]"


def redact_addresses(c: Column | str, mask: str = MASK) -> Column:
    """Each address replaced with the mask; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, ADDRESS_PATTERN, mask)


def count_addresses(c: Column | str) -> Column:
    """Number of addresses (leftmost, longest, non-overlapping); 0 for null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.regexp_count(c, F.lit(ADDRESS_PATTERN)), F.lit(0)).cast("bigint")


def exposure_counts(df, text_col: str, by: list[str], rows_name: str = "rows"):
    """Per group: rows, rows holding an address, and addresses. Counts only."""
    n = count_addresses(text_col)
    return (df.select(*by, n.alias("_n"))
            .groupBy(*by)
            .agg(F.count(F.lit(1)).alias(rows_name),
                 F.count_if(F.col("_n") > 0).alias("rows_affected"),
                 F.sum("_n").cast("bigint").alias("matches")))


# Personal data in free text, in the order in which it is looked for. Each kind
# is sought in what the earlier ones left. Letters and digits are ASCII.
def _alone(start: str, pattern: str) -> str:
    """The pattern with no letter or digit directly before or after it. What it
    starts with is tested first, which rules out most places at once."""
    return f"(?={start})(?<![A-Za-z0-9])(?:{pattern})(?![A-Za-z0-9])"


_UP_TO_255 = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
PRIVATE_PATTERNS = {
    "EMAIL": ADDRESS_PATTERN,
    "PHONE": r"\+[0-9](?:[ ().-]{0,2}[0-9]){7,14}",
    "CARD": _alone("[0-9]{4}", "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3,}"),  # and a valid check digit
    "IP": _alone("[0-9]", rf"{_UP_TO_255}(?:\.{_UP_TO_255}){{3}}"),
    "KEY": _alone("[0-9A-Fa-f]{12}", "[0-9A-Fa-f]{32,}"),
}


_SIGNS = {"EMAIL": "@", "PHONE": "+"}  # without which a text holds none of the kind


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def passes_luhn(number: Column) -> Column:
    """Whether the digits of a text, spaces and hyphens aside, end with a valid Luhn check digit."""
    def add(digits: Column) -> Column:
        def digit(total: Column, i: Column) -> Column:
            d = F.substring(digits, -i, F.lit(1)).cast("int")
            return total + F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
        return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), digit) % 10 == 0
    return _once(F.translate(number, " -", ""), add)


def _checked_cards(run: Column) -> Column:
    """Struct of a run of digits with its valid card numbers masked (`text`),
    and these numbers (`found`). In a row of groups of four, the first four
    valid ones make a number, then the search goes on after them."""
    def group(done: Column, i: Column) -> Column:
        number = F.substring(run, 5 * i + 1, F.lit(19))
        before = F.when(i > 0, F.substring(run, 5 * i, F.lit(1))).otherwise("")
        return F.when(i < done["next"], done).when((F.length(number) == 19) & passes_luhn(number), F.struct(
            F.concat(done["text"], before, F.lit("[CARD]")).alias("text"), F.array_append(done["found"], number).alias("found"),
            (i + 4).alias("next"))).otherwise(F.struct(
                F.concat(done["text"], before, F.substring(run, 5 * i + 1, F.lit(4))).alias("text"), done["found"].alias("found"),
                done["next"].alias("next")))
    none = F.array().cast("array<string>")
    start = F.struct(F.lit("").alias("text"), none.alias("found"), F.lit(0).alias("next"))
    groups = F.aggregate(F.sequence(F.lit(0), F.floor(F.length(run) / 5).cast("int")), start, group)
    valid = passes_luhn(run)
    whole = F.struct(F.when(valid, "[CARD]").otherwise(run).alias("text"), F.when(valid, F.array(run)).otherwise(none).alias("found"))
    return F.when(run.rlike("[ -]"), F.struct(groups["text"].alias("text"), groups["found"].alias("found"))).otherwise(whole)


def find_private(kind: str, c: Column) -> Column:
    """The matches of one kind in a text, in order; null or empty where there are none."""
    found = F.regexp_extract_all(c, F.lit(PRIVATE_PATTERNS[kind]), F.lit(0))
    if kind in _SIGNS:
        return F.when(F.contains(c, F.lit(_SIGNS[kind])), found)
    return F.flatten(F.transform(found, lambda run: _checked_cards(run)["found"])) if kind == "CARD" else found


def mask_one_kind(kind: str, c: Column) -> Column:
    """The text with every match of one kind replaced by the kind in brackets."""
    pattern = PRIVATE_PATTERNS[kind]
    if kind != "CARD":
        masked = F.regexp_replace(c, pattern, f"[{kind}]")
        return F.when(F.contains(c, F.lit(_SIGNS[kind])), masked).otherwise(c) if kind in _SIGNS else masked
    runs = F.transform(F.regexp_extract_all(c, F.lit(pattern), F.lit(0)), lambda run: _checked_cards(run)["text"])
    return F.when(c.rlike(pattern), F.array_join(F.flatten(F.zip_with(F.split(c, pattern, -1), runs, lambda before, run: F.array(before, run))), "")).otherwise(c)


def mask_private(c: Column | str) -> Column:
    """The text with mail addresses, phone and card numbers, IP addresses and
    keys masked; null stays null. Masking again changes nothing."""
    c = F.col(c) if isinstance(c, str) else c
    for kind in PRIVATE_PATTERNS:
        c = _once(c, partial(mask_one_kind, kind))
    return c


def secret_digest() -> Callable[[Column], Column]:
    """A digest under a new random key, which tells values apart without
    telling what they are. The key is kept in memory only and never shown in a
    plan, so nobody can look up a value's digest once the run is over."""
    key = secrets.token_bytes(32)

    @F.pandas_udf("binary")
    def digest(values: pd.Series) -> pd.Series:
        return values.map(lambda v: hashlib.blake2b(v.encode(), key=key, digest_size=16).digest())
    return digest
