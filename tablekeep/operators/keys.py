"""The entry key model of staged rows.

An entry such as ``Kaden72989:Granite`` is keyed by its trimmed, lower-cased
text. A key is valid when it has 1 to 254 characters. Its group is the text
after the first ':' and its handle the text before it (the whole key when
there is no ':').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekeep.functions.text import normalize_key, trim_space

MAX_KEY_LEN = 254
SEP = ":"


def entry_key(entry: Column | str) -> Column:
    return normalize_key(entry)


def key_is_valid(key: Column, max_len: int = MAX_KEY_LEN) -> Column:
    """Non-null with 1 to max_len characters; never null."""
    return F.coalesce(F.length(key).between(1, max_len), F.lit(False))


def key_group(key: Column) -> Column:
    """Text after the first ':'; null without one."""
    pos = F.instr(key, SEP)
    return F.when(pos > 0, F.substr(key, pos + 1))


def key_handle(key: Column) -> Column:
    """Text before the first ':'; the whole key without one."""
    pos = F.instr(key, SEP)
    return F.when(pos > 0, key.substr(F.lit(1), pos - 1)).otherwise(key)


def with_key(df: DataFrame, entry_col: str = "entry", max_len: int = MAX_KEY_LEN) -> DataFrame:
    """Add _key, _valid, _group and _handle. _group is null for an invalid
    key or one without ':'."""
    key = entry_key(entry_col)
    return (df.withColumn("_key", key)
            .withColumn("_valid", key_is_valid(F.col("_key"), max_len))
            .withColumn("_group", F.when(F.col("_valid"), key_group(F.col("_key"))))
            .withColumn("_handle", key_handle(F.col("_key"))))


def has_group(df_group: Column) -> Column:
    """A non-empty group."""
    return F.coalesce(df_group != F.lit(""), F.lit(False))


# The predicates below test _key alone. A filter is pushed below the
# projection that computes _key, and the key's trimming and lower-casing are
# then repeated once per use; these refer to the key two or three
# times, where the same tests on _valid, _group and _handle refer to it
# about ten times.

def group_present(max_len: int = MAX_KEY_LEN) -> Column:
    """Same as ``_group IS NOT NULL``: a valid key holding ':'."""
    key = F.col("_key")
    return F.coalesce((F.instr(key, SEP) > 0) & (F.length(key) <= max_len), F.lit(False))


def group_nonempty(max_len: int = MAX_KEY_LEN) -> Column:
    """Same as has_group(_group): a valid key with text after its first ':'."""
    key = F.col("_key")
    pos = F.instr(key, SEP)
    return F.coalesce((pos > 0) & (pos < F.length(key)) & (F.length(key) <= max_len), F.lit(False))


def handle_starts_with(prefix: str) -> Column:
    """Same as _handle.startswith(prefix). The handle is the key up to its
    first ':', so a prefix without ':' starts the handle exactly when it
    starts the key, and a prefix with ':' never starts a handle."""
    if SEP in prefix:
        return F.when(F.col("_key").isNotNull(), F.lit(False))
    return F.col("_key").startswith(prefix)


def is_survivor(df: DataFrame | None = None, max_len: int = MAX_KEY_LEN) -> Column:
    """Valid key with ':' and a non-empty handle and group (needs with_key):
    the first ':' is neither the first nor the last character."""
    key = F.col("_key")
    pos = F.instr(key, SEP)
    return F.coalesce((pos > 1) & (pos < F.length(key)) & (F.length(key) <= max_len), F.lit(False))


def trimmed_entry_length(entry: Column | str) -> Column:
    return F.length(trim_space(entry))


def drop_key_columns(df: DataFrame) -> DataFrame:
    return df.drop("_key", "_valid", "_group", "_handle")
