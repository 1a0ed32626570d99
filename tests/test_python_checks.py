"""Jobs that DuckDB cannot state (NFKC and case folding, estimates, fuzzy
lookup) checked against plain-Python brute force on the same tables."""

import re

import pandas as pd
import pytest
from tablekeep.plans.intake import (approx_distinct_entries_per_group,
                                    display_name_normalization)


def py_key(e):
    if e is None:
        return None
    return e.strip().lower()


def py_group(e):
    k = py_key(e)
    if k is None or not 1 <= len(k) <= 254 or ":" not in k:
        return None
    return k.split(":", 1)[1]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_approx_distinct_within_five_percent(spark, root):
    rows = pd.read_parquet(f"{root}/intake_rows.parquet")
    rows["g"] = rows["entry"].map(py_group)
    rows["k"] = rows["entry"].map(py_key)
    exact = rows[rows["g"].notna() & (rows["g"] != "")].groupby("g")["k"].nunique().to_dict()
    got = {r.group_code: r.entries for r in approx_distinct_entries_per_group(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[g] - exact[g]) <= 0.05 * exact[g] for g in exact)


def py_time(s):
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?\+00:00", s or "") \
        or re.fullmatch(r"(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})()", s or "")
    if not m:
        return None
    try:
        return pd.Timestamp(f"{m.group(1)} {m.group(2)}.{(m.group(3) or '').ljust(6, '0')}")
    except ValueError:
        return None


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]
