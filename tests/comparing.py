"""Comparing results in tests."""


def rows(df):
    """Rows of a DataFrame as a sorted list of tuples (a multiset)."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))
