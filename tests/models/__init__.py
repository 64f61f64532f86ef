"""Brute-force reference implementations of the queries in plain Python.

They share no code with the library. Each takes the input tables as lists of dicts and returns
the expected rows as dicts, omitting non-deterministic columns.
"""

from tests.models import intake, lake, logs, payloads


def compute_expected_rows(query, tables):
    """Return the rows from the reference implementation with the same name as the query."""
    reference_module = next(
        module
        for module in (intake, lake, logs, payloads)
        if hasattr(module, query.__name__)
    )
    return getattr(reference_module, query.__name__)(tables)
