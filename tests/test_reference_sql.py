"""Every query with a reference SQL statement returns the same rows as the
SQL run by DuckDB over the same tables: at the smallest scale and on the
odd tables (nulls, repeated rows, repeated keys)."""

import inspect
import os

import pytest

from shopstream.plans import ads, behavior, feeds, landing, logins, marketing, orders, shoppers, web
from tests.compare import assert_same_rows

MODULES = (behavior, web, marketing, ads, logins, orders, landing, shoppers, feeds)


def _queries_with_sql():
    out = []
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and hasattr(mod, name.upper() + "_SQL"):
                out.append(pytest.param(fn, getattr(mod, name.upper() + "_SQL"), id=name))
    return out


CASES = _queries_with_sql()


def test_every_module_query_is_covered():
    assert len(CASES) >= 51


@pytest.mark.parametrize("query,sql", CASES)
def test_smallest_scale(spark, data_root, query, sql):
    assert_same_rows(query(spark, os.path.join(data_root, "sf0.001")), sql, os.path.join(data_root, "sf0.001"))


@pytest.mark.parametrize("query,sql", CASES)
def test_odd_tables(spark, data_root, query, sql):
    odd = os.path.join(os.path.dirname(os.path.join(data_root, "")).rstrip("/"), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    assert_same_rows(query(spark, odd), sql, odd)
