"""Each named query against its reference SQL, run by DuckDB over the same tables.

Runs on the smallest scale, which has unmatched targets and missing
endpoints, and on the small copy with nulls, repeated rows and repeated keys.
"""

import pytest

from compare import data_dir, diff_results, duck
from panelwise.plans import queries
from panelwise.plans.reference_sql import reference_queries

SQL = reference_queries()
NAMES = sorted(n for n in SQL if hasattr(queries, n))


@pytest.fixture(scope="module")
def cons():
    return {}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, cons, scale, name):
    root = data_dir(scale)
    con = cons.setdefault(scale, duck(root))
    df = getattr(queries, name)(spark, root)
    rows = df.collect()
    res = con.execute(SQL[name])
    expected = res.fetchall()
    cols = [d[0] for d in res.description]
    msg = diff_results(rows, df.columns, expected, cols)
    assert msg is None, msg
