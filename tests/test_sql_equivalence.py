"""Every query that has a SQL statement of its result returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from comparing import assert_same_rows, duck
from ordertally.plans import dashboard, reports, trends

CASES = [
    (module, name[: -len("_SQL")].lower())
    for module in (reports, trends, dashboard)
    for name in sorted(dir(module))
    if name.endswith("_SQL")
]


@pytest.mark.parametrize("module,query", CASES, ids=[q for _, q in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, module, query, folder):
    data_dir = str(data_root / folder)
    got = getattr(module, query)(spark, data_dir).toPandas()
    expected = duck(data_dir).execute(getattr(module, query.upper() + "_SQL")).df()
    assert_same_rows(got, expected)
