"""Every query with reference SQL returns exactly what the SQL states, on the
sf0.01 tables and on the small table set with nulls and repeated keys."""

from __future__ import annotations

import os

import pytest

from quotesight.plans import archive, desk, enrichment, intake, publishing, sql, synthetic
from quotesight.streaming import jobs as streaming
from tests.reference_compare import compare, duckdb_over

_MODULES = (enrichment, desk, intake, archive, publishing, synthetic, streaming)


def _job(name):
    for module in _MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def _dirs():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        return []
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    for candidate in (os.path.join(root, "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


@pytest.mark.parametrize("data_dir", _dirs() or [None], ids=lambda d: os.path.basename(d) if d else "none")
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, data_dir, name):
    if data_dir is None:
        pytest.skip("TEST_DATA_DIR is not set")
    result = _job(name)(spark, data_dir)
    con = duckdb_over(data_dir)
    reference = con.sql(sql.reference_sql(name))
    columns = result.columns
    assert [c.lower() for c in reference.columns] == [c.lower() for c in columns]
    problems = compare(result.collect(), reference.fetchall())
    assert not problems, "\n".join(problems)
