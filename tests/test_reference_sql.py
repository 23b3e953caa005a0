"""Every job that carries a ``<JOB>_SQL`` constant must equal that DuckDB query.

Both run over the same Parquet tables: the sf0.01 tables and the small table
copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import partmart.plans as plans
from compare import assert_same, duck_query


def _cases():
    out = []
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"partmart.plans.{info.name}")
        for attr in sorted(vars(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(getattr(mod, attr), str):
                name = attr[:-4].lower()
                out.append(pytest.param(getattr(mod, name), getattr(mod, attr), id=name))
    return out


CASES = _cases()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_job_equals_reference_sql(spark, data_root, scale, job, sql):
    root = f"{data_root}/{scale}"
    cols, rows = duck_query(root, sql)
    assert_same(job(spark, root), cols, rows)
