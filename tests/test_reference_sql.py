"""Every job that carries reference SQL must agree with DuckDB over the same tables.

Runs on the smallest scale and on the copy of the tables holding nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

from compare import same_rows
from conftest import duck

MODULES = [
    "featureflow.plans.text", "featureflow.plans.ads", "featureflow.plans.songs",
    "featureflow.plans.points", "featureflow.plans.ingest",
]
FUNCTION_FOR = {"SHIFT_LABELS_SQL": "shift_labels_job"}


def _cases():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for const in sorted(n for n in dir(mod) if n.endswith("_SQL") and not n.startswith("_")):
            fn = FUNCTION_FOR.get(const, const[:-4].lower())
            if hasattr(mod, fn):
                out.append(pytest.param(mod_name, fn, const, id=fn))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("mod_name,fn,const", _cases())
def test_job_matches_reference_sql(spark, tables, mod_name, fn, const):
    path, con = tables
    mod = importlib.import_module(mod_name)
    got = getattr(mod, fn)(spark, path).collect()
    want = con.execute(getattr(mod, const)).fetchall()
    ok, msg = same_rows(got, want)
    assert ok, msg
