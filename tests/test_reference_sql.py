"""Every job with a reference statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest

from oddsforge.jobs import analysis, bronze, gold
from oddsforge.plans import reference_sql

from .compare import as_counter, diff, duck
from .conftest import data_dir

JOBS = {**{n: getattr(m, n) for m in (gold, analysis, bronze) for n in dir(m) if not n.startswith("_")}}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_statement(spark, folder, name):
    path = data_dir(folder)
    df = JOBS[name](spark, path)
    con = duck(path)
    want_rel = con.execute(reference_sql.statement(name))
    want_cols = [d[0] for d in want_rel.description]
    want = as_counter(want_rel.fetchall())
    assert df.columns == want_cols
    got = as_counter(df.collect())
    assert got == want, diff(got, want)
