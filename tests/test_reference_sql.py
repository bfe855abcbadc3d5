"""Every batch job against its reference SQL, run by DuckDB on the same tables."""

import pytest

from fleetpulse.plans import jobs
from fleetpulse.plans.reference_sql import reference_names, reference_sql
from tests.compare import duck, rows_of, same_rows
from tests.conftest import AS_OF, data_dir



@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, scale, name):
    folder = data_dir(scale)
    job = getattr(jobs, name)
    kwargs = {"as_of": AS_OF} if "as_of" in job.__code__.co_varnames else {}
    df = job(spark, folder, **kwargs)
    got = rows_of(df.collect())
    con = duck(folder)
    cursor = con.execute(reference_sql(name, AS_OF))
    columns = [d[0] for d in cursor.description]
    expected = rows_of(cursor.fetchall())
    assert list(df.columns) == columns
    problem = same_rows(got, expected)
    assert problem is None, problem
