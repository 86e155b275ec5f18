"""Every report with oracle SQL against DuckDB over the same tables."""

import pytest

from stationlake.plans import models, reports
from tests import helpers

REPORTS = sorted(
    p.stem for p in helpers.SQL_DIR.glob("*.sql") if hasattr(reports, p.stem) and not hasattr(models, p.stem)
)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, scale, name):
    tables = helpers.tables_dir(scale) if scale != "odd" else helpers.odd_dir()
    df = getattr(reports, name)(spark, tables)
    helpers.assert_same(df, helpers.duck(tables), helpers.oracle_sql(name))
