"""Every batch job returns the same rows as its brute-force DuckDB statement, on the small and the odd tables."""

from __future__ import annotations

import pytest

from moodscan.plans import batch, reference_sql
from tests.conftest import assert_same_rows, duck_rows

JOBS = sorted(
    name.lower() for name in dir(reference_sql) if name.isupper() and callable(getattr(batch, name.lower(), None))
)

# Results too rare for the small tables; the odd tables hold some.
RARE = {"copied_texts", "keyword_mood_alerts", "phrase_matches"}


def test_statements_cover_the_jobs():
    assert len(JOBS) >= 55


@pytest.mark.parametrize("job", JOBS)
def test_small_tables(spark, small_dir, job):
    result = getattr(batch, job)(spark, small_dir)
    cols, rows = duck_rows(small_dir, getattr(reference_sql, job.upper()))
    assert rows or job in RARE, "the reference statement found no rows"
    assert_same_rows(result, cols, rows)


@pytest.mark.parametrize("job", JOBS)
def test_odd_tables(spark, odd_dir, job):
    result = getattr(batch, job)(spark, odd_dir)
    cols, rows = duck_rows(odd_dir, getattr(reference_sql, job.upper()))
    assert_same_rows(result, cols, rows)
