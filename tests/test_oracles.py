"""Queries compared with their DuckDB SQL over the same tables."""

from __future__ import annotations

import warnings

import pytest

from geoharmony.plans import feedback, labels, points, reports
from oracle import compare, duckdb_views


# Queries over the published map table or over the polygons that contain each school.
MAP_CASES = [
    (points.assign_constituency, points.ASSIGN_CONSTITUENCY_SQL),
    (points.unlocated_schools, points.UNLOCATED_SCHOOLS_SQL),
    (points.multi_constituency_schools, points.MULTI_CONSTITUENCY_SCHOOLS_SQL),
    (reports.constituency_school_counts, reports.CONSTITUENCY_SCHOOL_COUNTS_SQL),
    (reports.constituency_school_profile, reports.CONSTITUENCY_SCHOOL_PROFILE_SQL),
    (reports.schools_by_country_decile, reports.SCHOOLS_BY_COUNTRY_DECILE_SQL),
    (reports.check_orphan_constituency_codes, reports.CHECK_ORPHAN_CONSTITUENCY_CODES_SQL),
]


@pytest.fixture(scope="module")
def con(small_dir):
    return duckdb_views(small_dir)


@pytest.fixture(scope="module")
def map_con(spark, small_dir):
    con = duckdb_views(small_dir)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        con.register("published", points.schools_point(spark, small_dir).toArrow())
        con.register("matches", points.school_constituency_matches(spark, small_dir).toArrow())
    return con


@pytest.mark.parametrize("query, sql", MAP_CASES, ids=[q.__name__ for q, _ in MAP_CASES])
def test_map_query_matches_duckdb_sql(spark, small_dir, map_con, query, sql):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        compare(query(spark, small_dir), map_con, sql)
