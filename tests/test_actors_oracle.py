"""Actor jobs against direct DuckDB computations over the credits."""

import pytest

from cumulo.plans import actors as A
from cumulo.plans import actors_sql as S
from tests.oracle import assert_same

CASES = [
    (A.run_actor_year_rollup, S.ACTOR_YEAR_ROLLUP_SQL),
    (A.run_actors_yearly_load, S.ACTOR_SNAPSHOT_1978_SQL),
    (A.run_actors_backfill, S.ACTOR_SNAPSHOTS_2021_SQL),
    (A.run_actors_current_upsert, S.ACTOR_SNAPSHOT_2021_SQL),
    (A.run_actors_history_backfill, S.ACTORS_HISTORY_2021_SQL),
    (A.run_actors_history_increment, S.ACTORS_HISTORY_1971_SQL),
    (A.run_actors_history_branches, S.ACTORS_HISTORY_BRANCHES_1971_SQL),
    (A.run_quality_class_by_year, S.QUALITY_CLASS_BY_YEAR_SQL),
    (A.run_actor_class_transitions, S.ACTOR_CLASS_TRANSITIONS_SQL),
    (A.run_actor_longest_star_streak, S.ACTOR_LONGEST_STAR_STREAK_SQL),
    (A.run_actor_class_as_of, S.ACTOR_CLASS_AS_OF_1995_SQL),
    (A.run_actor_career_summary, S.ACTOR_CAREER_SUMMARY_SQL),
    (A.run_actor_credit_repeats, S.ACTOR_CREDIT_REPEATS_SQL),
    (A.run_actorid_name_variants, S.ACTORID_NAME_VARIANTS_SQL),
    (A.run_conform_actor_films, S.CONFORM_ACTOR_FILMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[:3] + CASES[4:], ids=[c[0].__name__ for c in CASES[:3] + CASES[4:]])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("year", [1970, 1995])
def test_yearly_load_on_other_years(spark, sf_dir, year):
    assert_same(A.run_actors_yearly_load(spark, sf_dir, year), sf_dir, S.actor_snapshot_sql(year))
