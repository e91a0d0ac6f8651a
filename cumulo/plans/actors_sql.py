"""DuckDB statements stating what the actor jobs return, computed directly from the credits.

They expand every actor into one row per snapshot year and use correlated
lookups, which is fine for checking results on small tables and independent
of the segment and incremental logic of the Spark jobs.  Tables are read from
views named like the inputs.
"""

_CLASS = """CASE WHEN count(rating) = 0 THEN NULL
         WHEN sum(rating) > 8 * count(rating) THEN 'star'
         WHEN sum(rating) > 7 * count(rating) THEN 'good'
         WHEN sum(rating) > 6 * count(rating) THEN 'average'
         ELSE 'bad' END"""


def _states(end_year: int) -> str:
    """CTEs ``yr`` (per actor-year class) and ``states`` (class and activity per snapshot year)."""
    return f"""
yr AS (
    SELECT actor, actorid, year, {_CLASS} AS cls
    FROM actor_films GROUP BY actor, actorid, year),
spine AS (
    SELECT actor, actorid, unnest(range(min(year), {end_year} + 1)) AS current_year
    FROM actor_films WHERE year <= {end_year} GROUP BY actor, actorid),
states AS (
    SELECT s.actor, s.actorid, s.current_year::INTEGER AS current_year,
           last_value(y.cls IGNORE NULLS) OVER (
               PARTITION BY s.actor, s.actorid ORDER BY s.current_year
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS quality_class,
           y.year IS NOT NULL AS is_active
    FROM spine s LEFT JOIN yr y
      ON y.actor = s.actor AND y.actorid = s.actorid AND y.year = s.current_year)"""


def _snapshots(end_year: int, where: str = "TRUE") -> str:
    return f"""
WITH {_states(end_year)}
SELECT st.actor, st.actorid, st.current_year,
       (SELECT list({{'film_name': f.film, 'votes': f.votes, 'rating': f.rating, 'filmid': f.filmid}}
                    ORDER BY f.year, f.filmid, f.film, f.votes, f.rating)
        FROM actor_films f
        WHERE f.actor = st.actor AND f.actorid = st.actorid AND f.year <= st.current_year) AS films,
       st.quality_class, st.is_active
FROM states st WHERE {where}"""


def _history(end_year: int, with_streak: bool = True) -> str:
    streak = ", sid::INTEGER AS streak_identifier" if with_streak else ""
    return f"""
WITH {_states(end_year)},
flagged AS (
    SELECT *, CASE WHEN lag(current_year) OVER w IS NULL
                     OR lag(current_year) OVER w <> current_year - 1
                     OR lag(quality_class) OVER w IS DISTINCT FROM quality_class
                     OR lag(is_active) OVER w IS DISTINCT FROM is_active
                   THEN 1 ELSE 0 END AS chg
    FROM states WINDOW w AS (PARTITION BY actor, actorid ORDER BY current_year)),
numbered AS (
    SELECT *, sum(chg) OVER (PARTITION BY actor, actorid ORDER BY current_year
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM flagged)
SELECT actor, actorid, first(quality_class) AS quality_class, first(is_active) AS is_active,
       min(current_year)::INTEGER AS start_film_year, max(current_year)::INTEGER AS end_film_year,
       {end_year}::INTEGER AS current_year{streak}
FROM numbered GROUP BY actor, actorid, sid"""


def actor_snapshot_sql(year: int) -> str:
    """The snapshot of one year, one row per actor credited in or before it."""
    return _snapshots(year, f"st.current_year = {year}")


ACTOR_YEAR_ROLLUP_SQL = f"""
SELECT actor, actorid, year::INTEGER AS year, count(*)::BIGINT AS film_count,
       count(rating)::BIGINT AS rated_count, avg(rating)::DOUBLE AS avg_rating,
       {_CLASS} AS quality_class,
       list({{'film_name': film, 'votes': votes, 'rating': rating, 'filmid': filmid}}
            ORDER BY filmid, film, votes, rating) AS films
FROM actor_films GROUP BY actor, actorid, year"""

ACTOR_SNAPSHOTS_2021_SQL = _snapshots(2021)

ACTOR_SNAPSHOT_1978_SQL = _snapshots(1978, "st.current_year = 1978")

ACTOR_SNAPSHOT_2021_SQL = _snapshots(2021, "st.current_year = 2021")

ACTORS_HISTORY_2021_SQL = _history(2021)

ACTORS_HISTORY_1971_SQL = _history(1971, with_streak=False)

ACTORS_HISTORY_2021_NO_STREAK_SQL = _history(2021, with_streak=False)

ACTORS_HISTORY_BRANCHES_1971_SQL = f"""
WITH h AS ({_history(1971, with_streak=False)}),
k70 AS (SELECT DISTINCT actor, actorid FROM actor_films WHERE year <= 1970),
k71 AS (SELECT DISTINCT actor, actorid FROM actor_films WHERE year <= 1971)
SELECT h.actor, h.actorid, h.start_film_year, h.end_film_year,
       CASE WHEN h.end_film_year < 1970 THEN 'closed'
            WHEN h.end_film_year = 1970
                 AND EXISTS (SELECT 1 FROM k71 WHERE k71.actor = h.actor AND k71.actorid = h.actorid)
                 THEN 'changed_old'
            WHEN h.end_film_year = 1970 THEN 'carried'
            WHEN h.start_film_year <= 1970 THEN 'unchanged'
            WHEN EXISTS (SELECT 1 FROM k70 WHERE k70.actor = h.actor AND k70.actorid = h.actorid)
                 THEN 'changed_new'
            ELSE 'new' END AS branch
FROM h"""

QUALITY_CLASS_BY_YEAR_SQL = f"""
WITH {_states(2021)}
SELECT current_year, quality_class, count(*)::BIGINT AS actors,
       count(*) FILTER (WHERE is_active)::BIGINT AS active_actors
FROM states GROUP BY current_year, quality_class"""

ACTOR_CLASS_TRANSITIONS_SQL = f"""
WITH {_states(2021)},
pairs AS (
    SELECT lag(quality_class) OVER w AS from_class, quality_class AS to_class,
           lag(current_year) OVER w AS before_year
    FROM states WINDOW w AS (PARTITION BY actor, actorid ORDER BY current_year))
SELECT from_class, to_class, count(*)::BIGINT AS transitions
FROM pairs WHERE before_year IS NOT NULL GROUP BY from_class, to_class"""

ACTOR_LONGEST_STAR_STREAK_SQL = f"""
WITH {_states(2021)},
stars AS (
    SELECT actor, actorid, current_year,
           current_year - row_number() OVER (PARTITION BY actor, actorid ORDER BY current_year) AS grp
    FROM states WHERE quality_class = 'star'),
runs AS (
    SELECT actor, actorid, count(*) AS len, min(current_year) AS first_year
    FROM stars GROUP BY actor, actorid, grp),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY actor, actorid ORDER BY len DESC, first_year) AS rk
    FROM runs)
SELECT actor, actorid, len::INTEGER AS star_years, first_year::INTEGER AS first_year
FROM ranked WHERE rk = 1"""

ACTOR_CLASS_AS_OF_1995_SQL = f"""
SELECT actor, actorid, quality_class, is_active, start_film_year, end_film_year
FROM ({_history(2021)}) h
WHERE start_film_year <= 1995 AND end_film_year >= 1995"""

ACTOR_CAREER_SUMMARY_SQL = """
WITH films AS (
    SELECT actor, actorid, filmid, max(votes) AS votes FROM actor_films GROUP BY actor, actorid, filmid)
SELECT a.actor, a.actorid, min(a.year)::INTEGER AS first_year, max(a.year)::INTEGER AS last_year,
       count(DISTINCT a.year)::INTEGER AS active_years, count(*)::BIGINT AS credits,
       count(DISTINCT a.filmid)::BIGINT AS distinct_films,
       (SELECT sum(f.votes) FROM films f WHERE f.actor = a.actor AND f.actorid = a.actorid)::BIGINT
           AS total_votes
FROM actor_films a GROUP BY a.actor, a.actorid"""

ACTOR_CREDIT_REPEATS_SQL = """
SELECT actor, actorid, filmid, year::INTEGER AS year, count(*)::BIGINT AS copies,
       count(DISTINCT (film, votes, rating, film IS NULL, votes IS NULL, rating IS NULL)) = 1 AS identical
FROM actor_films GROUP BY actor, actorid, filmid, year HAVING count(*) > 1"""

ACTORID_NAME_VARIANTS_SQL = """
SELECT actorid, list(DISTINCT actor ORDER BY actor) AS spellings, count(*)::BIGINT AS rows
FROM actor_films GROUP BY actorid HAVING count(DISTINCT actor) >= 2"""

CONFORM_ACTOR_FILMS_SQL = """
SELECT actor, actorid, film, year, votes, rating, filmid FROM actor_films"""
