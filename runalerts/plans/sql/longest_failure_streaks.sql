-- DuckDB statement of what longest_failure_streaks returns over the tables of one data folder.
WITH f AS (
    SELECT name, completed_time, query_id, state, CASE WHEN state <> 'SUCCEEDED' THEN 1 ELSE 0 END AS fail
    FROM (SELECT DISTINCT * FROM task_runs)
    WHERE completed_time IS NOT NULL
      AND state IN ('SUCCEEDED', 'FAILED', 'FAILED_AND_AUTO_SUSPENDED', 'CANCELLED', 'SKIPPED')
),
g AS (
    SELECT name, fail,
           sum(1 - fail) OVER (PARTITION BY name ORDER BY completed_time, query_id NULLS LAST, state
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
    FROM f
),
per_grp AS (SELECT name, grp, sum(fail) AS n FROM g GROUP BY name, grp),
tot AS (SELECT name, count(*) AS runs, sum(fail) AS failures, max(grp) AS last_grp FROM g GROUP BY name)
SELECT t.name, CAST(t.runs AS BIGINT) AS runs, CAST(t.failures AS BIGINT) AS failures,
       CAST((SELECT max(p.n) FROM per_grp p WHERE p.name = t.name) AS BIGINT) AS longest_streak,
       CAST((SELECT p.n FROM per_grp p WHERE p.name = t.name AND p.grp = t.last_grp) AS BIGINT) AS current_streak
FROM tot t
