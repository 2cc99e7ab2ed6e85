-- DuckDB statement of what near_miss_mappings returns over the tables of one data folder.
WITH names AS (SELECT DISTINCT name FROM task_runs WHERE name IS NOT NULL),
m AS (SELECT c1, upper(trim(c1, ' ')) AS task_name FROM task_mapping_raw WHERE c1 IS NOT NULL)
SELECT m.c1, m.task_name, n.name AS run_name
FROM m JOIN names n
  ON upper(regexp_replace(n.name, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(m.c1, '^\s+|\s+$', '', 'g'))
WHERE NOT EXISTS (SELECT 1 FROM names x WHERE x.name = m.task_name)
