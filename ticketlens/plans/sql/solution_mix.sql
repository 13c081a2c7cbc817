-- solution_mix: DuckDB statement of what the job returns, used as a test.
SELECT categoria, count(*) AS rows,
  CAST(count(*) FILTER (WHERE solucao = 'Contorno') AS BIGINT) AS workaround,
  CAST(count(*) FILTER (WHERE solucao = 'Definitiva') AS BIGINT) AS permanent,
  CAST(count(*) FILTER (WHERE solucao = '') AS BIGINT) AS blank,
  CAST(count(*) FILTER (WHERE solucao IS NULL) AS BIGINT) AS missing,
  CAST(count(*) FILTER (WHERE solucao NOT IN ('Contorno', 'Definitiva', '')) AS BIGINT) AS other
FROM incidentes GROUP BY 1
