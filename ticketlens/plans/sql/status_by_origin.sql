-- status_by_origin: DuckDB statement of what the job returns, used as a test.
SELECT status, aberto_por, count(*) AS count FROM incidentes GROUP BY 1, 2
ORDER BY count DESC, status ASC NULLS FIRST, aberto_por ASC NULLS FIRST
