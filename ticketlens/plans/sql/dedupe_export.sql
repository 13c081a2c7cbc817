-- dedupe_export: DuckDB statement of what the job returns, used as a test.
SELECT DISTINCT * FROM incidentes
