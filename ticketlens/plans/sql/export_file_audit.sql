-- export_file_audit: DuckDB statement of what the job returns, used as a test.
WITH extracts AS (
  SELECT * REPLACE (CAST(atualizado_em AS TIMESTAMP) AS atualizado_em, CAST(exportado_em AS TIMESTAMP) AS exportado_em)
  FROM exportacoes
), d AS (
  SELECT arquivo, count(*) AS dn FROM (SELECT DISTINCT * FROM extracts) GROUP BY arquivo
)
SELECT e.arquivo, count(*) AS rows, count(DISTINCT e.numero) AS tickets, count(*) - any_value(d.dn) AS repeated_rows,
  min(atualizado_em) AS first_change, max(atualizado_em) AS last_change, min(exportado_em) AS first_run,
  max(exportado_em) AS last_run
FROM extracts e JOIN d ON d.arquivo IS NOT DISTINCT FROM e.arquivo GROUP BY e.arquivo
