-- child_incidents_per_parent: DuckDB statement of what the job returns, used as a test.
SELECT incidente_pai AS parent_id, count(*) AS child_rows, count(DISTINCT numero) AS children,
  EXISTS (SELECT 1 FROM incidentes k WHERE k.numero = p.incidente_pai) AS parent_found
FROM incidentes p WHERE incidente_pai IS NOT NULL AND incidente_pai <> '' GROUP BY incidente_pai
