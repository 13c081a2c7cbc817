-- orphan_parents: DuckDB statement of what the job returns, used as a test.
SELECT DISTINCT numero, incidente_pai,
  CASE WHEN incidente_pai = numero THEN 'self' ELSE 'missing' END AS problem
FROM incidentes p
WHERE incidente_pai IS NOT NULL AND incidente_pai <> ''
  AND (incidente_pai = numero OR NOT EXISTS (SELECT 1 FROM incidentes k WHERE k.numero = p.incidente_pai))
