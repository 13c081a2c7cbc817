-- duplicate_ids: DuckDB statement of what the job returns, used as a test.
SELECT numero, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM incidentes i2 WHERE i2.numero = i.numero)) AS distinct_rows
FROM incidentes i WHERE numero IS NOT NULL GROUP BY numero HAVING count(*) > 1
