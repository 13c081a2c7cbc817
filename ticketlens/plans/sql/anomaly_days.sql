-- anomaly_days: DuckDB statement of what the job returns, used as a test.
WITH parsed AS (
  SELECT *, CAST(CASE WHEN regexp_full_match(aberto, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(aberto, '%d/%m/%Y %H:%M:%S') END AS DATE) AS d,
    COALESCE(status <> 'Sem Intervenção' AND incidente_pai IS NULL
             AND prioridade IN ('1 - Crítica', '2 - Alta', '3 - Média'), false) AS elig
  FROM incidentes
), c AS (SELECT d AS day, count(numero) AS incidents FROM parsed WHERE elig AND d IS NOT NULL GROUP BY 1),
s AS (
  SELECT CAST(g.day AS DATE) AS day, CAST(coalesce(c.incidents, 0) AS BIGINT) AS incidents
  FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM c) g
  LEFT JOIN c ON c.day = CAST(g.day AS DATE)
), b AS (
  SELECT day, incidents, row_number() OVER w0 AS pos,
    avg(incidents) OVER w AS baseline_mean, stddev_pop(incidents) OVER w AS baseline_std
  FROM s WINDOW w0 AS (ORDER BY day), w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
), z AS (
  SELECT day, incidents, baseline_mean, baseline_std,
    CASE WHEN baseline_std <> 0 THEN (incidents - baseline_mean) / baseline_std END AS z_score
  FROM b WHERE pos > 28
)
SELECT * FROM z WHERE z_score > 3
