-- forecast_baseline: DuckDB statement of what the job returns, used as a test.
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(aberto, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(aberto, '%d/%m/%Y %H:%M:%S') END AS ts
  FROM incidentes
), enriched AS (
  SELECT *,
    CAST(ts AS DATE) AS d,
    CAST(dayofweek(ts) + 1 AS INTEGER) AS dow,
    CAST(hour(ts) AS INTEGER) AS hr,
    COALESCE(status <> 'Sem Intervenção' AND incidente_pai IS NULL
             AND prioridade IN ('1 - Crítica', '2 - Alta', '3 - Média'), false) AS elig
  FROM parsed
), e AS (
  SELECT *, elig AND COALESCE(duracao > CASE prioridade WHEN '3 - Média' THEN 43200 ELSE 14400 END, false) AS br
  FROM enriched
), c AS (
  SELECT d AS day, count(numero) AS incidents FROM e WHERE elig AND ts IS NOT NULL GROUP BY 1
), s AS (
  SELECT CAST(g.day AS DATE) AS day, CAST(coalesce(c.incidents, 0) AS BIGINT) AS incidents
  FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM c) g
  LEFT JOIN c ON c.day = CAST(g.day AS DATE)
)
SELECT *, abs(actual - forecast) AS abs_error FROM (
  SELECT day, incidents AS actual, lag(incidents, 7) OVER (ORDER BY day) AS forecast FROM s
) WHERE forecast IS NOT NULL
