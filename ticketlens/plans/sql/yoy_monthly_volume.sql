-- yoy_monthly_volume: DuckDB statement of what the job returns, used as a test.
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
), m AS (
  SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, prioridade, count(numero) AS incidents
  FROM e WHERE elig AND ts IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.year, a.month, a.prioridade, a.incidents, CAST(coalesce(b.incidents, 0) AS BIGINT) AS prev_year_incidents,
  CASE WHEN coalesce(b.incidents, 0) > 0 THEN CAST(round(CAST(CAST((a.incidents - b.incidents) / b.incidents * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS change_pct
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month AND b.prioridade = a.prioridade
