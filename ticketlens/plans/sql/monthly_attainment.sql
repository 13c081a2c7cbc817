-- monthly_attainment: DuckDB statement of what the job returns, used as a test.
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
  SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, prioridade,
    count(numero) AS incidents, CAST(count(*) FILTER (WHERE br) AS BIGINT) AS breaches
  FROM e WHERE elig AND prioridade IN ('2 - Alta', '3 - Média') AND ts IS NOT NULL GROUP BY 1, 2, 3
), y AS (
  SELECT *, CAST(sum(incidents) OVER w AS BIGINT) AS ytd_incidents, CAST(sum(breaches) OVER w AS BIGINT) AS ytd_breaches
  FROM c WINDOW w AS (PARTITION BY year, prioridade ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT y.*, v.atingimento_pct AS volume_attainment_pct, b.atingimento_pct AS breach_attainment_pct
FROM y
LEFT JOIN metas_kpi v ON v.medida = 'volume_tratado' AND v.prioridade = y.prioridade
  AND y.ytd_incidents >= v.minimo AND (v.maximo IS NULL OR y.ytd_incidents <= v.maximo)
LEFT JOIN metas_kpi b ON b.medida = 'incidentes_ola_violado' AND b.prioridade = y.prioridade
  AND y.ytd_breaches >= b.minimo AND (b.maximo IS NULL OR y.ytd_breaches <= b.maximo)
