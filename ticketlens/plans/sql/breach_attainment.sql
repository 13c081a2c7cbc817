-- breach_attainment: DuckDB statement of what the job returns, used as a test.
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
  SELECT CAST(year(ts) AS INTEGER) AS year, prioridade, CAST(count(*) FILTER (WHERE br) AS BIGINT) AS breaches
  FROM e WHERE elig AND prioridade IN ('2 - Alta', '3 - Média') AND ts IS NOT NULL GROUP BY 1, 2
)
SELECT c.year, c.prioridade, c.breaches, m.atingimento_pct AS attainment_pct
FROM c LEFT JOIN metas_kpi m ON m.medida = 'incidentes_ola_violado' AND m.prioridade = c.prioridade
  AND c.breaches >= m.minimo AND (m.maximo IS NULL OR c.breaches <= m.maximo)
