-- pareto_products: DuckDB statement of what the job returns, used as a test.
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
), p AS (SELECT produto, count(numero) AS incidents FROM e WHERE elig GROUP BY 1)
SELECT produto, incidents,
  CAST(row_number() OVER (ORDER BY incidents DESC, produto ASC NULLS FIRST) AS INTEGER) AS rank,
  CAST(sum(incidents) OVER (ORDER BY incidents DESC, produto ASC NULLS FIRST
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / nullif(sum(incidents) OVER (), 0) AS cumulative_share
FROM p
