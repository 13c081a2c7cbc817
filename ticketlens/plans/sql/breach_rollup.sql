-- breach_rollup: DuckDB statement of what the job returns, used as a test.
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
), g AS (
  SELECT CAST(grouping(produto) + grouping(categoria) + grouping(prioridade) AS INTEGER) AS level,
    produto, categoria, prioridade, count(numero) AS incidents, CAST(count(*) FILTER (WHERE br) AS BIGINT) AS breaches
  FROM e WHERE elig GROUP BY ROLLUP (produto, categoria, prioridade)
), t AS (
  SELECT * FROM g WHERE level < 3
  UNION ALL
  SELECT 3, NULL, NULL, NULL, count(numero), CAST(count(*) FILTER (WHERE br) AS BIGINT) FROM e WHERE elig
)
SELECT *, CASE WHEN incidents > 0 THEN CAST(round(CAST(CAST(breaches / incidents * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS breach_pct FROM t
