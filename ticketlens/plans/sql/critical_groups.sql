-- critical_groups: DuckDB statement of what the job returns, used as a test.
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
)
SELECT * FROM (
  SELECT produto, categoria, prioridade, count(numero) AS total_incidentes,
    CAST(count(*) FILTER (WHERE br) AS BIGINT) AS violacoes_ola,
    CAST(round(CAST(CAST((count(*) FILTER (WHERE br)) / count(numero) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS taxa_falha_ola_perc
  FROM e WHERE elig AND prioridade IN ('2 - Alta', '3 - Média') GROUP BY 1, 2, 3
) WHERE total_incidentes > 30
ORDER BY taxa_falha_ola_perc DESC, produto ASC NULLS FIRST, categoria ASC NULLS FIRST, prioridade ASC NULLS FIRST
