-- seasonality_pivot: DuckDB statement of what the job returns, used as a test.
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
SELECT hr AS hora_dia, CAST(count(numero) FILTER (WHERE dow = 1) AS BIGINT) AS sun, CAST(count(numero) FILTER (WHERE dow = 2) AS BIGINT) AS mon, CAST(count(numero) FILTER (WHERE dow = 3) AS BIGINT) AS tue, CAST(count(numero) FILTER (WHERE dow = 4) AS BIGINT) AS wed, CAST(count(numero) FILTER (WHERE dow = 5) AS BIGINT) AS thu, CAST(count(numero) FILTER (WHERE dow = 6) AS BIGINT) AS fri, CAST(count(numero) FILTER (WHERE dow = 7) AS BIGINT) AS sat FROM e WHERE elig AND ts IS NOT NULL GROUP BY 1
