-- build_forecast_features: DuckDB statement of what the job returns, used as a test.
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
  SELECT *, lead(volume_diario, 1) OVER (ORDER BY data_abertura ASC NULLS FIRST) AS target_volume_D_mais_1,
            lead(volume_diario, 7) OVER (ORDER BY data_abertura ASC NULLS FIRST) AS target_volume_D_mais_7
  FROM (
    SELECT d AS data_abertura, dow AS dia_semana, CAST(month(ts) AS INTEGER) AS mes,
      CASE WHEN dow IN (1, 7) THEN 1 ELSE 0 END AS is_fim_semana,
      count(numero) AS volume_diario, CAST(count(*) FILTER (WHERE br) AS BIGINT) AS total_ola_violado
    FROM e WHERE elig GROUP BY 1, 2, 3, 4
  )
) WHERE target_volume_D_mais_7 IS NOT NULL
