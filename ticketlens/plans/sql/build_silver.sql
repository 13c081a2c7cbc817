-- build_silver: DuckDB statement of what the job returns, used as a test.
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(aberto, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(aberto, '%d/%m/%Y %H:%M:%S') END AS aberto_ts
  FROM incidentes
), e AS (
  SELECT *,
    COALESCE(status <> 'Sem Intervenção' AND incidente_pai IS NULL
             AND prioridade IN ('1 - Crítica', '2 - Alta', '3 - Média'), false) AS valido_kpi
  FROM parsed
)
SELECT numero, prioridade, produto, categoria, subcategoria, grupo_designado, item_de_configuracao, aberto, resolvido, encerrado, duracao, codigo_de_fechamento, descricao_resumida, solucao, aberto_por, incidente_pai, status, entrou_para_kpi, kpi_violado, aberto_ts, CAST(aberto_ts AS DATE) AS data_abertura, CAST(month(aberto_ts) AS INTEGER) AS mes,
  CAST(dayofweek(aberto_ts) + 1 AS INTEGER) AS dia_semana, CAST(hour(aberto_ts) AS INTEGER) AS hora_dia,
  CASE WHEN dayofweek(aberto_ts) IN (0, 6) THEN 1 ELSE 0 END AS is_fim_semana, valido_kpi,
  valido_kpi AND COALESCE(duracao > CASE prioridade WHEN '3 - Média' THEN 43200 ELSE 14400 END, false) AS ola_violado
FROM e
