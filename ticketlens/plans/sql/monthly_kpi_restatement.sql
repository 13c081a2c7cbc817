-- monthly_kpi_restatement: DuckDB statement of what the job returns, used as a test.
WITH extracts AS (
  SELECT * REPLACE (CAST(atualizado_em AS TIMESTAMP) AS atualizado_em, CAST(exportado_em AS TIMESTAMP) AS exportado_em)
  FROM exportacoes WHERE numero IS NOT NULL
), span AS (
  SELECT date_trunc('month', min(CAST(exportado_em AS TIMESTAMP))) AS first_month, max(CAST(exportado_em AS TIMESTAMP)) AS last_run FROM exportacoes
), cuts AS (
  SELECT m AS month_start, m + INTERVAL 1 MONTH AS cut_at, true AS is_first FROM (SELECT unnest(generate_series(first_month, last_run + INTERVAL 2 YEAR, INTERVAL 1 MONTH)) AS m FROM span)
  UNION ALL SELECT NULL, last_run, false FROM span
), rows_then AS (
  SELECT DISTINCT month_start, is_first, numero, prioridade, produto, categoria, subcategoria, grupo_designado, item_de_configuracao, aberto, resolvido, encerrado, duracao, codigo_de_fechamento, descricao_resumida, solucao, aberto_por, incidente_pai, status, entrou_para_kpi, kpi_violado, atualizado_em FROM cuts JOIN extracts ON exportado_em <= cut_at
), newest AS (
  SELECT * FROM rows_then QUALIFY atualizado_em = max(atualizado_em) OVER (PARTITION BY is_first, month_start, numero)
), state AS (
  SELECT *, CASE WHEN regexp_full_match(aberto, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(aberto, '%d/%m/%Y %H:%M:%S') END AS ts FROM newest QUALIFY count(*) OVER (PARTITION BY is_first, month_start, numero) = 1
), k AS (
  SELECT is_first, year(ts) AS year, month(ts) AS month, prioridade, COALESCE(duracao > CASE prioridade WHEN '3 - Média' THEN 43200 ELSE 14400 END, false) AS br
  FROM state, span WHERE COALESCE(status <> 'Sem Intervenção' AND incidente_pai IS NULL AND prioridade IN ('1 - Crítica', '2 - Alta', '3 - Média'), false) AND date_trunc('month', ts) >= first_month AND (NOT is_first OR date_trunc('month', ts) = month_start)
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, prioridade,
  count(*) FILTER (WHERE is_first) AS first_incidents, count(*) FILTER (WHERE is_first AND br) AS first_breaches,
  count(*) FILTER (WHERE NOT is_first) AS final_incidents, count(*) FILTER (WHERE NOT is_first AND br) AS final_breaches
FROM k GROUP BY ALL
