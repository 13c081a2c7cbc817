-- backlog_age_buckets: DuckDB statement of what the job returns, used as a test.
WITH extracts AS (
  SELECT * REPLACE (CAST(atualizado_em AS TIMESTAMP) AS atualizado_em, CAST(exportado_em AS TIMESTAMP) AS exportado_em)
  FROM exportacoes
), d AS (
  SELECT DISTINCT numero, prioridade, produto, categoria, subcategoria, grupo_designado, item_de_configuracao, aberto, resolvido, encerrado, duracao, codigo_de_fechamento, descricao_resumida, solucao, aberto_por, incidente_pai, status, entrou_para_kpi, kpi_violado, atualizado_em FROM extracts WHERE numero IS NOT NULL
), clash AS (
  SELECT numero, atualizado_em FROM d GROUP BY numero, atualizado_em HAVING count(*) > 1
), v AS (
  SELECT d.* FROM d ANTI JOIN clash USING (numero, atualizado_em)
), spans AS (
  SELECT prioridade, status, CASE WHEN regexp_full_match(aberto, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(aberto, '%d/%m/%Y %H:%M:%S') END AS ts, atualizado_em AS since, lead(atualizado_em) OVER (PARTITION BY numero ORDER BY atualizado_em) AS until FROM v
), days AS (
  SELECT CAST(unnest(generate_series(min(CAST(exportado_em AS DATE)), max(CAST(exportado_em AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM extracts
), aged AS (
  SELECT day, prioridade, epoch(CAST(day + 1 AS TIMESTAMP)) - epoch(ts) AS age
  FROM days JOIN spans ON since < CAST(day + 1 AS TIMESTAMP) AND (until IS NULL OR until >= CAST(day + 1 AS TIMESTAMP))
  WHERE status IN ('Novo', 'Em Atendimento', 'Resolvido')
)
SELECT day, CASE WHEN age IS NULL THEN NULL WHEN age < 14400 THEN 'under 4 h' WHEN age < 86400 THEN 'under 1 day' WHEN age < 604800 THEN 'under 1 week' ELSE 'older' END AS age_bucket,
  prioridade, count(*) AS tickets
FROM aged GROUP BY ALL
