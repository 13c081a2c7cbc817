-- breach_owner_at_limit: DuckDB statement of what the job returns, used as a test.
WITH extracts AS (
  SELECT * REPLACE (CAST(atualizado_em AS TIMESTAMP) AS atualizado_em, CAST(exportado_em AS TIMESTAMP) AS exportado_em)
  FROM exportacoes
), d AS (
  SELECT DISTINCT numero, prioridade, produto, categoria, subcategoria, grupo_designado, item_de_configuracao, aberto, resolvido, encerrado, duracao, codigo_de_fechamento, descricao_resumida, solucao, aberto_por, incidente_pai, status, entrou_para_kpi, kpi_violado, atualizado_em FROM extracts WHERE numero IS NOT NULL
), clash AS (
  SELECT numero, atualizado_em FROM d GROUP BY numero, atualizado_em HAVING count(*) > 1
), v AS (
  SELECT d.* FROM d ANTI JOIN clash USING (numero, atualizado_em)
), last_version AS (
  SELECT *, CASE WHEN regexp_full_match(aberto, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(aberto, '%d/%m/%Y %H:%M:%S') END AS ts, CASE prioridade WHEN '3 - Média' THEN 43200 ELSE 14400 END AS limit_s FROM v QUALIFY row_number() OVER (PARTITION BY numero ORDER BY atualizado_em DESC) = 1
), b AS (
  SELECT numero, prioridade, ts + to_seconds(limit_s) AS limit_at, grupo_designado AS final_owner FROM last_version
  WHERE COALESCE(status <> 'Sem Intervenção' AND incidente_pai IS NULL AND prioridade IN ('1 - Crítica', '2 - Alta', '3 - Média'), false) AND duracao > limit_s AND ts IS NOT NULL
)
SELECT b.numero, b.prioridade, b.limit_at,
  (SELECT v.grupo_designado FROM v WHERE v.numero = b.numero AND v.atualizado_em <= b.limit_at ORDER BY v.atualizado_em DESC LIMIT 1) AS owner_at_limit,
  b.final_owner
FROM b
