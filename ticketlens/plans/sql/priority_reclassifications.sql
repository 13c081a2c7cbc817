-- priority_reclassifications: DuckDB statement of what the job returns, used as a test.
WITH extracts AS (
  SELECT * REPLACE (CAST(atualizado_em AS TIMESTAMP) AS atualizado_em, CAST(exportado_em AS TIMESTAMP) AS exportado_em)
  FROM exportacoes
), d AS (
  SELECT DISTINCT numero, prioridade, produto, categoria, subcategoria, grupo_designado, item_de_configuracao, aberto, resolvido, encerrado, duracao, codigo_de_fechamento, descricao_resumida, solucao, aberto_por, incidente_pai, status, entrou_para_kpi, kpi_violado, atualizado_em FROM extracts WHERE numero IS NOT NULL
), clash AS (
  SELECT numero, atualizado_em FROM d GROUP BY numero, atualizado_em HAVING count(*) > 1
), v AS (
  SELECT d.* FROM d ANTI JOIN clash USING (numero, atualizado_em)
)
, l AS (
  SELECT numero, prioridade, lag(prioridade) OVER w AS prev_p, lag(atualizado_em) OVER w AS prev_t
  FROM v WINDOW w AS (PARTITION BY numero ORDER BY atualizado_em)
)
SELECT prev_p AS from_priority, prioridade AS to_priority, count(*) AS changes, count(DISTINCT numero) AS tickets
FROM l WHERE prev_t IS NOT NULL AND prev_p IS DISTINCT FROM prioridade GROUP BY 1, 2
