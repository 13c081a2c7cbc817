-- as_of_state: DuckDB statement of what the job returns, used as a test.
WITH extracts AS (
  SELECT * REPLACE (CAST(atualizado_em AS TIMESTAMP) AS atualizado_em, CAST(exportado_em AS TIMESTAMP) AS exportado_em)
  FROM exportacoes
), r AS (SELECT numero, prioridade, produto, categoria, subcategoria, grupo_designado, item_de_configuracao, aberto, resolvido, encerrado, duracao, codigo_de_fechamento, descricao_resumida, solucao, aberto_por, incidente_pai, status, entrou_para_kpi, kpi_violado, atualizado_em FROM extracts WHERE exportado_em <= TIMESTAMP '2025-07-01 00:00:00'), m AS (
  SELECT numero, max(atualizado_em) AS t, bool_or(atualizado_em IS NOT NULL) AS has_t FROM r WHERE numero IS NOT NULL GROUP BY numero
), w AS (
  SELECT DISTINCT r.* FROM r JOIN m USING (numero)
  WHERE (m.has_t AND r.atualizado_em = m.t) OR (NOT m.has_t)
), ok AS (SELECT numero FROM w GROUP BY numero HAVING count(*) = 1)
SELECT w.* FROM w SEMI JOIN ok USING (numero)
