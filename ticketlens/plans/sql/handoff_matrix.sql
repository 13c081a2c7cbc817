-- handoff_matrix: DuckDB statement of what the job returns, used as a test.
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
  SELECT numero, grupo_designado,
    last_value(grupo_designado IGNORE NULLS) OVER (PARTITION BY numero ORDER BY atualizado_em
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_g
  FROM v
)
SELECT prev_g AS from_group, grupo_designado AS to_group, count(*) AS handoffs, count(DISTINCT numero) AS tickets
FROM l WHERE grupo_designado IS NOT NULL AND prev_g IS NOT NULL AND grupo_designado <> prev_g GROUP BY 1, 2
