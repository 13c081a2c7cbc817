-- field_changes: DuckDB statement of what the job returns, used as a test.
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
  SELECT numero, atualizado_em, prioridade, status, grupo_designado, categoria, incidente_pai, entrou_para_kpi, kpi_violado, lag(atualizado_em) OVER w AS prev_t, lag(prioridade) OVER w AS prev_prioridade, lag(status) OVER w AS prev_status, lag(grupo_designado) OVER w AS prev_grupo_designado, lag(categoria) OVER w AS prev_categoria, lag(incidente_pai) OVER w AS prev_incidente_pai, lag(entrou_para_kpi) OVER w AS prev_entrou_para_kpi, lag(kpi_violado) OVER w AS prev_kpi_violado
  FROM v WINDOW w AS (PARTITION BY numero ORDER BY atualizado_em)
)
SELECT numero, atualizado_em AS changed_at, 'prioridade' AS column_name, prev_prioridade AS old_value, prioridade AS new_value FROM l WHERE prev_t IS NOT NULL AND prev_prioridade IS DISTINCT FROM prioridade
UNION ALL
SELECT numero, atualizado_em AS changed_at, 'status' AS column_name, prev_status AS old_value, status AS new_value FROM l WHERE prev_t IS NOT NULL AND prev_status IS DISTINCT FROM status
UNION ALL
SELECT numero, atualizado_em AS changed_at, 'grupo_designado' AS column_name, prev_grupo_designado AS old_value, grupo_designado AS new_value FROM l WHERE prev_t IS NOT NULL AND prev_grupo_designado IS DISTINCT FROM grupo_designado
UNION ALL
SELECT numero, atualizado_em AS changed_at, 'categoria' AS column_name, prev_categoria AS old_value, categoria AS new_value FROM l WHERE prev_t IS NOT NULL AND prev_categoria IS DISTINCT FROM categoria
UNION ALL
SELECT numero, atualizado_em AS changed_at, 'incidente_pai' AS column_name, prev_incidente_pai AS old_value, incidente_pai AS new_value FROM l WHERE prev_t IS NOT NULL AND prev_incidente_pai IS DISTINCT FROM incidente_pai
UNION ALL
SELECT numero, atualizado_em AS changed_at, 'entrou_para_kpi' AS column_name, prev_entrou_para_kpi AS old_value, entrou_para_kpi AS new_value FROM l WHERE prev_t IS NOT NULL AND prev_entrou_para_kpi IS DISTINCT FROM entrou_para_kpi
UNION ALL
SELECT numero, atualizado_em AS changed_at, 'kpi_violado' AS column_name, prev_kpi_violado AS old_value, kpi_violado AS new_value FROM l WHERE prev_t IS NOT NULL AND prev_kpi_violado IS DISTINCT FROM kpi_violado
