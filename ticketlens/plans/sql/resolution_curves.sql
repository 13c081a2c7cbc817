-- resolution_curves: DuckDB statement of what the job returns, used as a test.
WITH extracts AS (
  SELECT * REPLACE (CAST(atualizado_em AS TIMESTAMP) AS atualizado_em, CAST(exportado_em AS TIMESTAMP) AS exportado_em)
  FROM exportacoes
), r AS (SELECT numero, prioridade, produto, categoria, subcategoria, grupo_designado, item_de_configuracao, aberto, resolvido, encerrado, duracao, codigo_de_fechamento, descricao_resumida, solucao, aberto_por, incidente_pai, status, entrou_para_kpi, kpi_violado, CAST(NULL AS TIMESTAMP) AS atualizado_em FROM incidentes UNION ALL SELECT numero, prioridade, produto, categoria, subcategoria, grupo_designado, item_de_configuracao, aberto, resolvido, encerrado, duracao, codigo_de_fechamento, descricao_resumida, solucao, aberto_por, incidente_pai, status, entrou_para_kpi, kpi_violado, atualizado_em FROM extracts), m AS (
  SELECT numero, max(atualizado_em) AS t, bool_or(atualizado_em IS NOT NULL) AS has_t FROM r WHERE numero IS NOT NULL GROUP BY numero
), w AS (
  SELECT DISTINCT r.* FROM r JOIN m USING (numero)
  WHERE (m.has_t AND r.atualizado_em = m.t) OR (NOT m.has_t)
), ok AS (SELECT numero FROM w GROUP BY numero HAVING count(*) = 1), t AS (
  SELECT prioridade, duracao IS NOT NULL AS done,
    CASE WHEN duracao IS NOT NULL THEN duracao WHEN status IN ('Novo', 'Em Atendimento')
      THEN epoch((SELECT max(exportado_em) FROM extracts)) - epoch(CASE WHEN regexp_full_match(aberto, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(aberto, '%d/%m/%Y %H:%M:%S') END) END AS s
  FROM (SELECT w.* FROM w SEMI JOIN ok USING (numero))
), known AS (
  SELECT * FROM t WHERE s >= 0
), finishing AS (
  SELECT a.prioridade, a.s, count(*) FILTER (WHERE a.done) AS d,
    (SELECT count(*) FROM known b WHERE b.prioridade IS NOT DISTINCT FROM a.prioridade AND b.s >= a.s) AS n
  FROM known a GROUP BY a.prioridade, a.s
), p AS (
  SELECT DISTINCT prioridade, CAST(h AS INTEGER) AS hours FROM known, generate_series(1, 96) AS g(h)
)
SELECT p.prioridade, p.hours,
  (SELECT count(*) FROM known k WHERE k.prioridade IS NOT DISTINCT FROM p.prioridade AND k.s > p.hours * 3600) AS at_risk,
  COALESCE((SELECT product(1 - d / n) FROM finishing f WHERE f.prioridade IS NOT DISTINCT FROM p.prioridade AND f.d > 0 AND f.s <= p.hours * 3600), 1) AS unfinished_share
FROM p
