-- column_profile: DuckDB statement of what the job returns, used as a test.
SELECT 'numero' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE numero IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE numero IS NOT NULL AND regexp_full_match(numero, '\s*')) AS BIGINT) AS blanks, count(DISTINCT numero) AS distinct_values FROM incidentes
UNION ALL
SELECT 'prioridade' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE prioridade IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE prioridade IS NOT NULL AND regexp_full_match(prioridade, '\s*')) AS BIGINT) AS blanks, count(DISTINCT prioridade) AS distinct_values FROM incidentes
UNION ALL
SELECT 'produto' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE produto IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE produto IS NOT NULL AND regexp_full_match(produto, '\s*')) AS BIGINT) AS blanks, count(DISTINCT produto) AS distinct_values FROM incidentes
UNION ALL
SELECT 'categoria' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE categoria IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE categoria IS NOT NULL AND regexp_full_match(categoria, '\s*')) AS BIGINT) AS blanks, count(DISTINCT categoria) AS distinct_values FROM incidentes
UNION ALL
SELECT 'subcategoria' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE subcategoria IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE subcategoria IS NOT NULL AND regexp_full_match(subcategoria, '\s*')) AS BIGINT) AS blanks, count(DISTINCT subcategoria) AS distinct_values FROM incidentes
UNION ALL
SELECT 'grupo_designado' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE grupo_designado IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE grupo_designado IS NOT NULL AND regexp_full_match(grupo_designado, '\s*')) AS BIGINT) AS blanks, count(DISTINCT grupo_designado) AS distinct_values FROM incidentes
UNION ALL
SELECT 'item_de_configuracao' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE item_de_configuracao IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE item_de_configuracao IS NOT NULL AND regexp_full_match(item_de_configuracao, '\s*')) AS BIGINT) AS blanks, count(DISTINCT item_de_configuracao) AS distinct_values FROM incidentes
UNION ALL
SELECT 'aberto' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE aberto IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE aberto IS NOT NULL AND regexp_full_match(aberto, '\s*')) AS BIGINT) AS blanks, count(DISTINCT aberto) AS distinct_values FROM incidentes
UNION ALL
SELECT 'resolvido' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE resolvido IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE resolvido IS NOT NULL AND regexp_full_match(resolvido, '\s*')) AS BIGINT) AS blanks, count(DISTINCT resolvido) AS distinct_values FROM incidentes
UNION ALL
SELECT 'encerrado' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE encerrado IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE encerrado IS NOT NULL AND regexp_full_match(encerrado, '\s*')) AS BIGINT) AS blanks, count(DISTINCT encerrado) AS distinct_values FROM incidentes
UNION ALL
SELECT 'duracao' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE duracao IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS blanks, count(DISTINCT duracao) AS distinct_values FROM incidentes
UNION ALL
SELECT 'codigo_de_fechamento' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE codigo_de_fechamento IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE codigo_de_fechamento IS NOT NULL AND regexp_full_match(codigo_de_fechamento, '\s*')) AS BIGINT) AS blanks, count(DISTINCT codigo_de_fechamento) AS distinct_values FROM incidentes
UNION ALL
SELECT 'descricao_resumida' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE descricao_resumida IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE descricao_resumida IS NOT NULL AND regexp_full_match(descricao_resumida, '\s*')) AS BIGINT) AS blanks, count(DISTINCT descricao_resumida) AS distinct_values FROM incidentes
UNION ALL
SELECT 'solucao' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE solucao IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE solucao IS NOT NULL AND regexp_full_match(solucao, '\s*')) AS BIGINT) AS blanks, count(DISTINCT solucao) AS distinct_values FROM incidentes
UNION ALL
SELECT 'aberto_por' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE aberto_por IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE aberto_por IS NOT NULL AND regexp_full_match(aberto_por, '\s*')) AS BIGINT) AS blanks, count(DISTINCT aberto_por) AS distinct_values FROM incidentes
UNION ALL
SELECT 'incidente_pai' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE incidente_pai IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE incidente_pai IS NOT NULL AND regexp_full_match(incidente_pai, '\s*')) AS BIGINT) AS blanks, count(DISTINCT incidente_pai) AS distinct_values FROM incidentes
UNION ALL
SELECT 'status' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE status IS NOT NULL AND regexp_full_match(status, '\s*')) AS BIGINT) AS blanks, count(DISTINCT status) AS distinct_values FROM incidentes
UNION ALL
SELECT 'entrou_para_kpi' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE entrou_para_kpi IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE entrou_para_kpi IS NOT NULL AND regexp_full_match(entrou_para_kpi, '\s*')) AS BIGINT) AS blanks, count(DISTINCT entrou_para_kpi) AS distinct_values FROM incidentes
UNION ALL
SELECT 'kpi_violado' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE kpi_violado IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE kpi_violado IS NOT NULL AND regexp_full_match(kpi_violado, '\s*')) AS BIGINT) AS blanks, count(DISTINCT kpi_violado) AS distinct_values FROM incidentes
