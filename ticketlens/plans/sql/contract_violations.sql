-- contract_violations: DuckDB statement of what the job returns, used as a test.
SELECT 'required' AS rule, 'numero' AS column_name, CAST(count(*) FILTER (WHERE numero IS NULL) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'required' AS rule, 'prioridade' AS column_name, CAST(count(*) FILTER (WHERE prioridade IS NULL) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'required' AS rule, 'grupo_designado' AS column_name, CAST(count(*) FILTER (WHERE grupo_designado IS NULL) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'required' AS rule, 'aberto' AS column_name, CAST(count(*) FILTER (WHERE aberto IS NULL) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'required' AS rule, 'encerrado' AS column_name, CAST(count(*) FILTER (WHERE encerrado IS NULL) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'required' AS rule, 'duracao' AS column_name, CAST(count(*) FILTER (WHERE duracao IS NULL) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'required' AS rule, 'descricao_resumida' AS column_name, CAST(count(*) FILTER (WHERE descricao_resumida IS NULL) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'required' AS rule, 'aberto_por' AS column_name, CAST(count(*) FILTER (WHERE aberto_por IS NULL) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'required' AS rule, 'status' AS column_name, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'required' AS rule, 'entrou_para_kpi' AS column_name, CAST(count(*) FILTER (WHERE entrou_para_kpi IS NULL) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'required' AS rule, 'kpi_violado' AS column_name, CAST(count(*) FILTER (WHERE kpi_violado IS NULL) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'format' AS rule, 'numero' AS column_name, CAST(count(*) FILTER (WHERE (numero IS NOT NULL AND NOT regexp_full_match(numero, 'INC[0-9]{7}'))) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'format' AS rule, 'incidente_pai' AS column_name, CAST(count(*) FILTER (WHERE (incidente_pai IS NOT NULL AND NOT regexp_full_match(incidente_pai, 'INC[0-9]{7}'))) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'values' AS rule, 'prioridade' AS column_name, CAST(count(*) FILTER (WHERE (prioridade IS NOT NULL AND prioridade NOT IN ('1 - Crítica', '2 - Alta', '3 - Média', '4 - Baixa', '5 - Muito Baixa'))) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'values' AS rule, 'status' AS column_name, CAST(count(*) FILTER (WHERE (status IS NOT NULL AND status NOT IN ('Aguardando Problema', 'Encerrado', 'Encerrado Automaticamente', 'Sem Intervenção'))) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'values' AS rule, 'aberto_por' AS column_name, CAST(count(*) FILTER (WHERE (aberto_por IS NOT NULL AND aberto_por NOT IN ('Manual', 'Monitoramento'))) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'values' AS rule, 'solucao' AS column_name, CAST(count(*) FILTER (WHERE (solucao IS NOT NULL AND solucao NOT IN ('Contorno', 'Definitiva', ''))) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'values' AS rule, 'entrou_para_kpi' AS column_name, CAST(count(*) FILTER (WHERE (entrou_para_kpi IS NOT NULL AND entrou_para_kpi NOT IN ('SIM', 'NAO'))) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'values' AS rule, 'kpi_violado' AS column_name, CAST(count(*) FILTER (WHERE (kpi_violado IS NOT NULL AND kpi_violado NOT IN ('SIM', 'NAO'))) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'datetime' AS rule, 'aberto' AS column_name, CAST(count(*) FILTER (WHERE (aberto IS NOT NULL AND NOT (regexp_full_match(aberto, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(aberto, '%d/%m/%Y %H:%M:%S') IS NOT NULL))) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'datetime' AS rule, 'resolvido' AS column_name, CAST(count(*) FILTER (WHERE (resolvido IS NOT NULL AND NOT (regexp_full_match(resolvido, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(resolvido, '%d/%m/%Y %H:%M:%S') IS NOT NULL))) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'datetime' AS rule, 'encerrado' AS column_name, CAST(count(*) FILTER (WHERE (encerrado IS NOT NULL AND NOT (regexp_full_match(encerrado, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(encerrado, '%d/%m/%Y %H:%M:%S') IS NOT NULL))) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'range' AS rule, 'duracao' AS column_name, CAST(count(*) FILTER (WHERE duracao < 0) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'dependency' AS rule, 'subcategoria' AS column_name, CAST(count(*) FILTER (WHERE (subcategoria IS NOT NULL AND categoria IS NULL)) AS BIGINT) AS violations FROM incidentes
UNION ALL
SELECT 'unique', 'numero', CAST(count(numero) - count(DISTINCT numero) AS BIGINT) FROM incidentes
