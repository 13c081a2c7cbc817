-- quarantine_invalid_rows: DuckDB statement of what the job returns, used as a test.
WITH clash AS (
  SELECT numero FROM (SELECT DISTINCT numero, prioridade, produto, categoria, subcategoria, grupo_designado, item_de_configuracao, aberto, resolvido, encerrado, duracao, codigo_de_fechamento, descricao_resumida, solucao, aberto_por, incidente_pai, status, entrou_para_kpi, kpi_violado FROM incidentes WHERE numero IS NOT NULL) GROUP BY numero HAVING count(*) > 1
), t AS (
  SELECT i.*, list_sort(list_distinct(list_filter([CASE WHEN numero IS NULL THEN 'required:numero' END, CASE WHEN prioridade IS NULL THEN 'required:prioridade' END, CASE WHEN grupo_designado IS NULL THEN 'required:grupo_designado' END, CASE WHEN aberto IS NULL THEN 'required:aberto' END, CASE WHEN encerrado IS NULL THEN 'required:encerrado' END, CASE WHEN duracao IS NULL THEN 'required:duracao' END, CASE WHEN descricao_resumida IS NULL THEN 'required:descricao_resumida' END, CASE WHEN aberto_por IS NULL THEN 'required:aberto_por' END, CASE WHEN status IS NULL THEN 'required:status' END, CASE WHEN entrou_para_kpi IS NULL THEN 'required:entrou_para_kpi' END, CASE WHEN kpi_violado IS NULL THEN 'required:kpi_violado' END, CASE WHEN (numero IS NOT NULL AND NOT regexp_full_match(numero, 'INC[0-9]{7}')) THEN 'format:numero' END, CASE WHEN (incidente_pai IS NOT NULL AND NOT regexp_full_match(incidente_pai, 'INC[0-9]{7}')) THEN 'format:incidente_pai' END, CASE WHEN (prioridade IS NOT NULL AND prioridade NOT IN ('1 - Crítica', '2 - Alta', '3 - Média', '4 - Baixa', '5 - Muito Baixa')) THEN 'values:prioridade' END, CASE WHEN (status IS NOT NULL AND status NOT IN ('Aguardando Problema', 'Encerrado', 'Encerrado Automaticamente', 'Sem Intervenção')) THEN 'values:status' END, CASE WHEN (aberto_por IS NOT NULL AND aberto_por NOT IN ('Manual', 'Monitoramento')) THEN 'values:aberto_por' END, CASE WHEN (solucao IS NOT NULL AND solucao NOT IN ('Contorno', 'Definitiva', '')) THEN 'values:solucao' END, CASE WHEN (entrou_para_kpi IS NOT NULL AND entrou_para_kpi NOT IN ('SIM', 'NAO')) THEN 'values:entrou_para_kpi' END, CASE WHEN (kpi_violado IS NOT NULL AND kpi_violado NOT IN ('SIM', 'NAO')) THEN 'values:kpi_violado' END, CASE WHEN (aberto IS NOT NULL AND NOT (regexp_full_match(aberto, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(aberto, '%d/%m/%Y %H:%M:%S') IS NOT NULL)) THEN 'datetime:aberto' END, CASE WHEN (resolvido IS NOT NULL AND NOT (regexp_full_match(resolvido, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(resolvido, '%d/%m/%Y %H:%M:%S') IS NOT NULL)) THEN 'datetime:resolvido' END, CASE WHEN (encerrado IS NOT NULL AND NOT (regexp_full_match(encerrado, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(encerrado, '%d/%m/%Y %H:%M:%S') IS NOT NULL)) THEN 'datetime:encerrado' END, CASE WHEN duracao < 0 THEN 'range:duracao' END, CASE WHEN (subcategoria IS NOT NULL AND categoria IS NULL) THEN 'dependency:subcategoria' END,
      CASE WHEN i.numero IN (SELECT numero FROM clash) THEN 'conflict:numero' END], lambda x: x IS NOT NULL))) AS reasons
  FROM incidentes i
)
SELECT numero, prioridade, produto, categoria, subcategoria, grupo_designado, item_de_configuracao, aberto, resolvido, encerrado, duracao, codigo_de_fechamento, descricao_resumida, solucao, aberto_por, incidente_pai, status, entrou_para_kpi, kpi_violado, reasons FROM t WHERE len(reasons) > 0
