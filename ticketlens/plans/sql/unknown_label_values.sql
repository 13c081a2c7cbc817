-- unknown_label_values: DuckDB statement of what the job returns, used as a test.
SELECT 'prioridade' AS column_name, prioridade AS value, count(*) AS rows FROM incidentes WHERE prioridade IS NOT NULL AND prioridade NOT IN ('1 - Crítica', '2 - Alta', '3 - Média', '4 - Baixa', '5 - Muito Baixa') GROUP BY 2 UNION ALL SELECT 'status' AS column_name, status AS value, count(*) AS rows FROM incidentes WHERE status IS NOT NULL AND status NOT IN ('Aguardando Problema', 'Encerrado', 'Encerrado Automaticamente', 'Sem Intervenção') GROUP BY 2 UNION ALL SELECT 'aberto_por' AS column_name, aberto_por AS value, count(*) AS rows FROM incidentes WHERE aberto_por IS NOT NULL AND aberto_por NOT IN ('Manual', 'Monitoramento') GROUP BY 2 UNION ALL SELECT 'solucao' AS column_name, solucao AS value, count(*) AS rows FROM incidentes WHERE solucao IS NOT NULL AND solucao NOT IN ('Contorno', 'Definitiva', '') GROUP BY 2 UNION ALL SELECT 'entrou_para_kpi' AS column_name, entrou_para_kpi AS value, count(*) AS rows FROM incidentes WHERE entrou_para_kpi IS NOT NULL AND entrou_para_kpi NOT IN ('SIM', 'NAO') GROUP BY 2 UNION ALL SELECT 'kpi_violado' AS column_name, kpi_violado AS value, count(*) AS rows FROM incidentes WHERE kpi_violado IS NOT NULL AND kpi_violado NOT IN ('SIM', 'NAO') GROUP BY 2
