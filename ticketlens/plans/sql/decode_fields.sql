-- decode_fields: DuckDB statement of what the job returns, used as a test.
SELECT numero, prioridade, produto, categoria, subcategoria, grupo_designado, item_de_configuracao, aberto, resolvido, encerrado, duracao, codigo_de_fechamento, descricao_resumida, solucao, aberto_por, incidente_pai, status, entrou_para_kpi, kpi_violado, CASE WHEN regexp_full_match(resolvido, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(resolvido, '%d/%m/%Y %H:%M:%S') IS NOT NULL THEN try_strptime(resolvido, '%d/%m/%Y %H:%M:%S') END AS resolvido_ts, CASE WHEN regexp_full_match(encerrado, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(encerrado, '%d/%m/%Y %H:%M:%S') IS NOT NULL THEN try_strptime(encerrado, '%d/%m/%Y %H:%M:%S') END AS encerrado_ts,
  CASE entrou_para_kpi WHEN 'SIM' THEN true WHEN 'NAO' THEN false END AS entrou_para_kpi_flag,
  CASE kpi_violado WHEN 'SIM' THEN true WHEN 'NAO' THEN false END AS kpi_violado_flag
FROM incidentes
