-- stream_breach_alerts: DuckDB statement of what the job returns, used as a test.
WITH r AS (
  SELECT numero, prioridade, grupo_designado, CAST(atualizado_em AS TIMESTAMP) AS changed_at, CAST(exportado_em AS TIMESTAMP) AS alerted_at,
    CASE WHEN regexp_full_match(aberto, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(aberto, '%d/%m/%Y %H:%M:%S') END AS ts,
    CASE prioridade WHEN '3 - Média' THEN 43200 ELSE 14400 END AS limit_s
  FROM exportacoes
  WHERE numero IS NOT NULL AND status IN ('Novo', 'Em Atendimento') AND incidente_pai IS NULL
    AND prioridade IN ('1 - Crítica', '2 - Alta', '3 - Média')
), o AS (
  SELECT *, epoch_us(alerted_at) - epoch_us(ts) - CAST(limit_s AS BIGINT) * 1000000 AS past_us FROM r WHERE ts IS NOT NULL
)
SELECT numero, prioridade, grupo_designado, alerted_at, CAST(floor(past_us / 1000000) AS BIGINT) AS overdue_s
FROM o WHERE past_us > 0
QUALIFY row_number() OVER (PARTITION BY numero ORDER BY alerted_at, changed_at DESC, floor(past_us / 1000000) DESC, prioridade, grupo_designado NULLS FIRST) = 1
