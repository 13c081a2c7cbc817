-- monitoring_noise: DuckDB statement of what the job returns, used as a test.
SELECT item_de_configuracao, count(*) AS alerts,
  CAST(count(*) FILTER (WHERE status = 'Sem Intervenção') AS BIGINT) AS no_intervention,
  CAST(round(CAST(CAST((count(*) FILTER (WHERE status = 'Sem Intervenção')) / count(*) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS noise_pct
FROM incidentes WHERE aberto_por = 'Monitoramento' AND item_de_configuracao IS NOT NULL GROUP BY 1
