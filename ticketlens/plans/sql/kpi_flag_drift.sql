-- kpi_flag_drift: DuckDB statement of what the job returns, used as a test.
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(aberto, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(aberto, '%d/%m/%Y %H:%M:%S') END AS ts
  FROM incidentes
), e AS (
  SELECT *,
    COALESCE(status <> 'Sem Intervenção' AND incidente_pai IS NULL
             AND prioridade IN ('1 - Crítica', '2 - Alta', '3 - Média'), false) AS elig,
    CASE entrou_para_kpi WHEN 'SIM' THEN true WHEN 'NAO' THEN false END AS rk,
    CASE kpi_violado WHEN 'SIM' THEN true WHEN 'NAO' THEN false END AS rb
  FROM parsed
), f AS (
  SELECT *, elig AND COALESCE(duracao > CASE prioridade WHEN '3 - Média' THEN 43200 ELSE 14400 END, false) AS br FROM e
), g AS (
  SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS rows,
    CAST(count(*) FILTER (WHERE rk <> elig) AS BIGINT) AS kpi_flag_mismatches,
    CAST(count(*) FILTER (WHERE rb <> br) AS BIGINT) AS breach_flag_mismatches,
    CAST(count(*) FILTER (WHERE rk IS NULL OR rb IS NULL) AS BIGINT) AS undecodable_rows
  FROM f GROUP BY 1, 2
)
SELECT *, CAST(round(CAST(CAST((kpi_flag_mismatches + breach_flag_mismatches) / (rows * 2) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mismatch_pct
FROM g
