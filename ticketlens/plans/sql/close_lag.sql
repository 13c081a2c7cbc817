-- close_lag: DuckDB statement of what the job returns, used as a test.
WITH t AS (
  SELECT status, CAST(epoch(CASE WHEN regexp_full_match(encerrado, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(encerrado, '%d/%m/%Y %H:%M:%S') END) - epoch(CASE WHEN regexp_full_match(resolvido, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(resolvido, '%d/%m/%Y %H:%M:%S') END) AS BIGINT) AS lag FROM incidentes
)
SELECT status, count(*) AS tickets, avg(lag) AS mean_lag_s, CAST(median(lag) AS DOUBLE) AS median_lag_s, max(lag) AS max_lag_s
FROM t WHERE lag IS NOT NULL GROUP BY status
