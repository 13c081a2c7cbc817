-- daily_backlog: DuckDB statement of what the job returns, used as a test.
WITH p AS (
  SELECT numero, min(CAST(CASE WHEN regexp_full_match(aberto, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(aberto, '%d/%m/%Y %H:%M:%S') END AS DATE)) AS o, max(CAST(CASE WHEN regexp_full_match(encerrado, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(encerrado, '%d/%m/%Y %H:%M:%S') END AS DATE)) AS c
  FROM incidentes WHERE numero IS NOT NULL GROUP BY numero
), t AS (SELECT * FROM p WHERE o IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(o), max(o), INTERVAL 1 DAY)) AS DATE) AS day FROM t)
SELECT d.day,
  (SELECT count(*) FROM t WHERE t.o = d.day) AS opened,
  (SELECT count(*) FROM t WHERE t.c = d.day) AS closed,
  (SELECT count(*) FROM t WHERE t.o <= d.day AND (t.c IS NULL OR t.c > d.day)) AS open_at_end
FROM d
