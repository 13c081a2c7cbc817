-- parent_suggestions: DuckDB statement of what the job returns, used as a test.
WITH k AS (
  SELECT numero, CASE WHEN regexp_full_match(aberto, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(aberto, '%d/%m/%Y %H:%M:%S') END AS aberto_ts,
    lower(trim(regexp_replace(regexp_extract(descricao_resumida, '^([^\r\n]*)', 1), '\s+', ' ', 'g'))) AS summary_key, incidente_pai
  FROM incidentes
), e AS (
  SELECT DISTINCT numero, aberto_ts, summary_key, list_distinct(string_split(summary_key, ' ')) AS words
  FROM k WHERE numero IS NOT NULL AND aberto_ts IS NOT NULL AND summary_key <> ''
), pairs AS (
  SELECT a.numero, a.aberto_ts, a.summary_key, b.numero AS parent, b.aberto_ts AS parent_ts,
    len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) AS both_words
  FROM e a JOIN e b ON a.numero <> b.numero AND b.aberto_ts >= a.aberto_ts - INTERVAL 1 DAY
    AND (b.aberto_ts < a.aberto_ts OR (b.aberto_ts = a.aberto_ts AND b.numero < a.numero))
  WHERE a.numero NOT IN (SELECT numero FROM k WHERE numero IS NOT NULL AND incidente_pai <> '')
)
SELECT numero, aberto_ts, summary_key, parent AS suggested_parent, shared / (both_words - shared) AS similarity
FROM pairs WHERE 10 * shared >= 7 * (both_words - shared)
QUALIFY row_number() OVER (PARTITION BY numero, aberto_ts, summary_key ORDER BY shared / (both_words - shared) DESC, parent_ts DESC, parent DESC) = 1
