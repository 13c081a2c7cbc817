-- recurring_summaries: DuckDB statement of what the job returns, used as a test.
WITH k AS (
  SELECT lower(trim(regexp_replace(regexp_extract(descricao_resumida, '^([^\r\n]*)', 1), '\s+', ' ', 'g'))) AS summary_key,
    item_de_configuracao
  FROM incidentes WHERE descricao_resumida IS NOT NULL
), g AS (
  SELECT summary_key, count(*) AS incidents, count(DISTINCT item_de_configuracao) AS assets
  FROM k WHERE summary_key <> '' GROUP BY summary_key
)
SELECT summary_key, incidents, assets,
  CAST(row_number() OVER (ORDER BY incidents DESC, summary_key) AS INTEGER) AS rank
FROM g QUALIFY rank <= 50
