-- top_assets_per_category: DuckDB statement of what the job returns, used as a test.
SELECT categoria, rank, item_de_configuracao, incidents FROM (
  SELECT categoria, item_de_configuracao, count(numero) AS incidents,
    CAST(row_number() OVER (PARTITION BY categoria ORDER BY count(numero) DESC, item_de_configuracao) AS INTEGER) AS rank
  FROM incidentes WHERE item_de_configuracao IS NOT NULL GROUP BY 1, 2
) WHERE rank <= 5
