-- null_profile: DuckDB statement of what the job returns, used as a test.
SELECT CAST(round(CAST(CAST((count(*) FILTER (WHERE produto IS NULL)) / nullif(count(*), 0) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS produto, CAST(round(CAST(CAST((count(*) FILTER (WHERE categoria IS NULL)) / nullif(count(*), 0) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS categoria, CAST(round(CAST(CAST((count(*) FILTER (WHERE item_de_configuracao IS NULL)) / nullif(count(*), 0) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS item_de_configuracao, CAST(round(CAST(CAST((count(*) FILTER (WHERE incidente_pai IS NULL)) / nullif(count(*), 0) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS incidente_pai FROM incidentes
