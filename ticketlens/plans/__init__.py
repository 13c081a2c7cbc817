"""Jobs: sources, operators and sinks wired together, one function per job.

Each job takes a ``SparkSession`` and the folder holding the exported tables
(``incidentes.parquet``, ``exportacoes.parquet``, ``metas_kpi.parquet``) and
returns a DataFrame. Jobs that maintain a table write it first and return it
read back from storage.
"""
