"""Declared schemas of the ticket export, the change extracts and the target bands.

Column names are the source system's own (Portuguese) names; every field is
nullable so that dirty rows can be read, counted and quarantined instead of
failing the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 19 ticket columns in export order.
TICKET_COLUMNS = [
    "numero",
    "prioridade",
    "produto",
    "categoria",
    "subcategoria",
    "grupo_designado",
    "item_de_configuracao",
    "aberto",
    "resolvido",
    "encerrado",
    "duracao",
    "codigo_de_fechamento",
    "descricao_resumida",
    "solucao",
    "aberto_por",
    "incidente_pai",
    "status",
    "entrou_para_kpi",
    "kpi_violado",
]

TICKET_SCHEMA = StructType(
    [StructField(c, LongType() if c == "duracao" else StringType(), True) for c in TICKET_COLUMNS]
)

# The change extracts carry the ticket columns plus capture metadata.
EXPORT_COLUMNS = TICKET_COLUMNS + ["atualizado_em", "exportado_em", "arquivo"]

EXPORT_SCHEMA = StructType(
    TICKET_SCHEMA.fields
    + [
        StructField("atualizado_em", TimestampType(), True),
        StructField("exportado_em", TimestampType(), True),
        StructField("arquivo", StringType(), True),
    ]
)

TARGET_SCHEMA = StructType(
    [
        StructField("meta_id", IntegerType(), True),
        StructField("medida", StringType(), True),
        StructField("prioridade", StringType(), True),
        StructField("minimo", LongType(), True),
        StructField("maximo", LongType(), True),
        StructField("atingimento_pct", IntegerType(), True),
    ]
)

# Columns added by the enrichment step, in output order.
ENRICHED_EXTRA_COLUMNS = [
    "aberto_ts",
    "data_abertura",
    "mes",
    "dia_semana",
    "hora_dia",
    "is_fim_semana",
    "valido_kpi",
    "ola_violado",
]
