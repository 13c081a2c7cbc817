"""Laws of the enrichment and reports on generated tickets (made up for the test)."""

import pytest
from hypothesis import HealthCheck, settings
from hypothesis import strategies as st
from ticketlens.operators import enrich, reports
from ticketlens.schema import TICKET_COLUMNS, TICKET_SCHEMA

PRIORITIES = ["1 - Crítica", "2 - Alta", "3 - Média", "4 - Baixa", "5 - Muito Baixa", "3 - Media", "P2", None]
STATUSES = ["Encerrado", "Encerrado Automaticamente", "Aguardando Problema", "Sem Intervenção", " Encerrado", None]
PARENTS = [None, None, None, "", "INC0000001"]
TIMES = ["01/03/2024 10:00:00", "02/03/2024 23:59:59", "03/03/2024 00:00:00", "09/03/2024 12:30:00",
         "31/02/2024 10:00:00", "1/03/2024 10:00:00", "2024-03-01 10:00:00", None]

ticket = st.fixed_dictionaries(
    {
        "numero": st.one_of(st.none(), st.sampled_from([f"INC{i:07d}" for i in range(6)])),
        "prioridade": st.sampled_from(PRIORITIES),
        "status": st.sampled_from(STATUSES),
        "incidente_pai": st.sampled_from(PARENTS),
        "duracao": st.one_of(st.none(), st.sampled_from([0, 14399, 14400, 14401, 43200, 43201, 999999, -5])),
        "aberto": st.sampled_from(TIMES),
        "produto": st.sampled_from(["a", "b", None]),
        "categoria": st.sampled_from(["x", None]),
        "item_de_configuracao": st.sampled_from(["ci-1", "ci-2", None]),
    }
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in TICKET_COLUMNS) for r in rows], TICKET_SCHEMA)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_laws_on_tables(spark, data_root, scale):
    from ticketlens.sources import read_incidents

    raw = read_incidents(spark, f"{data_root}/{scale}/incidentes.parquet")
    e = enrich.enrich_incidents(raw)
    assert e.count() == raw.count()
    assert e.where("ola_violado AND NOT valido_kpi").count() == 0
