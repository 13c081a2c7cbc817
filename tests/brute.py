"""Plain-Python versions of the sequence and graph jobs, used as test oracles."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

_LAYOUT = re.compile(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$")


def parse(text):
    if text is None or not _LAYOUT.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y %H:%M:%S")
    except ValueError:
        return None


def secs(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1)).total_seconds())


def repeat_incidents(rows, within=86400):
    triples = {(r["numero"], r["item_de_configuracao"], parse(r["aberto"])) for r in rows}
    triples = [t for t in triples if None not in t]
    by_asset = defaultdict(list)
    for n, a, t in triples:
        by_asset[a].append((t, n))
    out = []
    for a, items in by_asset.items():
        items.sort()
        for (t0, n0), (t1, n1) in zip(items, items[1:]):
            gap = secs(t1) - secs(t0)
            if gap <= within:
                out.append((n1, a, t1, n0, gap))
    return out


def asset_episodes(rows, gap=3600):
    by_asset = defaultdict(list)
    for r in rows:
        t = parse(r["aberto"])
        if r["item_de_configuracao"] is not None and t is not None:
            by_asset[r["item_de_configuracao"]].append((t, r["numero"]))
    out = []
    for a, items in by_asset.items():
        items.sort(key=lambda x: x[0])
        episode = [items[0]]
        for prev, cur in zip(items, items[1:]):
            if secs(cur[0]) - secs(prev[0]) > gap:
                out.append(_episode(a, episode))
                episode = []
            episode.append(cur)
        out.append(_episode(a, episode))
    return out


def _episode(asset, items):
    ids = [n for _, n in items if n is not None]
    return (asset, items[0][0], items[-1][0], len(ids), len(set(ids)))


def manual_after_alert(rows, within=1800):
    cands = {(r["numero"], r["item_de_configuracao"], parse(r["aberto"]), r["aberto_por"]) for r in rows}
    cands = [c for c in cands if None not in c]
    alerts = defaultdict(list)
    for n, a, t, o in cands:
        if o == "Monitoramento":
            alerts[a].append((t, n))
    out = []
    for n, a, t, o in cands:
        if o != "Manual":
            continue
        ok = [(ta, na) for ta, na in alerts[a] if ta <= t and secs(t) - secs(ta) <= within]
        if ok:
            ta, na = max(ok)
            out.append((n, a, t, na, secs(t) - secs(ta)))
    return out


def parent_roots(rows):
    pairs = {(r["numero"], r["incidente_pai"]) for r in rows}
    pairs = {(n, p) for n, p in pairs if n is not None and p is not None and p != ""}
    parents = defaultdict(set)
    for n, p in pairs:
        parents[n].add(p)
    out = []
    for n in parents:
        seen = {n}
        cur, depth = n, 0
        result = None
        while True:
            ps = parents.get(cur)
            if not ps:
                result = (cur, depth, False)
                break
            if len(ps) > 1:
                result = (None, None, False)
                break
            (nxt,) = ps
            depth += 1
            if nxt in seen:
                result = (None, None, True)
                break
            seen.add(nxt)
            cur = nxt
        root, d, cyc = result
        ambiguous_chain = root is None and not cyc
        only = next(iter(parents[n])) if len(parents[n]) == 1 and not ambiguous_chain else None
        out.append((n, only, root, d, cyc))
    return out


def incident_families(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        n, p = r["numero"], r["incidente_pai"]
        if n is None or p is None or p == "" or p == n:
            continue
        ra, rb = find(n), find(p)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    out = []
    for members in groups.values():
        if len(members) < 2:
            continue
        fid = min(members, key=lambda s: s.encode("utf-8"))
        out.extend((m, fid, len(members)) for m in members)
    return out


OPEN_STATUSES = ("Novo", "Em Atendimento", "Resolvido")
TICKET_KEYS = (
    "numero", "prioridade", "produto", "categoria", "subcategoria", "grupo_designado", "item_de_configuracao",
    "aberto", "resolvido", "encerrado", "duracao", "codigo_de_fechamento", "descricao_resumida", "solucao",
    "aberto_por", "incidente_pai", "status", "entrou_para_kpi", "kpi_violado",
)


def daily_open_tickets(rows):
    states = defaultdict(set)
    for r in rows:
        if r["numero"] is not None:
            states[(r["numero"], r["atualizado_em"])].add(tuple(r[k] for k in TICKET_KEYS))
    per_ticket = defaultdict(list)
    for (n, t), s in states.items():
        if len(s) == 1:
            per_ticket[n].append((t, next(iter(s))[TICKET_KEYS.index("status")]))
    days = sorted({t.astimezone(dt.timezone.utc).date() for vs in per_ticket.values() for t, _ in vs})
    if not days:
        return []
    out = []
    day = days[0]
    while day <= days[-1]:
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        count = 0
        for vs in per_ticket.values():
            before = [v for v in vs if v[0] < end]
            if before and max(before)[1] in OPEN_STATUSES:
                count += 1
        out.append((day, count))
        day += dt.timedelta(days=1)
    return out
