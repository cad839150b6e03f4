"""Property tests: random raw records (small value domains, so keys repeat and one claim
is hot) cleaned and rolled up by Spark must equal a plain-Python statement of the rules,
whatever the partitioning."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lodestone.operators import clean as cl
from lodestone.operators import entities as en

SENT = "DADO NÃO CADASTRADO"
EVENT = re.compile(r"(\d+) - (.*) EM (\d{2})/(\d{2})/\d{4}")
DDL = (
    "src_row bigint, NUMERO bigint, ANO bigint, AREA_HA double, ID bigint, PROCESSO string, "
    "FASE string, ULT_EVENTO string, NOME string, SUBS string, USO string, UF string"
)

text = st.sampled_from([None, "", SENT, "A", "B", " A", "NA"])
event = st.sampled_from([
    None, SENT, "", "1 - X EM 01/02/2020", "22 - Y EM 03/04/2021 Z EM 05/06/2022",
    "n 7 - W EM 99/99/2020 fim", "sem evento", "3 -  EM 10/11/2012",
])
row = st.tuples(
    st.sampled_from([None, 1, 2, 9999]),
    st.sampled_from([None, 2009, 2020]),
    st.sampled_from([None, 0.0, 1.25, 2.5]),
    st.sampled_from(["F1", "F2", SENT, ""]),
    event,
    text,
    text,
    text,
    st.sampled_from(["AC", "MG", ""]),
)


def _nulls(v):
    return None if v in (SENT, "") else v


def _clean_py(rows):
    prepared = []
    for src, (num, ano, area, fase, ev, nome, subs, uso, uf) in rows:
        rec = dict(
            numero=None if num is None else str(num), ano=None if ano is None else str(ano),
            uf=_nulls(uf), area_ha=area, fase=_nulls(fase), nome=_nulls(nome), subs=_nulls(subs),
            uso=_nulls(uso), src_row=src,
        )
        e = _nulls(ev)
        m = EVENT.search(e) if e is not None else None
        rec.update(cod_ult=m.group(1) if m else None, desc_ult=m.group(2) if m else None,
                   dia=m.group(3) if m else None, mes=m.group(4) if m else None)
        if None in (rec["numero"], rec["ano"], rec["nome"], rec["fase"], rec["uf"]):
            continue
        prepared.append(rec)
    kept = {}
    for rec in sorted(prepared, key=lambda r: r["src_row"]):
        kept.setdefault((rec["numero"], rec["ano"], rec["fase"], rec["uf"]), rec)
    return list(kept.values())


def _entities_py(clean):
    claims = {}
    for rec in sorted(clean, key=lambda r: (r["uf"], r["src_row"])):
        claims.setdefault((rec["numero"], rec["ano"]), []).append(rec)
    out = set()
    for (num, ano), recs in claims.items():
        def first(c):
            return next((r[c] for r in recs if r[c] is not None), None)
        area = sum(r["area_ha"] for r in recs if r["area_ha"] is not None)
        out.add((num, ano, first("nome"), round(float(area), 6), first("subs"), first("uso"),
                 first("cod_ult"), first("desc_ult")))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=0, max_size=40), parts=st.integers(1, 5))
def test_clean_and_entities_match_plain_rules(spark, rows, parts):
    numbered = list(enumerate(rows))
    data = [(i, num, ano, area, 0, "p", fase, ev, nome, subs, uso, uf)
            for i, (num, ano, area, fase, ev, nome, subs, uso, uf) in numbered]
    raw = spark.createDataFrame(data, DDL).repartition(parts)
    clean = cl.clean_claims(raw)
    want = _clean_py(numbered)
    got = {tuple(r) for r in clean.collect()}
    cols = clean.columns
    assert got == {tuple(rec[c] for c in cols) for rec in want}
    ents = {
        (r.numero, r.ano, r.nome, round(r.area_ha, 6), r.subs, r.uso, r.cod_ult, r.desc_ult)
        for r in en.build_entities(clean).collect()
    }
    assert ents == _entities_py(want)
