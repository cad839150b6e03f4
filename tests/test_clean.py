"""Cleaning, roll-up and reports: against reference SQL and hand-written rows."""

from __future__ import annotations

import pytest

from lodestone.jobs import claims as jobs
from lodestone.jobs import claims_sql
from lodestone.operators import clean as cl
from lodestone.operators import constraints as cs
from lodestone.operators import entities as en
from lodestone.operators import reports as rp
from tests.compare import assert_same, duck, rows_of
from tests.conftest import data_dir

SENT = "DADO NÃO CADASTRADO"

ORACLE = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(claims_sql)
    if name.endswith("_SQL") and name not in ("PREPARED_CLAIMS_SQL", "REQUIRED_CLAIMS_SQL")
)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", ORACLE)
def test_job_matches_reference_sql(spark, scale, job):
    root = data_dir(scale)
    con = duck(root)
    assert_same(getattr(jobs, job)(spark, root), con, getattr(claims_sql, job.upper() + "_SQL"))


RAW_DDL = (
    "src_row bigint, NUMERO bigint, ANO bigint, AREA_HA double, ID bigint, PROCESSO string, "
    "FASE string, ULT_EVENTO string, NOME string, SUBS string, USO string, UF string"
)


def _raw(spark, rows):
    # Made-up claim records covering the cleaning rules.
    return spark.createDataFrame(rows, RAW_DDL)


HAND_ROWS = [
    (0, 100, 2020, 10.5, 1, "x", "PESQUISA", "100 - REQ PROTOCOLADO EM 05/03/2020", "ALFA", SENT, "INDUSTRIAL", "AC"),
    (1, 100, 2020, 10.5, 1, "x", "PESQUISA", "100 - REQ PROTOCOLADO EM 05/03/2020", "ALFA", SENT, "INDUSTRIAL", "AC"),
    (2, 100, 2020, 99.0, 1, "x", "PESQUISA", "101 - OUTRO EM 06/03/2020", "ALFA", "FERRO", "INDUSTRIAL", "AC"),
    (3, 100, 2020, 2.0, 1, "x", "LAVRA", "200 - A EM 01/01/2019 B EM 31/12/2021", "ALFA II", "OURO", "", "AC"),
    (4, 100, 2021, None, 1, "x", "LAVRA", "SEM EVENTO", "GAMA", "AREIA", SENT, "AC"),
    (5, 7, 2019, 1.0, 1, "x", "LAVRA", "1 - Z EM 02/02/2019", SENT, "ARGILA", "GEMA", "AC"),
    (6, 7, 2019, 3.0, 1, "x", "LAVRA", "N 42 - W EM 03/04/2019 FIM", "NA", "ARGILA", "GEMA", "AC"),
    (7, None, 2019, 5.0, 1, "x", "LAVRA", "1 - Z EM 02/02/2019", "DELTA", "ARGILA", "GEMA", "AC"),
    (8, 8, 2019, 5.0, 1, "x", SENT, "1 - Z EM 02/02/2019", "DELTA", "ARGILA", "GEMA", "AC"),
    (0, 100, 2020, 4.25, 1, "x", "PESQUISA", "300 - X - Y EM 99/99/2022", "BETA", "COBRE", "GEMA", "AM"),
]


def test_hand_written_claims(spark):
    clean = cl.clean_claims(_raw(spark, HAND_ROWS))
    processos = en.build_entities(clean)
    got = {(r.numero, r.ano): r.asDict() for r in processos.collect()}
    assert set(got) == {("100", "2020"), ("100", "2021"), ("7", "2019")}
    a = got[("100", "2020")]
    # First non-null by (uf, src_row): holder and use of AC row 0, substance of AC row 3.
    assert (a["nome"], a["subs"], a["uso"], a["cod_ult"], a["desc_ult"]) == (
        "ALFA", "OURO", "INDUSTRIAL", "100", "REQ PROTOCOLADO",
    )
    # Row 2 repeats the (claim, phase, region) of row 0, so its 99.0 is dropped.
    assert a["area_ha"] == pytest.approx(10.5 + 2.0 + 4.25)
    b = got[("100", "2021")]
    assert (b["area_ha"], b["uso"], b["cod_ult"]) == (0.0, None, None)
    c = got[("7", "2019")]
    # 'NA' is ordinary text; the unanchored pattern finds the code after a prefix.
    assert (c["nome"], c["cod_ult"], c["desc_ult"], c["area_ha"]) == ("NA", "42", "W", 3.0)
    fases = {(r.numero, r.ano, r.fase, r.estado): (r.mes, r.dia) for r in en.project_detail(clean).collect()}
    assert fases == {
        ("100", "2020", "PESQUISA", "AC"): ("03", "05"),
        ("100", "2020", "LAVRA", "AC"): ("12", "31"),
        ("100", "2021", "LAVRA", "AC"): (None, None),
        ("7", "2019", "LAVRA", "AC"): ("04", "03"),
        ("100", "2020", "PESQUISA", "AM"): ("99", "99"),
    }


def test_event_split_edge_cases(spark):
    # Made-up event texts: greedy description, carriage return and U+0085 inside it,
    # a line feed that stops the description, and an empty description.
    rows = [
        (0, "12 - A EM 01/02/2020 B EM 03/04/2021 tail"),
        (1, "5 - X\rY\u0085Z EM 09/08/2020"),
        (2, "5 - X\nY EM 09/08/2020"),
        (3, "77 -  EM 11/12/2013"),
        (4, "no match here"),
        (5, None),
    ]
    df = spark.createDataFrame(rows, "src_row bigint, ult_evento string")
    got = {r.src_row: (r.cod_ult, r.desc_ult, r.dia, r.mes) for r in cl.split_event_text(df).collect()}
    assert got[0] == ("12", "A EM 01/02/2020 B", "03", "04")
    assert got[1] == ("5", "X\rY\u0085Z", "09", "08")
    assert got[2] == (None, None, None, None)
    assert got[3] == ("77", "", "11", "12")
    assert got[4] == (None, None, None, None)
    assert got[5] == (None, None, None, None)


def test_lowercase_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "NOME int, nome int")
    with pytest.raises(ValueError, match="NOME"):
        cl.lowercase_columns(df)


def test_select_columns_names_missing(spark):
    df = spark.createDataFrame([(1,)], "numero int")
    with pytest.raises(ValueError, match="ano"):
        cl.select_columns(df)


def test_null_rules_keep_look_alikes(spark):
    vals = [SENT, "", " ", "NA", "None", "nan", " " + SENT, SENT.lower(), "ok"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "src_row bigint, fase string")
    got = {r.src_row: r.fase for r in cl.blank_to_null(cl.sentinel_to_null(df)).collect()}
    assert got[0] is None and got[1] is None
    assert [got[i] for i in range(2, 9)] == vals[2:]
    twice = cl.blank_to_null(cl.sentinel_to_null(cl.blank_to_null(cl.sentinel_to_null(df))))
    assert rows_of(twice.toPandas()) == rows_of(cl.blank_to_null(cl.sentinel_to_null(df)).toPandas())


def test_keys_to_string_from_doubles(spark):
    df = spark.createDataFrame([(9999.0, 7.0), (None, 2009.0)], "numero double, ano double")
    got = cl.keys_to_string(df).collect()
    assert [(r.numero, r.ano) for r in got] == [("9999", "7"), (None, "2009")]


def test_clean_does_not_depend_on_partitioning(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/claim_rows.parquet")
    one = cl.clean_claims(raw.repartition(1))
    many = cl.clean_claims(raw.repartition(7, "NOME"))
    assert rows_of(one.toPandas()) == rows_of(many.toPandas())


def test_distinct_first_changes_nothing(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/claim_rows.parquet")
    direct = cl.clean_claims(raw)
    via_distinct = cl.clean_claims(cl.distinct_rows(raw))
    assert rows_of(direct.toPandas()) == rows_of(via_distinct.toPandas())


def test_hot_claim_is_combined_map_side(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/claim_rows.parquet")
    plan = en.build_entities(cl.clean_claims(raw))._jdf.queryExecution().executedPlan().toString()
    # Both the keep-first step and the roll-up aggregate partially before their shuffles.
    assert plan.count("partial_") >= 2


def test_dedup_conflicts_counts_dropped_area(spark):
    rows = [
        (0, 1, 2020, 1.0, 1, "x", "F", "e", "N", "S", "U", "AC"),
        (1, 1, 2020, 2.0, 1, "x", "F", "e", "N", "S", "U", "AC"),
        (2, 1, 2020, None, 1, "x", "F", "e", "N", "S", "U", "AC"),
        (3, 1, 2020, 2.0, 1, "x", "F", "e", "N", "S", "U", "AC"),
        (6, 3, 2020, 9e15, 1, "x", "F", "e", "N", "S", "U", "AC"),
        (7, 3, 2020, 0.07, 1, "x", "F", "e", "N", "S", "U", "AC"),
        (4, 2, 2020, 5.0, 1, "x", "F", "e", "N", "S", "U", "AC"),
        (5, 2, 2020, 5.0, 1, "x", "F", "e", "N", "S", "U", "AC"),
    ]
    req = cl.drop_missing_required(cl.prepare_claims(_raw(spark, rows)))
    r, large = sorted(rp.dedup_conflicts(req).collect())
    assert large.dropped_area == 0.07
    assert (r.numero, r.n_rows, r.n_variants, r.kept_src_row) == ("1", 4, 3, 0)
    assert r.dropped_area == pytest.approx(4.0)


def test_spellings_of_a_holder_share_one_name(spark):
    # Made-up names; accents as single letters and as marks, and names of punctuation only.
    names = ["Mineração São João Ltda", "MINERACAO SAO JOAO LTDA.", "MINERACAO SAO JOAO LTDA.", "minerac\u0327a\u0303o-são joão ltda",
             "MINERACAO SAO JOAO", "A 1", "a1", "---", "...", "..."]
    found = {r.nome: (r.claims, r.holder, r.holder_claims)
             for r in rp.unify_holder_names(spark.createDataFrame([(n,) for n in names], "nome string")).collect()}
    company = (2, "MINERACAO SAO JOAO LTDA.", 4)
    assert found["MINERACAO SAO JOAO LTDA."] == company
    assert found["Mineração São João Ltda"] == found["minerac\u0327a\u0303o-são joão ltda"] == (1, *company[1:])
    assert found["MINERACAO SAO JOAO"] == (1, "MINERACAO SAO JOAO", 1)
    assert found["a1"] == (1, "A 1", 2)  # a tie goes to the smaller
    assert found["---"] == (1, "---", 1) and found["..."] == (2, "...", 2)
    assert all(found[holder][1] == holder for _, holder, _ in found.values())


def test_dashboard_counts_a_claim_once(spark):
    processos = spark.createDataFrame([("1", "2020", "N", 2.0, "OURO", None), ("2", "2020", "N", 1.0, None, None)],
                                      "numero string, ano string, nome string, area_ha double, subs string, uso string")
    places = [("1", "2020", "F", "AC"), ("1", "2020", "F", "MG"), ("1", "2020", "G", "MG"), ("2", "2020", "F", "AC")]
    fases = spark.createDataFrame(places, "numero string, ano string, fase string, estado string")
    found = {(r.level, r.estado, r.fase, r.subs): (r.claims, r.area_ha, r.holders) for r in rp.dashboard_totals(processos, fases).collect()}
    assert found["", None, None, None] == (2, 3.0, 1)
    assert found["estado", "MG", None, None] == (1, 2.0, 1)
    assert found["fase", None, "F", None] == (2, 3.0, 1)
    assert found["subs", None, None, None] == (1, 1.0, 1)
    assert rp.dashboard_totals(processos.limit(0), fases).collect() == []


def test_dashboard_exchanges_only_totals_once_claims_are_listed_per_level(spark):
    processos = spark.createDataFrame([("1", "2020", "N", 2.0, "OURO", None)],
                                      "numero string, ano string, nome string, area_ha double, subs string, uso string")
    fases = spark.createDataFrame([("1", "2020", "F", "AC")], "numero string, ano string, fase string, estado string")
    plan = rp.dashboard_totals(processos, fases)._jdf.queryExecution().executedPlan().toString()
    after, _ = plan.split("Generate explode")
    assert after.count("Exchange ") == 1


def test_quarantine_lists_reasons_in_order(spark):
    rows = [
        (0, None, 2020, 1.0, 1, "x", "F", "e", SENT, "S", "U", "AC"),
        (1, 1, None, 1.0, 1, "x", "", "e", "N", "S", "U", "AC"),
        (2, 1, 2020, 1.0, 1, "x", "F", "e", "N", "S", "U", "AC"),
    ]
    got = {r.src_row: r.reason for r in rp.quarantine_invalid_claims(_raw(spark, rows)).collect()}
    assert got == {0: "numero,nome", 1: "ano,fase"}


def test_constraint_checks_find_injected_faults(spark):
    processos = spark.createDataFrame(
        [("1234567", "2020", None, 1.0, "S", "U", "12345", "d"), ("1", "2020", "N", 1.0, None, None, None, None),
         ("1", "2020", "M", 1.0, None, None, None, None)],
        "numero string, ano string, nome string, area_ha double, subs string, uso string, "
        "cod_ult string, desc_ult string",
    )
    fases = spark.createDataFrame(
        [("1", "2020", None, None, "F", "AC"), ("9", "2020", "01", "02", "F", "AC  ")],
        "numero string, ano string, mes string, dia string, fase string, estado string",
    )
    nn = {(r.table_name, r.column_name, r.numero) for r in cs.check_not_null(processos, fases).collect()}
    assert nn == {("processos", "nome", "1234567"), ("fases", "mes", "1")}
    widths = {(r.table_name, r.column_name, r.length) for r in cs.check_widths(processos, fases).collect()}
    # "AC  " fits: trailing spaces do not count.
    assert widths == {("processos", "numero", 7), ("processos", "cod_ult", 5)}
    report = {(r.table_name, r.check_name, r.column_name): r.violations
              for r in cs.validate_published_tables(processos, fases).collect()}
    assert len(report) == 24
    assert report[("processos", "primary_key", "(numero, ano)")] == 2
    assert report[("fases", "foreign_key", "(numero, ano)")] == 1
    fk = cs.check_foreign_key(fases, processos, ["numero", "ano"]).collect()
    assert [(r.numero, r.ano) for r in fk] == [("9", "2020")]


def test_foreign_key_check_exempts_null_keys(spark):
    child = spark.createDataFrame(
        [("1", "2020", 1), ("9", "2020", 2), ("9", "2020", 3), (None, "2020", 4)],
        "numero string, ano string, src_row bigint",
    )
    parent = spark.createDataFrame([("1", "2020")], "numero string, ano string")
    assert sorted(r.src_row for r in cs.check_foreign_key(child, parent, ["numero", "ano"]).collect()) == [2, 3]
