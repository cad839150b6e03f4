"""Reference SQL (DuckDB dialect) for the claim jobs, used by the tests as an independent
statement of what each job returns. Tables are read as views named after the tables.
"""

from __future__ import annotations

from itertools import combinations

_S = "'DADO NÃO CADASTRADO'"
_EVENT = r"'(\d+) - (.*) EM (\d{2})/(\d{2})/\d{4}'"


def _nulls(c: str) -> str:
    return f"NULLIF(NULLIF({c}, {_S}), '')"


# Kept columns after the null rules, keys as text.
PREPARED_CLAIMS_SQL = f"""
SELECT CAST(NUMERO AS VARCHAR) AS numero, CAST(ANO AS VARCHAR) AS ano, {_nulls('UF')} AS uf,
       AREA_HA AS area_ha, {_nulls('FASE')} AS fase, {_nulls('ULT_EVENTO')} AS ult_evento,
       {_nulls('NOME')} AS nome, {_nulls('SUBS')} AS subs, {_nulls('USO')} AS uso, src_row
FROM claim_rows
"""

REQUIRED_CLAIMS_SQL = f"""
SELECT * FROM ({PREPARED_CLAIMS_SQL})
WHERE numero IS NOT NULL AND ano IS NOT NULL AND nome IS NOT NULL AND fase IS NOT NULL
  AND uf IS NOT NULL
"""

CLEAN_CLAIMS_SQL = f"""
WITH req AS ({REQUIRED_CLAIMS_SQL}),
kept AS (
  SELECT * FROM req
  QUALIFY row_number() OVER (PARTITION BY numero, ano, fase, uf ORDER BY src_row) = 1
),
ev AS (SELECT *, regexp_extract(ult_evento, {_EVENT}, 1) AS c1 FROM kept)
SELECT numero, ano, uf, area_ha, fase, nome, subs, uso,
       CASE WHEN c1 <> '' THEN c1 END AS cod_ult,
       CASE WHEN c1 <> '' THEN regexp_extract(ult_evento, {_EVENT}, 2) END AS desc_ult,
       CASE WHEN c1 <> '' THEN regexp_extract(ult_evento, {_EVENT}, 3) END AS dia,
       CASE WHEN c1 <> '' THEN regexp_extract(ult_evento, {_EVENT}, 4) END AS mes,
       src_row
FROM ev
"""

LOWERCASE_COLUMNS_SQL = """
SELECT src_row, NUMERO AS numero, ANO AS ano, AREA_HA AS area_ha, ID AS id,
       PROCESSO AS processo, FASE AS fase, ULT_EVENTO AS ult_evento, NOME AS nome,
       SUBS AS subs, USO AS uso, UF AS uf
FROM claim_rows
"""

SELECT_COLUMNS_SQL = """
SELECT NUMERO AS numero, ANO AS ano, UF AS uf, AREA_HA AS area_ha, FASE AS fase,
       ULT_EVENTO AS ult_evento, NOME AS nome, SUBS AS subs, USO AS uso, src_row
FROM claim_rows
"""

SENTINEL_TO_NULL_SQL = f"""
SELECT NUMERO AS numero, ANO AS ano, NULLIF(UF, {_S}) AS uf, AREA_HA AS area_ha,
       NULLIF(FASE, {_S}) AS fase, NULLIF(ULT_EVENTO, {_S}) AS ult_evento,
       NULLIF(NOME, {_S}) AS nome, NULLIF(SUBS, {_S}) AS subs, NULLIF(USO, {_S}) AS uso, src_row
FROM claim_rows
"""

BLANK_TO_NULL_SQL = f"""
SELECT NUMERO AS numero, ANO AS ano, {_nulls('UF')} AS uf, AREA_HA AS area_ha,
       {_nulls('FASE')} AS fase, {_nulls('ULT_EVENTO')} AS ult_evento, {_nulls('NOME')} AS nome,
       {_nulls('SUBS')} AS subs, {_nulls('USO')} AS uso, src_row
FROM claim_rows
"""

KEYS_TO_STRING_SQL = PREPARED_CLAIMS_SQL

DROP_MISSING_REQUIRED_SQL = REQUIRED_CLAIMS_SQL

SPLIT_EVENT_TEXT_SQL = f"""
WITH ev AS (
  SELECT src_row, NULLIF(ULT_EVENTO, {_S}) AS e,
         regexp_extract(NULLIF(ULT_EVENTO, {_S}), {_EVENT}, 1) AS c1
  FROM claim_rows
)
SELECT src_row,
       CASE WHEN c1 <> '' THEN c1 END AS cod_ult,
       CASE WHEN c1 <> '' THEN regexp_extract(e, {_EVENT}, 2) END AS desc_ult,
       CASE WHEN c1 <> '' THEN regexp_extract(e, {_EVENT}, 3) END AS dia,
       CASE WHEN c1 <> '' THEN regexp_extract(e, {_EVENT}, 4) END AS mes
FROM ev
"""

DISTINCT_ROWS_SQL = """
SELECT min(src_row) AS src_row, NUMERO, ANO, AREA_HA, ID, PROCESSO, FASE, ULT_EVENTO, NOME,
       SUBS, USO, UF
FROM claim_rows
GROUP BY NUMERO, ANO, AREA_HA, ID, PROCESSO, FASE, ULT_EVENTO, NOME, SUBS, USO, UF
"""

DEDUP_KEEP_FIRST_SQL = f"""
SELECT * FROM ({REQUIRED_CLAIMS_SQL})
QUALIFY row_number() OVER (PARTITION BY numero, ano, fase, uf ORDER BY src_row) = 1
"""


def _first(c: str) -> str:
    return f"first({c} ORDER BY uf, src_row) FILTER (WHERE {c} IS NOT NULL) AS {c}"


GROUP_FIRST_NON_NULL_SQL = f"""
SELECT numero, ano, {_first('nome')}, {_first('subs')}, {_first('uso')},
       {_first('cod_ult')}, {_first('desc_ult')}
FROM ({CLEAN_CLAIMS_SQL}) GROUP BY numero, ano
"""

GROUP_SUM_SQL = f"""
SELECT numero, ano, coalesce(sum(area_ha), 0.0) AS area_ha, count(*) AS n_rows
FROM ({CLEAN_CLAIMS_SQL}) GROUP BY numero, ano
"""

BUILD_ENTITIES_SQL = f"""
SELECT numero, ano, {_first('nome')}, coalesce(sum(area_ha), 0.0) AS area_ha,
       {_first('subs')}, {_first('uso')}, {_first('cod_ult')}, {_first('desc_ult')}
FROM ({CLEAN_CLAIMS_SQL}) GROUP BY numero, ano
"""

PROJECT_DETAIL_SQL = f"""
SELECT numero, ano, mes, dia, fase, uf AS estado FROM ({CLEAN_CLAIMS_SQL})
"""

CLAIMS_SPANNING_REGIONS_SQL = f"""
SELECT numero, ano, count(DISTINCT uf) AS n_regions,
       string_agg(DISTINCT uf, ',' ORDER BY uf) AS regions, count(*) AS n_rows
FROM ({CLEAN_CLAIMS_SQL}) GROUP BY numero, ano HAVING count(DISTINCT uf) >= 2
"""

PHASE_COUNTS_BY_REGION_SQL = f"""
SELECT estado, fase, count(*) AS claims FROM ({PROJECT_DETAIL_SQL}) GROUP BY estado, fase
"""

AREA_BY_SUBSTANCE_SQL = f"""
SELECT subs, count(*) AS claims, sum(area_ha) AS area_ha FROM ({BUILD_ENTITIES_SQL})
GROUP BY subs
"""

HOLDER_SUMMARY_SQL = f"""
WITH p AS ({BUILD_ENTITIES_SQL}), f AS ({PROJECT_DETAIL_SQL}),
regions AS (
  SELECT p.nome, count(DISTINCT f.estado) AS n_regions
  FROM p JOIN f ON p.numero = f.numero AND p.ano = f.ano GROUP BY p.nome
)
SELECT p.nome, count(*) AS claims, sum(p.area_ha) AS area_ha,
       coalesce(any_value(r.n_regions), 0) AS n_regions
FROM p LEFT JOIN regions r ON p.nome = r.nome GROUP BY p.nome
"""

DEDUP_CONFLICTS_SQL = f"""
WITH req AS ({REQUIRED_CLAIMS_SQL}),
k AS (
  SELECT numero, ano, fase, uf, count(*) AS n_rows,
         count(DISTINCT (numero, ano, uf, area_ha, fase, ult_evento, nome, subs, uso))
           AS n_variants,
         min(src_row) AS kept_src_row
  FROM req GROUP BY numero, ano, fase, uf
)
SELECT k.numero, k.ano, k.fase, k.uf, k.n_rows, k.n_variants, k.kept_src_row,
       coalesce(sum(r.area_ha) FILTER (WHERE r.src_row <> k.kept_src_row), 0.0) AS dropped_area
FROM k JOIN req r ON r.numero = k.numero AND r.ano = k.ano AND r.fase = k.fase AND r.uf = k.uf
WHERE k.n_variants >= 2
GROUP BY ALL
"""

QUARANTINE_INVALID_CLAIMS_SQL = f"""
WITH p AS ({PREPARED_CLAIMS_SQL.replace("AS uf,", "AS uf_n, UF AS uf_own,")})
SELECT src_row, uf_own AS uf,
       concat_ws(',', CASE WHEN numero IS NULL THEN 'numero' END,
                 CASE WHEN ano IS NULL THEN 'ano' END, CASE WHEN nome IS NULL THEN 'nome' END,
                 CASE WHEN fase IS NULL THEN 'fase' END, CASE WHEN uf_n IS NULL THEN 'uf' END)
         AS reason
FROM p
WHERE numero IS NULL OR ano IS NULL OR nome IS NULL OR fase IS NULL OR uf_n IS NULL
"""

CLEAN_LOAD_SUMMARY_SQL = f"""
WITH raw AS (
  SELECT UF AS uf, count(*) AS raw_rows FROM claim_rows GROUP BY UF
), dist AS (
  SELECT UF AS uf, count(*) AS distinct_rows FROM ({DISTINCT_ROWS_SQL}) GROUP BY UF
), req AS (
  SELECT uf, count(*) AS required_rows FROM ({REQUIRED_CLAIMS_SQL}) GROUP BY uf
), cl AS (
  SELECT uf, count(*) AS clean_rows, count(*) FILTER (WHERE cod_ult IS NULL) AS unparsed_events
  FROM ({CLEAN_CLAIMS_SQL}) GROUP BY uf
)
SELECT raw.uf, raw.raw_rows, coalesce(dist.distinct_rows, 0) AS distinct_rows,
       coalesce(req.required_rows, 0) AS required_rows, coalesce(cl.clean_rows, 0) AS clean_rows,
       coalesce(cl.unparsed_events, 0) AS unparsed_events
FROM raw LEFT JOIN dist USING (uf) LEFT JOIN req USING (uf) LEFT JOIN cl USING (uf)
"""

CHECK_PRIMARY_KEY_SQL = f"""
SELECT NUMERO, ANO, {_nulls('FASE')} AS FASE, {_nulls('UF')} AS UF, count(*) AS n_rows
FROM claim_rows GROUP BY ALL HAVING count(*) > 1
"""


def _nn(table: str, src: str, col: str, fases: bool) -> str:
    ids = "fase, estado" if fases else "NULL AS fase, NULL AS estado"
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, numero, ano, {ids} "
        f"FROM {src} WHERE {col} IS NULL"
    )


CHECK_NOT_NULL_SQL = (
    f"WITH p AS ({BUILD_ENTITIES_SQL}), f AS ({PROJECT_DETAIL_SQL})\n"
    + "\nUNION ALL\n".join(
        [_nn("processos", "p", c, False) for c in ("numero", "ano", "nome")]
        + [_nn("fases", "f", c, True) for c in ("numero", "ano", "mes", "fase", "estado")]
    )
)

_PW = (("numero", 6), ("ano", 4), ("nome", 150), ("subs", 50), ("uso", 50),
       ("cod_ult", 4), ("desc_ult", 100))
_FW = (("numero", 6), ("ano", 4), ("mes", 2), ("dia", 2), ("fase", 50), ("estado", 2))


def _w(table: str, src: str, col: str, width: int, fases: bool) -> str:
    ids = "fase, estado" if fases else "NULL AS fase, NULL AS estado"
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, numero, ano, {ids}, "
        f"CAST(length(rtrim({col}, ' ')) AS INTEGER) AS length, {width} AS width "
        f"FROM {src} WHERE length(rtrim({col}, ' ')) > {width}"
    )


CHECK_WIDTHS_SQL = (
    f"WITH p AS ({BUILD_ENTITIES_SQL}), f AS ({PROJECT_DETAIL_SQL})\n"
    + "\nUNION ALL\n".join(
        [_w("processos", "p", c, w, False) for c, w in _PW]
        + [_w("fases", "f", c, w, True) for c, w in _FW]
    )
)


def _cnt(table: str, src: str, check: str, col: str, cond: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{check}' AS check_name, '{col}' AS column_name, "
        f"count(*) FILTER (WHERE {cond}) AS violations FROM {src}"
    )


VALIDATE_PUBLISHED_TABLES_SQL = (
    f"WITH p AS ({BUILD_ENTITIES_SQL}), f AS ({PROJECT_DETAIL_SQL})\n"
    + "\nUNION ALL\n".join(
        [_cnt("processos", "p", "not_null", c, f"{c} IS NULL") for c in ("numero", "ano", "nome")]
        + [
            _cnt("fases", "f", "not_null", c, f"{c} IS NULL")
            for c in ("numero", "ano", "mes", "fase", "estado")
        ]
        + [_cnt("processos", "p", "width", c, f"length(rtrim({c}, ' ')) > {w}") for c, w in _PW]
        + [_cnt("fases", "f", "width", c, f"length(rtrim({c}, ' ')) > {w}") for c, w in _FW]
        + [
            "SELECT 'processos', 'primary_key', '(numero, ano)', coalesce(sum(n), 0) FROM "
            "(SELECT count(*) AS n FROM p GROUP BY numero, ano HAVING count(*) > 1)",
            "SELECT 'fases', 'primary_key', '(numero, ano, fase, estado)', coalesce(sum(n), 0) "
            "FROM (SELECT count(*) AS n FROM f GROUP BY numero, ano, fase, estado "
            "HAVING count(*) > 1)",
            "SELECT 'fases', 'foreign_key', '(numero, ano)', count(*) FROM f "
            "WHERE numero IS NOT NULL AND ano IS NOT NULL AND NOT EXISTS "
            "(SELECT 1 FROM p WHERE p.numero = f.numero AND p.ano = f.ano)",
        ]
    )
)

CLAIMS_BY_YEAR_SQL = f"""
SELECT ano, count(*) AS claims, sum(area_ha) AS area_ha FROM ({BUILD_ENTITIES_SQL}) GROUP BY ano
"""

EVENT_CODE_SUMMARY_SQL = f"""
SELECT cod_ult, count(*) AS claims, count(DISTINCT desc_ult) AS descriptions
FROM ({BUILD_ENTITIES_SQL}) GROUP BY cod_ult
"""

SUBSTANCE_BY_REGION_SQL = f"""
WITH p AS ({BUILD_ENTITIES_SQL}),
r AS (SELECT DISTINCT numero, ano, uf FROM ({CLEAN_CLAIMS_SQL}))
SELECT r.uf AS estado, p.subs, count(*) AS claims
FROM p JOIN r ON p.numero = r.numero AND p.ano = r.ano GROUP BY r.uf, p.subs
"""

_HOLDER = "regexp_replace(upper(strip_accents(nome)), '[^\\p{L}\\p{Nd}]', '', 'g')"
UNIFY_HOLDER_NAMES_SQL = f"""
WITH n AS (SELECT nome, count(*) AS claims, coalesce(nullif({_HOLDER}, ''), ' ' || nome) AS key
           FROM ({BUILD_ENTITIES_SQL}) GROUP BY nome)
SELECT nome, claims, first_value(nome) OVER (PARTITION BY key ORDER BY claims DESC, nome) AS holder,
       CAST(sum(claims) OVER (PARTITION BY key) AS BIGINT) AS holder_claims
FROM n
"""

# One row per claim and combination first, so that grouping sets count no claim twice.
DASHBOARD_TOTALS_SQL = " UNION ALL ".join(
    f"""
SELECT '{",".join(level)}' AS level, {", ".join(c if c in level else f"NULL AS {c}" for c in ("estado", "fase", "subs", "uso"))},
       count(*) AS claims, sum(area_ha) AS area_ha, count(DISTINCT nome) AS holders
FROM (SELECT DISTINCT p.numero, p.ano, p.nome, p.area_ha{"".join(f", {c}" for c in level)}
      FROM ({BUILD_ENTITIES_SQL}) p JOIN ({PROJECT_DETAIL_SQL}) f ON p.numero = f.numero AND p.ano = f.ano)
GROUP BY {", ".join(level) if level else "()"} HAVING count(*) > 0
"""
    for size in range(5)
    for level in combinations(("estado", "fase", "subs", "uso"), size)
)
