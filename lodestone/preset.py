"""Values of the mining-claims register, the preset this library ships with.

Every operator takes these as arguments, so another register published as
per-region dBASE archives only needs its own preset.
"""

from __future__ import annotations

# The 27 two-letter region codes of the register, in the register's own order.
REGION_CODES: tuple[str, ...] = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
)

# Text the register writes where a value is missing ("data not registered").
MISSING_SENTINEL = "DADO NÃO CADASTRADO"

# Columns cleaning keeps, in output order, and the row-order column carried beside them.
CLEAN_SOURCE_COLUMNS: tuple[str, ...] = (
    "numero", "ano", "uf", "area_ha", "fase", "ult_evento", "nome", "subs", "uso",
)
ROW_ORDER = "src_row"

# Text columns whose sentinel and empty values become null during cleaning.
NULLABLE_TEXT_COLUMNS: tuple[str, ...] = ("fase", "nome", "subs", "uso", "ult_evento")

# Fields a claim row must have.
REQUIRED_COLUMNS: tuple[str, ...] = ("numero", "ano", "nome", "fase", "uf")

# One clean row per claim, phase and region; one entity per claim number and year.
DEDUP_KEY: tuple[str, ...] = ("numero", "ano", "fase", "uf")
CLAIM_KEY: tuple[str, ...] = ("numero", "ano")

# Descriptive fields of the entity table, each taken as its own first non-null value.
ENTITY_FIRST_COLUMNS: tuple[str, ...] = ("nome", "subs", "uso", "cod_ult", "desc_ult")

# Last-event text: "<code> - <description> EM dd/mm/yyyy". (?d) makes only "\n" a line
# terminator, so carriage returns and U+0085 inside a description still match '.'.
EVENT_PATTERN = r"(?d)(\d+) - (.*) EM (\d{2})/(\d{2})/\d{4}"
EVENT_COLUMNS: tuple[str, ...] = ("cod_ult", "desc_ult", "dia", "mes")

# Clean table columns in published order.
CLEAN_COLUMNS: tuple[str, ...] = (
    "numero", "ano", "uf", "area_ha", "fase", "nome", "subs", "uso",
    "cod_ult", "desc_ult", "dia", "mes", "src_row",
)
CLEAN_SCHEMA_DDL = (
    "numero string, ano string, uf string, area_ha double, fase string, nome string, "
    "subs string, uso string, cod_ult string, desc_ult string, dia string, mes string, "
    "src_row bigint"
)

ENTITY_COLUMNS: tuple[str, ...] = (
    "numero", "ano", "nome", "area_ha", "subs", "uso", "cod_ult", "desc_ult",
)
DETAIL_COLUMNS: tuple[str, ...] = ("numero", "ano", "mes", "dia", "fase", "estado")

# Declared constraints of the published tables.
NOT_NULL = {
    "processos": ("numero", "ano", "nome"),
    "fases": ("numero", "ano", "mes", "fase", "estado"),
}
PRIMARY_KEYS = {
    "processos": ("numero", "ano"),
    "fases": ("numero", "ano", "fase", "estado"),
}
WIDTHS = {
    "processos": (
        ("numero", 6), ("ano", 4), ("nome", 150), ("subs", 50), ("uso", 50),
        ("cod_ult", 4), ("desc_ult", 100),
    ),
    "fases": (("numero", 6), ("ano", 4), ("mes", 2), ("dia", 2), ("fase", 50), ("estado", 2)),
}

# Directory listings: the marker before the file lines, one file line, and its time format.
LISTING_MARKER = "[To Parent Directory]"
LISTING_ENTRY_PATTERN = (
    r"(\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2} (?:AM|PM))\s?[0-9]+ ([A-Z]{2})\.zip"
)
LISTING_TIME_FORMAT = "M/d/yyyy h:mm a"

# dBASE fields of a region table, in the order the decoded rows carry them.
DBF_FIELDS: tuple[str, ...] = (
    "NUMERO", "ANO", "AREA_HA", "ID", "PROCESSO", "FASE", "ULT_EVENTO", "NOME", "SUBS",
    "USO", "UF", "DTREG", "ATIVO",
)
# Raw rows as the store keeps them.
RAW_SCHEMA_DDL = (
    "path string, src_row bigint, NUMERO bigint, ANO bigint, AREA_HA double, ID bigint,"
    " PROCESSO string, FASE string, ULT_EVENTO string, NOME string, SUBS string, USO string,"
    " UF string, DTREG date, ATIVO boolean"
)
DBF_CHARSET = "ISO-8859-1"
