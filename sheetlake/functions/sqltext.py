"""The cell rules as standalone SQL text (DuckDB dialect), for the reference queries.

Several reports carry a reference SQL statement next to their Spark code; the
tests run that statement in DuckDB over the same Parquet tables and compare.
These helpers spell the cell rules of :mod:`sheetlake.functions.cells` in SQL
so that each statement stays self-contained.
"""

from __future__ import annotations

from sheetlake.functions.cells import READER_MISSING_TOKENS, SERIAL_EPOCH, SERIAL_MAX, SERIAL_MIN


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


MISSING_LIST = ", ".join(_quote(t) for t in ("",) + READER_MISSING_TOKENS)


def missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({MISSING_LIST}))"


def trimmed(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def blank(c: str) -> str:
    return f"({missing(c)} OR {trimmed(c)} IN ('', '-', 'NaT'))"


def int_of(c: str) -> str:
    t = trimmed(c)
    return (rf"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\.0)?') "
            rf"THEN TRY_CAST(regexp_replace({t}, '\.0$', '') AS BIGINT) END)")


def amount(c: str, scale: int = 2) -> str:
    t = trimmed(f"regexp_replace({trimmed(c)}, '^R\\$', '')")
    normal = f"(CASE WHEN contains({t}, ',') THEN replace(replace({t}, '.', ''), ',', '.') ELSE {t} END)"
    return (rf"(CASE WHEN regexp_full_match({normal}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') "
            f"THEN TRY_CAST({normal} AS DECIMAL(18,{scale})) END)")


def day(c: str) -> str:
    t = trimmed(c)
    serial = rf"TRY_CAST(regexp_replace({t}, '\.0$', '') AS INTEGER)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( 00:00:00)?') "
        f"THEN TRY_CAST(substr({t}, 1, 10) AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(TRY_STRPTIME({t}, '%d/%m/%Y') AS DATE) "
        rf"WHEN regexp_full_match({t}, '[0-9]+(\.0)?') AND {serial} BETWEEN {SERIAL_MIN} AND {SERIAL_MAX} "
        f"THEN CAST(DATE '{SERIAL_EPOCH}' + {serial} AS DATE) END)"
    )


def month(c: str) -> str:
    return f"CAST(date_trunc('month', {day(c)}) AS DATE)"


def taxid(c: str) -> str:
    digits = f"regexp_replace({c}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({digits}) BETWEEN 1 AND 14 THEN lpad({digits}, 14, '0') END)"


def namekey(c: str) -> str:
    return rf"upper(trim(regexp_replace(nfc_normalize({c}), '\s+', ' ', 'g')))"


def flag(c: str) -> str:
    t = f"lower({trimmed(c)})"
    return f"(CASE WHEN {t} = 'true' THEN TRUE WHEN {t} = 'false' THEN FALSE END)"


def any_not_null(cols: list[str], alias: str = "") -> str:
    prefix = f"{alias}." if alias else ""
    return "(" + " OR ".join(f'{prefix}"{c}" IS NOT NULL' for c in cols) + ")"


def sheet_rows(table: str, sheet: str, cols: list[str]) -> str:
    """A subquery: sheet rows of ``sheet`` (listed workbooks, trailing blank rows dropped)."""
    data = any_not_null(cols, "r")
    return (
        f"(SELECT r.* FROM {table} r "
        f"JOIN (SELECT r.file_id, max(CASE WHEN {data} THEN r.row_no END) AS last_row "
        f"      FROM {table} r GROUP BY r.file_id) l ON l.file_id = r.file_id "
        f"JOIN workbooks w ON w.file_id = r.file_id "
        f"WHERE list_contains(w.sheet_names, {_quote(sheet)}) AND r.row_no <= l.last_row)"
    )


def data_rows(table: str, sheet: str, cols: list[str]) -> str:
    """A subquery: non-blank sheet rows of ``sheet`` (some value column non-null)."""
    data = any_not_null(cols, "r")
    return (
        f"(SELECT r.* FROM {table} r JOIN workbooks w ON w.file_id = r.file_id "
        f"WHERE list_contains(w.sheet_names, {_quote(sheet)}) AND {data})"
    )
