"""Header naming: the reader's names for header cells, then the sheet's header map.

The reader names a blank header cell ``Unnamed: <position>`` and a repeat of an
earlier header in the same sheet ``<header>.<k>`` (k counting earlier equal
headers). The header map then applies in one of two ways:

* exact: names equal to a key (case, accents and spaces count) are renamed, all
  at once;
* sequential: each entry, in map order, renames every current name equal to its
  key ignoring letter case only. Because an entry only sees what earlier entries
  left, the whole chain is precomputed into one lookup on the lower-cased name.

Both end up as a literal map lookup, so renaming a table of header cells is a
projection; numbering repeats needs a window per (workbook, sheet, header),
bounded by the sheet's width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.sources.sheets import EXACT, SEQUENTIAL, SheetSpec


def sequential_lookup(header_map: tuple[tuple[str, str], ...]) -> dict[str, str]:
    """lower-cased initial name -> final name after applying every entry in order."""
    out: dict[str, str] = {}
    for i, (key, _) in enumerate(header_map):
        low = key.lower()
        if low in out:
            continue
        name = key
        for k, v in header_map[i:]:
            if name.lower() == k.lower():
                name = v
        out[low] = name
    return out


def _literal_map(mapping: dict[str, str]) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def reader_names(headers: DataFrame) -> DataFrame:
    """Add ``reader_name`` to header cells (file_id, sheet_name, position, header)."""
    blank = F.col("header").isNull() | (F.col("header") == "")
    w = Window.partitionBy("file_id", "sheet_name", "header").orderBy("position")
    k = F.row_number().over(w) - 1
    name = (F.when(blank, F.concat(F.lit("Unnamed: "), F.col("position").cast("string")))
            .when(k == 0, F.col("header"))
            .otherwise(F.concat(F.col("header"), F.lit("."), k.cast("string"))))
    return headers.withColumn("reader_name", name)


def mapped_name(name: Column, spec: SheetSpec) -> Column:
    """The final column name of a reader name under the spec's rename mode."""
    if spec.rename == EXACT:
        return F.coalesce(F.try_element_at(_literal_map(dict(spec.header_map)), name), name)
    if spec.rename == SEQUENTIAL:
        lookup = _literal_map(sequential_lookup(spec.header_map))
        return F.coalesce(F.try_element_at(lookup, F.lower(name)), name)
    return name


def matches_key(name: Column, spec: SheetSpec) -> Column:
    """True when a reader name is a key of the spec's map under its rename mode."""
    keys = [k for k, _ in spec.header_map]
    if spec.rename == SEQUENTIAL:
        return F.lower(name).isin(*{k.lower() for k in keys})
    return name.isin(*keys)


def named_headers(headers: DataFrame, specs: tuple[SheetSpec, ...]) -> DataFrame:
    """Header cells of the given sheets with their final column name.

    Output: file_id, sheet_name, position, header (null if blank), column_name.
    """
    cells = headers.where(F.col("sheet_name").isin(*[s.sheet for s in specs]))
    named = reader_names(cells)
    column_name = None
    for spec in specs:
        expr = mapped_name(F.col("reader_name"), spec)
        column_name = (F.when(F.col("sheet_name") == spec.sheet, expr) if column_name is None
                       else column_name.when(F.col("sheet_name") == spec.sheet, expr))
    return named.select(
        "file_id", "sheet_name", "position",
        F.when(F.col("header") != "", F.col("header")).alias("header"),
        column_name.alias("column_name"),
    )
