"""The health register: typing raw delivery lines, finding bad cells, keeping the current row per visit.

A register delivery is a TSV file with one line per visit (``pat_code``).
Lines arrive as text exactly as delivered. Typing is by column name, never by
position, so a reordered file types the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import (
    INTEGER_PATTERN,
    ISO_DATE_PATTERN,
    clean_text,
    parse_decimal,
    parse_int,
    parse_iso_date,
    qcol,
)

# The 22 register columns, in file order.
REGISTER_COLUMNS = (
    "subject_id", "pat_code", "sex", "height", "weight", "bmi", "delproj", "pdatum", "enk",
    "fasta_enk", "fasta_prov", "q_date", "midja", "skol", "skol_mo", "hdl", "ldl", "stg",
    "stg_mo", "blods0", "blods2", "sambo",
)
# Measurement columns read as numbers (a decimal comma is accepted).
REGISTER_NUMBER_COLUMNS = (
    "height", "weight", "bmi", "midja", "skol", "skol_mo", "hdl", "ldl", "stg", "stg_mo", "blods0", "blods2",
)
REGISTER_DATE_COLUMNS = ("pdatum", "q_date")
REGISTER_INT_COLUMNS = ("sambo",)

# Types of the register columns by name.
REGISTER_TYPES = {
    **{c: "string" for c in REGISTER_COLUMNS},
    **{c: "double" for c in REGISTER_NUMBER_COLUMNS},
    **{c: "date" for c in REGISTER_DATE_COLUMNS},
    **{c: "int" for c in REGISTER_INT_COLUMNS},
}

# Sub-cohorts of the register and how many first visits the register assembly takes from each.
SUBCOHORT_QUOTAS = {"VIP": 90, "MA": 5, "MO": 5}


def typed_value(name: str, kind: str | None = None) -> Column:
    """Rule T for one column: trim; empty or NA is null; numbers, dates and ints parsed; bad values null."""
    kind = kind or REGISTER_TYPES.get(name, "string")
    if kind == "double":
        return parse_decimal(name)
    if kind == "date":
        return parse_iso_date(name)
    if kind == "int":
        return parse_int(name)
    return clean_text(name)


def type_register(raw: DataFrame, types: dict[str, str] | None = None, keep=("source_file", "line_no", "file_mtime")) -> DataFrame:
    """Type raw register lines by column name; lineage columns are copied. One output row per input row."""
    types = types or REGISTER_TYPES
    present = set(raw.columns)
    typed = [typed_value(c, types[c]).alias(c) for c in REGISTER_COLUMNS if c in present]
    lineage = [qcol(c) for c in keep if c in present]
    return raw.select(*lineage[:2], *typed, *lineage[2:])


def _fails(name: str, kind: str) -> Column:
    """True when a non-missing value does not parse as its column type."""
    present = clean_text(name).isNotNull()
    return present & typed_value(name, kind).isNull()


def register_quarantine(raw: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """One row per cell whose trimmed value is present but fails its type, plus empty visit dates.

    Columns: source_file, line_no, column, raw_value (the untrimmed original).
    """
    types = types or REGISTER_TYPES
    checks = []
    for name in REGISTER_COLUMNS:
        kind = types.get(name, "string")
        if name not in raw.columns:
            continue
        bad = _fails(name, kind) if kind != "string" else F.lit(False)
        if name == "pdatum":
            bad = bad | (F.trim(qcol(name)) == "") | qcol(name).isNull()
        checks.append(F.struct(F.lit(name).alias("column"), qcol(name).alias("raw_value"), bad.alias("bad")))
    cells = raw.select("source_file", "line_no", F.inline(F.array(*checks)))
    return cells.filter("bad").drop("bad")


def latest_per_key(df: DataFrame, key: str, order: tuple[str, ...], payload: list[str] | None = None) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (first column most significant).

    Written as a grouped ``max`` of a struct rather than a window: the
    aggregate combines on the map side, so a key holding a third of all rows
    is reduced in every input partition before the shuffle.
    """
    payload = [c for c in (payload or df.columns) if c != key and c not in order]
    best = F.max(F.struct(*[qcol(c) for c in order], *[qcol(c) for c in payload])).alias("_best")
    out = df.groupBy(qcol(key)).agg(best)
    return out.select(qcol(key), *[F.col("_best")[c].alias(c) for c in (*order, *payload)])


def current_register(raw: DataFrame, columns: tuple[str, ...] | list[str] = REGISTER_COLUMNS) -> DataFrame:
    """The current register: rule T typing, then one line per trimmed pat_code.

    The kept line has the latest ``file_mtime``, then the larger
    ``source_file``, then the larger ``line_no``. Exact repeats and late
    corrections are handled by the same rule; applying deliveries one at a time
    in file_mtime order gives the same table. Only ``columns`` (plus
    ``pat_code`` and the lineage columns) are typed and carried, since the
    aggregate cannot prune the fields it carries.
    """
    keep = [c for c in REGISTER_COLUMNS if c in set(columns) | {"pat_code"}]
    typed = type_register(raw.select("source_file", "line_no", "file_mtime", *keep))
    payload = [c for c in keep if c != "pat_code"]
    latest = latest_per_key(typed.filter(F.col("pat_code").isNotNull()), "pat_code", ("file_mtime", "source_file", "line_no"), payload)
    return latest.select(*[qcol(c) for c in keep], "source_file", "line_no", "file_mtime")


def infer_column_types(raw: DataFrame, columns=REGISTER_COLUMNS) -> DataFrame:
    """Guess each column's type from all its values, as a text reader that infers types would.

    ``int`` if every present value is an optional minus and digits fitting 64
    bits; else ``double`` if every value is a number with a decimal point (a
    decimal comma fails); else ``date`` if every value is a valid yyyy-mm-dd;
    else ``string``. Missing values (empty, NA) are ignored; a column with only
    missing values is ``string``. Cells are unpivoted to ``(column, value)`` and
    aggregated per column with map-side combining.
    """
    cells = raw.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), qcol(c).alias("v")) for c in columns])))
    t = clean_text(F.col("v"))
    present = t.isNotNull()
    is_int = t.rlike(INTEGER_PATTERN) & t.try_cast("long").isNotNull()
    is_double = t.rlike(r"^-?\d+(\.\d+)?$")
    is_date = t.rlike(ISO_DATE_PATTERN) & F.try_to_date(t, "yyyy-MM-dd").isNotNull()
    stats = cells.groupBy("column").agg(
        F.count_if(present).alias("n_values"),
        F.count_if(~present).alias("n_missing"),
        F.count_if(present & ~is_int).alias("not_int"),
        F.count_if(present & ~is_double & ~is_int).alias("not_double"),
        F.count_if(present & ~is_date).alias("not_date"),
    )
    kind = (
        F.when(F.col("n_values") == 0, "string")
        .when(F.col("not_int") == 0, "int")
        .when(F.col("not_double") == 0, "double")
        .when(F.col("not_date") == 0, "date")
        .otherwise("string")
    )
    return stats.select("column", kind.alias("inferred_type"), "n_values", "n_missing")
