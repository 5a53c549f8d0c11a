"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Names with dots (``dataset.filename``) are part of the lake's output format;
``qcol`` quotes them so Spark does not read the dot as a struct field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mean "no value" in delivered text files.
MISSING_TOKENS = ("", "NA")

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
INTEGER_PATTERN = r"^-?\d+$"
# A number as people write it; the cast alone would also take 12d, NaN and Infinity.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def qcol(name: str) -> Column:
    """A column by its literal name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_col(c: str | Column) -> Column:
    return qcol(c) if isinstance(c, str) else c


def sql_name(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def _clean_sql(name: str) -> str:
    q = sql_name(name)
    return f"CASE WHEN trim({q}) IN ('', 'NA') THEN NULL ELSE trim({q}) END"


# Typing rules are written as SQL text when the input is a column name: the whole
# expression is built in one call instead of one call per operator.

def clean_text(c: str | Column) -> Column:
    """Trimmed text; empty or ``NA`` becomes null."""
    if isinstance(c, str):
        return F.expr(_clean_sql(c))
    t = F.trim(c)
    return F.when(t.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(t)


def parse_decimal(c: str | Column) -> Column:
    """A number that may use a decimal comma: trim, comma to point, then read; unparsable is null."""
    if isinstance(c, str):
        t = f"replace({_clean_sql(c)}, ',', '.')"
        return F.expr(f"CASE WHEN {t} RLIKE '{NUMBER_PATTERN}' THEN try_cast({t} AS DOUBLE) END")
    t = F.replace(clean_text(c), F.lit(","), F.lit("."))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_int(c: str | Column) -> Column:
    """A whole number in text, after trimming; anything else is null."""
    if isinstance(c, str):
        return F.expr(f"try_cast({_clean_sql(c)} AS INT)")
    return clean_text(c).try_cast("int")


def parse_iso_date(c: str | Column) -> Column:
    """A date written exactly as yyyy-mm-dd and valid on the calendar; else null."""
    if isinstance(c, str):
        t = _clean_sql(c)
        return F.expr(f"CASE WHEN {t} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN try_to_date({t}, 'yyyy-MM-dd') END")
    t = clean_text(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def code_text(c: str | Column) -> Column:
    """A code as text, as Spark prints it; see ``double_code_text`` for codes held as doubles."""
    col = as_col(c)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(col.cast("string"))


def double_code_text(c: str | Column) -> Column:
    """Text of a double code: whole values through long so they print without '.0'."""
    col = as_col(c)
    return F.when((col == F.rint(col)) & (F.abs(col) < 1e37), col.cast("decimal(38,0)").cast("string")).otherwise(col.cast("string"))


def format_subject_id(n: str | Column, prefix: str = "p", width: int = 7) -> Column:
    """``1`` gives ``p0000001``; numbers longer than the width are kept whole."""
    return F.format_string(f"{prefix}%0{width}d", as_col(n).cast("long"))


def subject_number(subject_id: str | Column, prefix: str = "p") -> Column:
    """The integer after the prefix of a subject id (``p0000042`` gives 42)."""
    return F.regexp_extract(as_col(subject_id), rf"^{prefix}(\d+)$", 1).try_cast("long")


def body_mass_index(weight_kg: str | Column, height_cm: str | Column) -> Column:
    """weight / (height / 100)^2; null when either is null or the height is 0."""
    h = as_col(height_cm) / F.lit(100.0)
    return F.try_divide(as_col(weight_kg), h * h)


def reanchor_dates(anchor: str | Column, other: str | Column, new_anchor: str | Column) -> tuple[Column, Column]:
    """Move a pair of dates onto a new anchor.

    Returns ``(offset_days, new_other)`` where ``offset_days = anchor - other``
    and ``new_other = new_anchor + offset_days``. The gap is added, not
    subtracted, as the register assembly has always done, so the two dates
    swap order. Any null gives nulls.
    """
    offset = F.datediff(as_col(anchor), as_col(other))
    return offset, F.date_add(as_col(new_anchor), offset)


def bronze_path(project: str | Column, dataset: str | Column, filename: str | Column, root: str = "/lake") -> Column:
    """``/lake/1_bronze/<project>/<dataset>/<filename>``, without the dataset level when it is null."""
    p, d, f = as_col(project), as_col(dataset), as_col(filename)
    return F.when(d.isNull(), F.concat_ws("/", F.lit(root + "/1_bronze"), p, f)).otherwise(
        F.concat_ws("/", F.lit(root + "/1_bronze"), p, d, f)
    )


# Lake paths: /<root>/<layer>/<project>[/<dataset>]/<file>
_PATH_4 = r"^/([^/]+)/([^/]+)/([^/]+)/([^/]+)/([^/]+)$"
_PATH_3 = r"^/([^/]+)/([^/]+)/([^/]+)/([^/]+)$"


def parse_lake_path(path: str | Column) -> dict[str, Column]:
    """Split a lake path into layer, project, dataset (null at three levels), file name, stem and index name."""
    p = as_col(path)
    four = p.rlike(_PATH_4)
    three = p.rlike(_PATH_3)
    layer = F.when(four, F.regexp_extract(p, _PATH_4, 2)).when(three, F.regexp_extract(p, _PATH_3, 2))
    project = F.when(four, F.regexp_extract(p, _PATH_4, 3)).when(three, F.regexp_extract(p, _PATH_3, 3))
    dataset = F.when(four, F.regexp_extract(p, _PATH_4, 4))
    file_name = F.regexp_extract(p, r"([^/]*)$", 1)
    stem = F.when(file_name.contains("."), F.regexp_replace(file_name, r"\.[^.]*$", "")).otherwise(file_name)
    return {
        "layer": layer,
        "project": project,
        "dataset": dataset,
        "file_name": file_name,
        "stem": stem,
        "index_name": F.concat(stem, F.lit(".ndjson")),
    }
