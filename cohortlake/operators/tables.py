"""General table operators: projection, lineage stamps, key filters, visits, lookups, quotas."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.columns import code_text, double_code_text, qcol


def project_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] = (), drop_suffix: str | None = None,
                    rename: dict[str, str] | None = None, after: dict[str, str] | None = None) -> DataFrame:
    """Keep, drop (by name or suffix), rename and move columns, as one ``select``.

    ``after`` maps a column to the column it should follow.
    """
    rename = rename or {}
    cols = [c for c in (keep or df.columns) if c not in drop and not (drop_suffix and c.endswith(drop_suffix))]
    for c, anchor in (after or {}).items():
        if c in cols and anchor in cols:
            cols.remove(c)
            cols.insert(cols.index(anchor) + 1, c)
    return df.select(*[qcol(c).alias(rename.get(c, c)) for c in cols])


def stamp_lineage(df: DataFrame, filename: str | Column | None = None, **constants) -> DataFrame:
    """Add ``dataset.filename`` (a literal, a column, or the scanned file) and constant attributes."""
    if filename is None:
        fcol = F.col("_metadata.file_path")
    elif isinstance(filename, str):
        fcol = F.lit(filename)
    else:
        fcol = filename
    return df.withColumns({"dataset.filename": fcol, **{k: F.lit(v) for k, v in constants.items()}})


def filter_study_samples(df: DataFrame, col: str, regex: str, negate: bool = False) -> DataFrame:
    """Study rows by a regex on one column; ``negate`` keeps rows that do not match. Nulls fall on neither side."""
    m = qcol(col).rlike(regex)
    return df.filter(qcol(col).isNotNull() & (~m if negate else m))


def filter_keys(df: DataFrame, col: str, keys) -> DataFrame:
    """Rows whose key is in a set: a list uses ``isin``, a DataFrame a semi join."""
    if isinstance(keys, DataFrame):
        k = keys.select(qcol(keys.columns[0]).alias(col)).distinct()
        return df.join(k, on=col, how="left_semi")
    return df.filter(qcol(col).isin(list(keys)))


def cast_to_text(df: DataFrame, cols=("sample_freezethaw", "sample_fasting", "icd_o", "data_id", "event_type", "event_fasting")) -> DataFrame:
    """Force code columns to text, skipping absent ones; 3 and 3.0 give '3'."""
    kinds = dict(df.dtypes)
    return df.withColumns({c: double_code_text(c) if kinds[c] in ("double", "float") else code_text(c) for c in cols if c in kinds})


VISIT_PATTERN = r"^vip(\d{2})_(\w+)$"


def unpivot_visits(df: DataFrame, id_cols: list[str], pattern: str = VISIT_PATTERN, name: str = "VIP_yr",
                   types: dict[str, str] | None = None) -> DataFrame:
    """Wide visit columns to one row per visit, several measures at once.

    ``vip40_date``, ``vip40_weight`` ... become rows ``VIP_yr='40'`` with
    columns ``date``, ``weight`` ...; a visit whose measures are all null still
    gives a row. Pure projection (``inline`` of an array of structs): no shuffle.
    """
    rx = re.compile(pattern)
    visits: dict[str, dict[str, str]] = {}
    measures: list[str] = []
    for c in df.columns:
        m = rx.match(c)
        if m:
            visits.setdefault(m.group(1), {})[m.group(2)] = c
            if m.group(2) not in measures:
                measures.append(m.group(2))
    structs = []
    for v in sorted(visits):
        fields = [F.lit(v).alias(name)]
        for meas in measures:
            src = visits[v].get(meas)
            fields.append((qcol(src) if src else F.lit(None)).alias(meas))
        structs.append(F.struct(*fields))
    return df.select(*[qcol(c) for c in id_cols], F.inline(F.array(*structs)))


def pick_visit(label: Column, measure: str, visits=("40", "50", "60"), prefix: str = "vip") -> Column:
    """The wide column for a per-row visit label: '40yrs' picks ``vip40_<measure>``; other labels give null."""
    out = None
    for v in visits:
        cond = label == F.lit(f"{v}yrs")
        out = F.when(cond, qcol(f"{prefix}{v}_{measure}")) if out is None else out.when(cond, qcol(f"{prefix}{v}_{measure}"))
    return out


def lookup_reference(ids: DataFrame, reference: DataFrame, columns: list[str], id_col: str = "subject_id") -> DataFrame:
    """One attribute per id, as text; unknown ids give null. ``ids`` is de-duplicated first."""
    distinct_ids = ids.select(qcol(id_col)).distinct()
    ref = reference.select(qcol(id_col), *[code_text(c).alias(c) for c in columns])
    return distinct_ids.join(ref, on=id_col, how="left")


def enrich_left(df: DataFrame, dim: DataFrame, on: str, columns: dict[str, str], dim_on: str | None = None) -> DataFrame:
    """Left join bringing in renamed dimension columns (``{new_name: dim_column}``); null keys match each other."""
    dim_on = dim_on or on
    d = dim.select(qcol(dim_on).alias("_k"), *[qcol(src).alias(new) for new, src in columns.items()])
    return df.join(d, qcol(on).eqNullSafe(F.col("_k")), "left").drop("_k")


def first_n_per_group(df: DataFrame, group: str, quotas: dict[str, int], order: list[Column], rank_name: str = "rank") -> DataFrame:
    """First n rows of each named group, with its own n; groups without a quota give none.

    The rank filter uses the largest quota as a literal bound, which lets
    Spark apply the limit inside each input partition before the shuffle
    (``WindowGroupLimit``), so a group holding most rows sends only its top rows.
    """
    top = max(quotas.values()) if quotas else 0
    quota = F.create_map(*[x for k, v in quotas.items() for x in (F.lit(k), F.lit(v))])
    w = Window.partitionBy(qcol(group)).orderBy(*order)
    ranked = df.filter(qcol(group).isin(list(quotas))).withColumn(rank_name, F.row_number().over(w))
    return ranked.filter(F.col(rank_name) <= top).filter(F.col(rank_name) <= F.element_at(quota, qcol(group)))
