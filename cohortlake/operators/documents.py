"""Nested metadata documents: flattening, records inside descriptions, variable dictionaries.

Documents arrive as JSON text (see ``cohortlake.sources.documents``) and are
read here with ``from_json`` into ``map<string, variant>``, which keeps the
file's key order and each value's own shape (text, list, record, null).
Everything runs as Spark expressions; no Python per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.columns import bronze_path

ENTRY_MAP = "map<string,variant>"
PLACEHOLDER_FILENAME = "PLACEHOLDER_FILENAME"
# Python's str.split() whitespace, so word counts agree with a plain split.
WHITESPACE = r"[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


def shape(v: str | Column) -> Column:
    """``object``, ``array``, ``null`` or ``scalar`` for a variant value."""
    c = F.col(v) if isinstance(v, str) else v
    s = F.schema_of_variant(c)
    return (
        F.when(c.isNull() | F.is_variant_null(c), "null")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("scalar")
    )


def text(v: str | Column, path: str = "$") -> Column:
    """A value as text: scalars as written, records and lists as JSON text."""
    c = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(c, path, "string")


def children(v: str | Column) -> Column:
    """A record's fields as ``map<string, variant>`` (null for anything else)."""
    c = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(c, "$", ENTRY_MAP)


def as_text_list(v: str | Column) -> Column:
    """A list of texts; a single text counts as a one-item list; null gives an empty list."""
    c = F.col(v) if isinstance(v, str) else v
    return (
        F.when(shape(c) == "array", F.try_variant_get(c, "$", "array<string>"))
        .when(shape(c) == "scalar", F.array(text(c)))
        .otherwise(F.array().cast("array<string>"))
    )


def entries(docs: DataFrame, keys: list[str], doc_col: str = "doc") -> DataFrame:
    """Top-level ``(key, value)`` entries of each document; ``keys`` are carried along."""
    return docs.select(*keys, F.explode(F.from_json(F.col(doc_col), ENTRY_MAP)).alias("key", "value"))


def field(docs: DataFrame, keys: list[str], name: str, doc_col: str = "doc") -> DataFrame:
    """``keys`` plus the variant value of one top-level field (documents without it are dropped)."""
    return docs.select(*keys, F.element_at(F.from_json(F.col(doc_col), ENTRY_MAP), F.lit(name)).alias("value")).filter(
        F.col("value").isNotNull()
    )


def flat_fields(doc: Column) -> Column:
    """A JSON object flattened by one level, as an array of ``struct(key, value)`` in file order.

    A record's field becomes ``parent.child``; a list of n > 1 items ``name1..nameN``;
    a one-item list keeps the bare name; deeper values stay nested. Fields that get
    the same name become one field that lists their values.
    """
    def flatten(entry: Column) -> Column:
        key, value = entry["key"], entry["value"]
        items = F.try_variant_get(value, "$", "array<variant>")
        numbered = F.transform(items, lambda item, i: F.struct(
            F.when(F.size(items) == 1, key).otherwise(F.concat(key, (i + 1).cast("string"))).alias("key"), item.alias("value")))
        named = F.transform(F.map_entries(children(value)), lambda child: F.struct(F.concat_ws(".", key, child["key"]).alias("key"), child["value"].alias("value")))
        kind = shape(value)
        return F.when(kind == "array", numbered).when(kind == "object", named).otherwise(F.array(F.struct(key.alias("key"), value.alias("value"))))

    fields = F.flatten(F.transform(F.map_entries(F.from_json(doc, ENTRY_MAP)), flatten))

    def merged(name: Column) -> Column:
        values = F.transform(F.filter(fields, lambda f: f["key"] == name), lambda f: f["value"])
        return F.struct(name.alias("key"), F.when(F.size(values) == 1, values[0]).otherwise(values.cast("variant")).alias("value"))

    names = F.transform(fields, lambda f: f["key"])
    return F.when(F.size(F.array_distinct(names)) == F.size(names), fields).otherwise(F.transform(F.array_distinct(names), merged))


def flatten_document(docs: DataFrame, keys: list[str], doc_col: str = "doc") -> DataFrame:
    """Name and value rows of each flattened document: ``keys``, ``key``, ``value``."""
    return docs.select(*keys, F.inline(flat_fields(F.col(doc_col))))


def set_field(fields: Column, key: str, value: Column) -> Column:
    """Overwrite one flat field's value (e.g. the placeholder ``dataset.filename``) with a text column."""
    return F.transform(fields, lambda f: F.struct(f["key"].alias("key"), F.when(f["key"] == key, value.cast("variant")).otherwise(f["value"]).alias("value")))


def with_filename(doc: Column, filename: Column) -> Column:
    """A nested JSON document whose ``dataset.filename`` is the given one."""
    fields = F.from_json(doc, ENTRY_MAP)
    dataset = F.coalesce(children(F.element_at(fields, F.lit("dataset"))), F.create_map().cast(ENTRY_MAP))
    dataset = F.map_concat(F.map_filter(dataset, lambda k, v: k != "filename"), F.create_map(F.lit("filename"), filename.cast("variant")))
    return F.to_json(F.map_concat(F.map_filter(fields, lambda k, v: k != "dataset"), F.create_map(F.lit("dataset"), F.to_variant_object(dataset))))


def without_null_attributes(doc: Column) -> Column:
    """A nested JSON document whose records hold no null fields."""
    def filled(_, value: Column) -> Column:
        fields = F.map_filter(children(value), lambda k, v: v.isNotNull() & ~F.is_variant_null(v))
        return F.when(shape(value) == "object", F.to_variant_object(fields)).otherwise(value)

    return F.to_json(F.transform_values(F.from_json(doc, ENTRY_MAP), filled))


def dataset_documents(descriptions: DataFrame, datasets: DataFrame) -> DataFrame:
    """One flat search document per configured dataset, stamped with its real bronze path.

    ``descriptions``: decoded ``(path, doc)``; ``datasets``: the lake settings.
    Output: ``project, dataset, doc, analytics_platform, n_fields, filename``.
    """
    joined = datasets.select(
        "project", "dataset", "meta_dataset_template", bronze_path("project", "dataset", "filename").alias("filename")
    ).join(descriptions.select(F.col("path").alias("meta_dataset_template"), "doc"), "meta_dataset_template", "inner")
    flat = joined.withColumn("fields", set_field(flat_fields(F.col("doc")), "dataset.filename", F.col("filename")))
    platform = F.filter("fields", lambda f: f["key"] == "dataset.analytics_platform")
    # a dataset whose description can't be read keeps its row, without a document
    return flat.select(
        "project", "dataset", F.to_json(F.map_from_entries("fields")).alias("doc"), text(F.get(platform, F.lit(0))["value"]).alias("analytics_platform"),
        F.greatest(F.size("fields"), F.lit(0)).cast("int").alias("n_fields"), "filename")


def descriptions_only(docs: DataFrame) -> DataFrame:
    """Dataset descriptions: files named ``meta_dataset_*``."""
    return docs.filter(F.regexp_extract("path", r"([^/]*)$", 1).startswith("meta_dataset_"))


def investigators(docs: DataFrame) -> DataFrame:
    """Principal investigators of each description, as one record (``pi_no`` null) or numbered records."""
    pi = field(docs, ["path"], "PI")
    single = pi.filter(F.try_variant_get("value", "$.name", "variant").isNotNull()).select(
        "path", F.lit(None).cast("string").alias("pi_no"), F.col("value").alias("rec")
    )
    numbered = (
        pi.filter(F.try_variant_get("value", "$.name", "variant").isNull())
        .select("path", F.explode(children("value")).alias("pi_no", "rec"))
        .filter(shape("rec") == "object")
    )
    recs = single.unionByName(numbered)
    return recs.select(
        "path", "pi_no",
        *[text("rec", f"$.{f}").alias(f) for f in ("name", "email", "uni", "department")],
    )


def ethics_approvals(docs: DataFrame) -> DataFrame:
    """Every ethics approval of every description; the ``comment`` key is a note, not an approval."""
    eth = field(docs, ["path"], "ethics").select("path", F.explode(children("value")).alias("approval_no", "rec"))
    return eth.filter(F.col("approval_no") != "comment").select(
        "path", "approval_no", *[text("rec", f"$.{f}").alias(f) for f in ("type", "dnr", "date", "comment")]
    )


def word_count(c: Column) -> Column:
    """Number of whitespace-separated words."""
    return F.size(F.filter(F.split(c, WHITESPACE), lambda w: w != "")).cast("int")


def publications(docs: DataFrame, key: str = "publicaitons") -> DataFrame:
    """Every publication cited by descriptions (the key as the project spells it), with abstract size."""
    pubs = field(docs, ["path"], key).select("path", F.explode(children("value")).alias("pub_no", "rec"))
    abstract = text("rec", "$.abstract")
    return pubs.select(
        "path", "pub_no", text("rec", "$.doi").alias("doi"), text("rec", "$.pmid").alias("pmid"),
        F.when(abstract.isNotNull(), word_count(abstract)).alias("abstract_words"),
    )


def strip_unicode(c: Column) -> Column:
    return F.regexp_replace(c, "^" + WHITESPACE + "|" + WHITESPACE + "$", "")


def subject_terms(docs: DataFrame) -> DataFrame:
    """``(path, term)``: each description's subject terms, trimmed and lower-cased, empty ones skipped."""
    terms = field(docs, ["path"], "subject_terms").select("path", F.explode(as_text_list("value")).alias("raw"))
    return terms.select("path", F.lower(strip_unicode(F.col("raw"))).alias("term")).filter(
        F.col("term").isNotNull() & (F.col("term") != "")
    )


def tokens(c: Column) -> Column:
    """Maximal runs of Unicode letters, digits and underscore, after lower-casing."""
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def searchable_texts(docs: DataFrame, key: str = "publicaitons") -> DataFrame:
    """``(path, text)``: publication abstracts and subject terms of each description."""
    abstracts = publications_raw(docs, key)
    terms = field(docs, ["path"], "subject_terms").select("path", F.explode(as_text_list("value")).alias("text"))
    return abstracts.unionByName(terms)


def publications_raw(docs: DataFrame, key: str = "publicaitons") -> DataFrame:
    pubs = field(docs, ["path"], key).select("path", F.explode(children("value")).alias("pub_no", "rec"))
    return pubs.select("path", text("rec", "$.abstract").alias("text")).filter(F.col("text").isNotNull())


def vardict_rows(docs: DataFrame, attributes: tuple[str, ...] | None = None) -> DataFrame:
    """One row per variable and alias of each dictionary, with the dictionary's ``dataset.filename``.

    Entries named ``var<n>`` are variables; ``aliases`` may be null, one text
    or a list. Output: ``path, var, id, alias`` and every attribute present in
    the file (as text, null when absent).
    """
    ents = entries(docs, ["path"])
    variables = ents.filter(F.col("key").rlike(r"^var\d+$") & (shape("value") == "object"))
    attrs = variables.select("path", F.col("key").alias("var"), F.explode(children("value")).alias("attr", "v"))
    wide = attrs.groupBy("path", "var").agg(F.map_from_entries(F.collect_list(F.struct("attr", "v"))).alias("m"))
    aliases = F.element_at(F.col("m"), F.lit("aliases"))
    exploded = wide.select(
        "path", "var", "m",
        F.explode_outer(F.when(aliases.isNull(), F.array().cast("array<string>")).otherwise(as_text_list(aliases))).alias("alias"),
    )
    names = attributes or ("class", "derivation", "embargo", "label", "method", "note", "unit", "validation", "verfified")
    return exploded.select(
        "path", "var",
        text(F.element_at(F.col("m"), F.lit("id"))).alias("id"),
        "alias",
        *[text(F.element_at(F.col("m"), F.lit(a))).alias(a) for a in names],
    )


def drop_null_attributes(rows: DataFrame, group: str, attributes: tuple[str, ...] | list[str]) -> DataFrame:
    """Add ``attributes``: a map of the named attribute columns that are non-null somewhere in the row's group.

    Used for dictionaries, whose documents keep only attributes some variable
    of the same file fills in. The per-group set of attribute names is small
    (at most the number of attributes), so it is joined back as is.
    """
    present = (
        rows.select(group, F.explode(F.array(*[F.when(F.col(a).isNotNull(), F.lit(a)) for a in attributes])).alias("_a"))
        .filter(F.col("_a").isNotNull())
        .groupBy(group)
        .agg(F.collect_set("_a").alias("_keep"))
    )
    attrs = F.create_map(*[x for a in attributes for x in (F.lit(a), F.col(a))])
    out = rows.join(present, group, "left").withColumn(
        "attributes", F.map_filter(attrs, lambda k, v: F.coalesce(F.array_contains(F.col("_keep"), k), F.lit(False)))
    )
    return out.drop("_keep")
