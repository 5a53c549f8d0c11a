"""Silver metadata files hold what the tables hold, each at its path."""

from __future__ import annotations

import json
from collections import Counter

from cohortlake.plans.silver_metadata import publish_silver_metadata
from cohortlake.sources.lake_tables import write_table

# made up for the test: a description, a dictionary and analytes with text that delimited files tend to change
DESCRIPTION = "subject_terms: [a, b]\ndataset:\n  filename: PLACEHOLDER_FILENAME\n  datatype: x\nday: 2020-01-01\nnone: null\n"
DICTIONARY = "dataset:\n  filename: PLACEHOLDER_FILENAME\nvar1:\n  id: a\n  aliases: null\n  unit: kg\n  note: null\n"


def test_files_of_small_tables(spark, scratch):
    def put(name, rows, schema):
        write_table(spark.createDataFrame(rows, schema), f"{scratch}/{name}.parquet")

    put("meta_files", [("/t/d.yaml", DESCRIPTION), ("/t/r.yaml", DESCRIPTION), ("/t/meta_h_vardict.yaml", DICTIONARY)], "path string, body string")
    put("lake_datasets", [("p", "d1", "olink", "a+b.csv", "/t/d.yaml"), ("p", "d2", "metabolon", "m.xlsx", "/t/d.yaml"),
                          ("p", "d3", "olink", "none.csv", "/t/missing.yaml"), ("register", None, "register", "r_*.tsv", "/t/r.yaml")],
        "project string, dataset string, data_type string, filename string, meta_dataset_template string")
    olink, metabolon = "/lake/1_bronze/p/d1/a+b.csv", "/lake/1_bronze/p/d2/m.xlsx"
    put("olink_rows", [(olink, i, "O1", "P", "NA", 'x "y"\tz') for i in range(3)] + [(olink, 4, "O2", None, "", "-1")],
        "source_file string, line_no long, OlinkID string, UniProt string, Assay string, Panel string")
    put("analyte_annotations", [(7, "NA", None, 1.5, metabolon), (8, "line\nbreak", "007", None, metabolon)],
        "CHEM_ID long, CHEMICAL_NAME string, CAS string, mass double, source_file string")

    files = Counter((r["silver_path"], json.dumps(json.loads(r["doc"]), sort_keys=True)) for r in publish_silver_metadata(spark, scratch).collect())
    described = {"subject_terms": ["a", "b"], "day": "2020-01-01", "none": None}
    register = "/lake/1_bronze/register/r_*.tsv"
    expected = [
        ("/lake/2_silver/p/d1/meta_file_d1_olink.yaml", described | {"dataset": {"filename": olink, "datatype": "x"}}),
        ("/lake/2_silver/p/d2/meta_file_d2_metabolon.yaml", described | {"dataset": {"filename": metabolon, "datatype": "x"}}),
        ("/lake/2_silver/register/meta_file_register.yaml", described | {"dataset": {"filename": register, "datatype": "x"}}),
        ("/lake/2_silver/register/meta_h_vardict.yaml", {"dataset": {"filename": register}, "var1": {"id": "a", "unit": "kg"}}),
        ("/lake/2_silver/p/d1/meta_analytes_d1_olink.tsv", {"OlinkID": "O1", "UniProt": "P", "Assay": "NA", "Panel": 'x "y"\tz', "dataset.filename": olink}),
        ("/lake/2_silver/p/d1/meta_analytes_d1_olink.tsv", {"OlinkID": "O2", "UniProt": None, "Assay": "", "Panel": "-1", "dataset.filename": olink}),
        ("/lake/2_silver/p/d2/meta_analytes_d2_metabolon.tsv", {"CHEM_ID": 7, "CHEMICAL_NAME": "NA", "CAS": None, "mass": 1.5, "dataset.filename": metabolon}),
        ("/lake/2_silver/p/d2/meta_analytes_d2_metabolon.tsv", {"CHEM_ID": 8, "CHEMICAL_NAME": "line\nbreak", "CAS": "007", "mass": None, "dataset.filename": metabolon}),
    ]
    assert files == Counter((path, json.dumps(doc, sort_keys=True)) for path, doc in expected)


def test_files_of_the_lake(spark, tables_dir):
    rows = publish_silver_metadata(spark, tables_dir).collect()
    tables = {t: spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("lake_datasets", "olink_rows", "analyte_annotations")}
    proteins = tables["olink_rows"].select("source_file", "OlinkID", "UniProt", "Assay", "Panel").distinct().count()
    assert sum(r["silver_path"].endswith("_olink.tsv") for r in rows) == proteins
    assert sum(r["silver_path"].endswith("_metabolon.tsv") for r in rows) == tables["analyte_annotations"].count()
    assert sum("/meta_file_" in r["silver_path"] for r in rows) == tables["lake_datasets"].count()
