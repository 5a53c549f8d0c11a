"""Each text operator applied to a folder of tables, as ``query(spark, tables_dir)``.

All of them read whole tables and whole texts and return a row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm import alignment, bpe, decontamination, divergence, ngram_model, pii, quality, repeats, runs, search, secrets, simhash, toxicity
from cohortlake.llm.common import stored, text_of
from cohortlake.sources.lake_tables import read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", text_of().alias("text"))


def _fold(folds: int) -> Column:
    """Which of so many folds a document is in, by the checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def _sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages that benchmark items hold too, and in how many items."""
    hits = decontamination.benchmark_hits(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, as a count and a digest, and a digest of the text decoded from them."""
    codec = bpe.SharedCodec(spark.sparkContext, bpe.read_vocabulary())
    tokens = _documents(spark, tables_dir).select("doc_id", bpe.round_trip(F.col("text"), codec).alias("t")).select("doc_id", "t.*")
    return tokens.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), _sha256(F.col("ids")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"))


def _of_kinds(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds mail and network addresses, card and phone numbers, web addresses and accounts."""
    found = _documents(spark, tables_dir).select("doc_id", pii.personal_data(F.col("text")).alias("found"))
    numbers = ("email", "ip", "card", "phone")
    counts = [F.size(_of_kinds("found", k)).cast("long").alias(f"n_{k}") for k in numbers]
    return found.select(
        "doc_id", *counts, _sha256(_listed(_of_kinds("found", *numbers))).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


#: Documents in this fold of four are kept out of training, to measure the model on.
QUALITY_HELD_OUT = 2
#: Documents that score less are rejected.
QUALITY_THRESHOLD = 0.7


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.NeighbourModel:
    """The quality model fitted on the labelled documents outside the held-out fold."""
    labels = read_table(spark, tables_dir, "labels").where(_fold(4) != QUALITY_HELD_OUT)
    return quality.train_quality(docs, labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document from 0 to 1, learned from the labelled ones."""
    docs = _documents(spark, tables_dir)
    model = quality_model(spark, docs, tables_dir)
    scored = docs.select("doc_id", (_fold(4) == QUALITY_HELD_OUT).alias("held_out"), quality.quality_score(model, F.col("text"), spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near duplicates that it belongs to."""
    groups = simhash.near_duplicates(_documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, tokens, keys and other secrets."""
    docs = _documents(spark, tables_dir)
    found = stored(docs.select("doc_id", secrets.candidates(F.col("text")).alias("candidates")), "secret_candidates")
    spans = found.select("doc_id", secrets.secret_spans(found, secrets.train_secrets(docs)).alias("found"))
    counts = [F.size(_of_kinds("found", k)).cast("long").alias(f"n_{k}") for k in secrets.KINDS]
    return spans.select("doc_id", *counts, _sha256(_listed(_of_kinds("found", *secrets.KINDS))).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


#: Documents in this fold of ten are kept out of training, to measure the models on.
HELD_OUT = 0


def toxicity_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How severe the toxic language of each document is, learned from the labelled ones."""
    docs = _documents(spark, tables_dir)
    model = toxicity.train_severity(docs, read_table(spark, tables_dir, "labels").where(_fold(10) != HELD_OUT))
    return docs.select("doc_id", (_fold(10) == HELD_OUT).alias("held_out"), toxicity.severity(model, F.col("text"), spark).alias("s")).select("doc_id", "held_out", "s.*")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of each document under an n-gram model of all documents outside the held-out fold."""
    docs = _documents(spark, tables_dir)
    model = ngram_model.train_ngrams(docs.where(_fold(10) != HELD_OUT))
    scored = docs.select("doc_id", (_fold(10) == HELD_OUT).alias("held_out"), ngram_model.ngram_score(model, F.col("text"), spark).alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")


def related_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match all the words of every hundredth document."""
    docs = _documents(spark, tables_dir)
    return search.search(docs, docs.where("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in long passages that occur again, and a digest of the others."""
    return repeats.without_repeats(_documents(spark, tables_dir)).select("doc_id", "n_words", "n_removed", _sha256(F.col("kept")).alias("kept_sha256"))


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in each document, and how common its overlaps are in all documents."""
    aligned = alignment.align_tokens(_documents(spark, tables_dir), alignment.SharedAligner(spark.sparkContext))
    digest = F.when(F.col("n_a") > 0, _sha256(F.col("groups"))).otherwise("").alias("groups_sha256")
    aligned = stored(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"), "token_alignments")
    n_best, count_sum = (F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum"))
    return aligned.join(alignment.link_strength(aligned, "row"), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", n_best, count_sum, "groups_sha256")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts that mark broken texts, and which documents pass them and resemble their language."""
    return divergence.apply_rules(read_table(spark, tables_dir, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in docs(doc_id, text): how many, the longest, and digests of all and of the other words."""
    found = docs.select("doc_id", runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), _sha256(F.array_join(lines, "")).alias("runs_sha256"),
                         _sha256(F.col("collapsed")).alias("collapsed_sha256"))
    length = -F.col("longest.less")
    return found.select("doc_id", "n_runs", "longest.start", length.alias("length"), "longest.period",
                        F.expr("-longest.less * 1000 div longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
