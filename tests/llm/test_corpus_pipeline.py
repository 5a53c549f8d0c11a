"""Stages of the corpus pipeline on documents whose ids are missing or repeat. All texts are made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

import corpus_pipeline
from cohortlake.llm import bpe
from cohortlake.sources.lake_tables import write_table


def _text(seed):
    return " ".join(random.Random(seed).choices([f"word{i}" for i in range(500)], k=60))


def _kept(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_near_duplicates_are_dropped_by_row(spark):
    a, b, c, d, e = map(_text, range(5))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (2, d), (7, e), (3, e), (None, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row_number_", F.lit("x")).repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert _kept(kept) == sorted([(None, a), (None, b), (1, c), (1, d), (3, e)], key=str)


def test_benchmark_passages_are_dropped_by_row(spark, scratch):
    a, b, c = map(_text, range(3))
    write_table(spark.createDataFrame([(1, a)], "item_id long, text string"), f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, a), (None, b), (1, a), (1, c)], "doc_id long, text string")
    assert _kept(corpus_pipeline.drop_contaminated(spark, docs, scratch)) == sorted([(None, b), (1, c)], key=str)


def test_tokens_take_the_place_of_texts(spark):
    texts = [_text(i) for i in range(600)] + [None, "", "naïve"]
    rows = [(None if i % 7 == 0 else i, t, dt.date(2020, 1, 1), i, "old") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, day date, n_tokens int, token_ids string").coalesce(1)
    tokens = corpus_pipeline.add_tokens(spark, docs, "")
    assert tokens.columns == ["doc_id", "token_ids", "day", "n_tokens"]
    codec = bpe.BytePairCodec(bpe.read_vocabulary())
    found = tokens.collect()
    assert [bytes(r.token_ids) for r in found] == [codec.encode(t or "").tobytes() for t in texts]
    assert [(r.doc_id, r.day, r.n_tokens) for r in found] == [(d, day, len(codec.encode(t or ""))) for d, t, day, _, _ in rows]
    assert corpus_pipeline.add_tokens(spark, docs.limit(0), "").count() == 0


def test_no_codec_is_left_after_tokens_are_added(spark):
    codec = bpe.SharedCodec(spark.sparkContext, bpe.read_vocabulary() + "\n")
    docs = spark.createDataFrame([(_text(i),) for i in range(40)], "text string").repartition(4)
    assert bpe.with_token_ids(docs, codec).where("length(token_ids) > 0").count() == 40
    key = codec.key

    def left(batches):
        for batch in batches:
            yield batch.assign(id=int(key in bpe.SharedCodec._built))

    assert spark.range(40).repartition(4).mapInPandas(left, "id long").where("id > 0").count() == 0
