"""Token alignments against a plain version that compares every token of one list with every one of the other. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlake.llm import alignment, queries
from cohortlake.sources.lake_tables import write_table

ODD = ["a", " ", " a", "a ", "a   b", "a\n \nb", "\tx \t\n c", "▁a ", "x ▁y", "<s> <|endoftext|>", "<0x41>", "a\0b", "漢字 naïve\n\n  x", "é" * 50,
       "it's 12,5 % — don’t", "a\x1f b", "a  b", "#include  <x>", "w" * 400]


@pytest.fixture(scope="module")
def aligner():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{alignment.VOCABULARY_FILE}", encoding="utf-8") as a, open(f"{folder}/{alignment.PIECE_FILE}", "rb") as b:
        return alignment.Aligner(a.read(), b.read())


@pytest.fixture(scope="module")
def tokenizer():
    loaded = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], alignment.VOCABULARY_FILE))
    loaded.encode_special_tokens = True
    return loaded


def plain(text, aligner, tokenizer):
    """(n_a, n_b, n_groups, n_links, groups, links)"""
    if not text:
        return 0, 0, 0, 0, "", {}
    sides = []
    for ids, spelled in ((tokenizer.encode(" " + text, add_special_tokens=False).ids, aligner.bytes_a), (aligner.pieces.encode(text), aligner.bytes_b)):
        end, spans = 0, []
        for i in ids:
            spans.append((end, end := end + len(spelled[i]), i))
        sides.append(spans)
        if b"".join(spelled[i] for i in ids) != (" " + text).encode():
            return 0, 0, 0, 0, "", {}
    a, b = sides
    groups, start = [], 0
    for end in sorted({x[1] for x in a} & {x[1] for x in b}):
        groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in sides))
        start = end
    links = Counter((i, j) for s, e, i in a for s2, e2, j in b if s < e2 and s2 < e)
    return len(a), len(b), len(groups), sum(links.values()), ";".join(groups), links


def test_alignment_of_texts(aligner, tokenizer):
    rng = random.Random(7)
    words = "river Étage café lamp, GREEN wall. under-fish paper\n cloud seven it's naïve über 42 x-ray internationalisation".split(" ")
    texts = ["", *ODD, *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)),
             *("".join(rng.choices(" \n\t ab'sé漢1. ", k=rng.randint(1, 14))) for _ in range(300))]
    for _ in range(2):  # the second time, words are looked up
        for text, (*counts, pairs, times) in zip(texts, aligner.align(texts)):
            found = {(int(p) >> 32, int(p) & 0xFFFFFFFF): int(n) for p, n in zip(pairs, times)}
            assert (*counts, found) == plain(text, aligner, tokenizer), text
    assert list(aligner.encode(texts)) == list(aligner.encode_by_words(texts))


def test_very_long_runs_of_blanks(aligner):
    text = " " * 1_000_000 + "x"
    (n_a, n_b, n_groups, n_links, _, _, _), = aligner.align([text])
    assert n_a > 1 and n_b > 1 and n_links == n_a + n_b - n_groups


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = ["the lamp stands", "the river", "the river", None, "", *ODD]
    write_table(spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, pairs string, row int"), f"{folder}/documents.parquet")
    return folder, texts


def test_query_counts_links_over_all_documents(spark, tables, aligner, tokenizer):
    folder, texts = tables
    expected = [plain(t, aligner, tokenizer) for t in texts]
    n_docs = Counter(pair for e in expected for pair in e[5])
    highest = Counter()
    for (a, _), n in n_docs.items():
        highest[a] = max(highest[a], n)
    rows = {r.doc_id: r for r in queries.token_alignments(spark, folder).collect()}
    assert len(rows) == len(texts)
    for i, (n_a, n_b, n_groups, n_links, groups, links) in enumerate(expected):
        best = sum(n for pair, n in links.items() if n_docs[pair] == highest[pair[0]])
        assert tuple(rows[i])[:7] == (i, n_a, n_b, n_groups, n_links, best, sum(n * n_docs[pair] for pair, n in links.items()))
        assert (rows[i].groups_sha256 == "") == (n_a == 0)


def test_rare_pairs_are_joined_by_shuffling(spark, tables, monkeypatch):
    folder, _ = tables
    before = {tuple(r) for r in queries.token_alignments(spark, folder).collect()}
    monkeypatch.setattr(alignment, "BROADCAST_ROWS", 20)
    assert {tuple(r) for r in queries.token_alignments(spark, folder).collect()} == before


def test_no_documents_repeated_rows_and_missing_ids(spark):
    shared = alignment.SharedAligner(spark.sparkContext)
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert alignment.align_tokens(rows, shared).where("n_groups = 2").count() == 3
    none = alignment.align_tokens(rows.limit(0), shared).withColumn("row", F.lit(1))
    assert none.count() == 0 and alignment.link_strength(none, "row").count() == 0
