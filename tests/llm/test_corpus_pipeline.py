import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ridelake.llm.sequence_packing import join_sequences
from ridelake.llm.token_ids import END_OF_TEXT, tokenizer_path
from tests.llm.texts import odd_documents, prose


@pytest.fixture(autouse=True)
def needs_tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")


def test_each_step_works_on_what_the_last_one_kept(spark):
    rng = random.Random(8)
    good = [(n, "web" if n % 2 else "books", prose(rng, 80)) for n in range(100, 140)]
    copies = [(200 + n, "web", good[0][2]) for n in range(5)]
    # The password is made up.
    secret = [(300, "web", good[1][2] + " extra words password=0123456789abcdef0123. " + prose(rng, 60))]
    docs = spark.createDataFrame([(*r, 1) for r in odd_documents() + good + copies + secret],
                                 "doc_id long, source string, text string, n_chars long")
    seen = {}
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs, columns = step(spark, docs, ""), docs.columns
        assert docs.columns == columns
        docs = docs.checkpoint()
        seen[name] = {r["doc_id"]: r for r in docs.collect()}
    kept = set(seen["near-duplicate removal"])
    assert {n for n, *_ in good} | {300} <= set(seen["quality rules"]) and 9 not in seen["quality rules"]
    assert kept & {100, *range(200, 205)} == {100}
    assert "[secret]" in seen["secret scan"][300]["text"] and set(seen["secret scan"]) == kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r["doc_id"] for r in packed.collect()} == set(seen["source mix"]) <= kept
    # Reading the sequences back gives the ids of every text the mix took, in whole.
    plain, texts = Tokenizer.from_file(tokenizer_path()), Counter()
    for r in join_sequences(packed).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        # Only pieces that fill a sequence alone have no end.
        ends = [k + 1 for k, n in enumerate(ids) if n == END_OF_TEXT] or [4096]
        assert len(ids) <= 4096 and len(ends) == len(r["doc_ids"])
        texts.update((n, tuple(ids[a:b])) for n, a, b in zip(r["doc_ids"], [0, *ends], ends))
    want = Counter()
    for r in docs.collect():
        ids = (*plain.encode(r["text"], add_special_tokens=False).ids, END_OF_TEXT)
        want.update((r["doc_id"], ids[k:k + 4096]) for k in range(0, len(ids), 4096))
    assert texts == want


def test_stored_and_empty_documents(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").count() > 0
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("false")
    for _, step in corpus_pipeline.STAGES:
        rows = step(spark, docs, "")
        assert rows.count() == 0


def test_copies_that_agree_by_four_fifths_go(spark):
    words = prose(random.Random(3), 160, 10 ** 6).split()
    changed = [f"new{n}" if n in (40, 80, 120) else w for n, w in enumerate(words)]      # 141 of 171 shingles are shared
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.keep_first_copies(spark, docs, "").collect()] == [1]


def test_repeated_rows_are_kept_once_and_masked(spark):
    # The tokens are made up.
    texts = [prose(random.Random(n), 60) + f"token=abcdefghijkl{n} and token=mnopqrstuvwx{n} end" for n in (1, 2)]
    docs = spark.createDataFrame([(1, texts[0], 9), (1, texts[0], 9), (1, texts[1], 9)], "doc_id long, text string, n_chars long")
    hidden = [r["text"] for r in corpus_pipeline.hide_secrets(spark, docs, "").collect()]
    assert len(hidden) == 3 and all(t.endswith("[secret] and [secret] end") for t in hidden)
    assert corpus_pipeline.keep_first_copies(spark, docs.where(docs["text"] == texts[0]), "").count() == 1
