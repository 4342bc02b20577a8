import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridelake.llm.token_ids import END_OF_TEXT, tokenizer_path
from ridelake.llm.training_shards import document_shards, permute, read_slots, write_training_shards
from tests.llm.texts import odd_documents


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 1000, 4097])
def test_slots_are_a_permutation_fixed_by_the_key(size):
    slots = permute(np.arange(size), size, 5)
    assert sorted(slots) == list(range(size))
    assert size < 17 or (slots.tolist() != permute(np.arange(size), size, 6).tolist() and slots.tolist() != list(range(size)))


def test_shards_give_back_every_id(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    plain = Tokenizer.from_file(tokenizer_path())
    rows = [(n, t) for n, _, t in odd_documents()]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, slot int, ids int").repartition(3)
    # Without a scheme, the folder is on the file system that Spark is configured with.
    index = write_training_shards(docs, f"{tmp_path}/shards", f"{tmp_path}/work", tokenizer_path(), length=64, shard=8).collect()
    folder = f"file://{tmp_path}/shards"
    index.sort(key=lambda r: r["slot"])
    assert [r["slot"] for r in index] == list(range(len(index))) and all(r["shard"] == r["slot"] // 8 for r in index)
    read = list(read_slots(folder, 0, len(index), 64, 8))
    assert all(np.array_equal(a, b) for a, b in zip(read[11:], read_slots(folder, 11, len(index) - 11, 64, 8)))
    stream = np.concatenate([read[r["slot"]][:r["length"]] for r in sorted(index, key=lambda r: r["sequence"])])
    want = {n: plain.encode(t or "", add_special_tokens=False).ids + [END_OF_TEXT] for n, t in rows}
    order = list(dict.fromkeys(n for r in sorted(index, key=lambda r: r["sequence"]) for n in r["doc_ids"]))
    assert sorted(order) == sorted(want)
    assert stream.tolist() == [i for n in order for i in want[n]]


def test_stored_and_empty_documents(spark, data_root, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = f"{data_root}/sf0.001"
    got = document_shards(spark, folder).toPandas()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert sorted({n for ids in got.doc_ids for n in ids}) == sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert (got.length < 4096).sum() <= 1
    none = write_training_shards(docs.where("false"), f"file://{tmp_path}/none", f"file://{tmp_path}/work", tokenizer_path())
    assert none.count() == 0
