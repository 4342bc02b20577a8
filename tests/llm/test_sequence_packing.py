import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridelake.llm.sequence_packing import best_two_fit, pack_pieces, pack_where_cut, packed_documents, token_pieces
from ridelake.llm.token_ids import END_OF_TEXT, tokenizer_path
from tests.llm.texts import odd_documents


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_path()


ODD = ["Don't STOP! İstanbul ΣΑΣ ﬁ x² ½ áb ª º µm naïve, e.g., ... .. , . 中文 字 ’s É. ×. ÷, »., á. x",
       "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> The the THE, the. 1. 1, 1"]


def test_ids_equal_the_tokenizer(spark, path):
    rows = [(n, t) for n, _, t in odd_documents()] + list(enumerate(ODD, 900))
    plain = Tokenizer.from_file(path)
    pieces = token_pieces(spark.createDataFrame(rows, "doc_id long, text string"), path, capacity=64).collect()
    got = defaultdict(list)
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(got[r["doc_id"]]) and r["length"] == len(r["ids"]) // 4 <= 64
        assert r["ids_crc32"] == zlib.crc32(r["ids"])
        got[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert got == {n: plain.encode(t or "", add_special_tokens=False).ids + [END_OF_TEXT] for n, t in rows}


@pytest.mark.parametrize("seed", range(4))
def test_no_sequence_overflows_and_few_are_needed(seed):
    rng = random.Random(seed)
    sizes = np.array([min(100, 1 + int(rng.expovariate(1 / (10 + 10 * seed)))) for _ in range(2000)])
    sequence, offset = best_two_fit(sizes, 100)
    inside = defaultdict(list)
    for s, o, n in zip(sequence, offset, sizes):
        inside[s].append((o, n))
    for held in inside.values():
        held.sort()
        assert held[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(held, held[1:]))
        assert sum(held[-1]) <= 100
    assert len(inside) <= 1.01 * sizes.sum() / 100 + 2


def test_two_smaller_pieces_replace_one():
    # Greedy filling takes 6 and 3; two pieces of 2 fill the gap of 4 completely.
    sequence, _ = best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert len(set(sequence)) == 2 and sequence[0] == sequence[2] == sequence[3] != sequence[1]


def test_stored_documents_are_packed_whole(spark, data_root, path):
    folder = f"{data_root}/sf0.01"
    got = packed_documents(spark, folder).toPandas()
    assert got.doc_id.nunique() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert got.groupby("sequence_id").length.sum().max() <= 4096
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 4096) + 2


def test_packed_where_cut_without_a_shuffle(spark, path, capsys):
    rng = random.Random(5)
    texts = [(n, "a b c " * rng.randrange(40)) for n in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3).checkpoint()
    packed = pack_where_cut(docs, path, 100, capacity=64)
    packed.explain()
    assert "Exchange" not in capsys.readouterr().out
    inside, pieces = defaultdict(list), []
    for r in packed.collect():
        inside[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces.append(tuple(r)[:6])
    assert sorted(pieces) == sorted(map(tuple, token_pieces(docs, path, capacity=64).collect()))
    for held in inside.values():
        held.sort()
        assert held[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(held, held[1:])) and sum(held[-1]) <= 64
    assert len(inside) <= 1.1 * sum(p[3] for p in pieces) / 64 + 12


def test_empty_and_repeated_rows(spark, path):
    docs = spark.createDataFrame([(1, "a b", 5), (1, "a b", 5), (None, None, 5)], "doc_id long, text string, length int")
    got = pack_pieces(token_pieces(docs, path, with_ids=False)).collect()
    assert sorted(r["offset"] for r in got) in ([0, 1, 4], [0, 3, 4], [0, 3, 6])
    assert pack_pieces(token_pieces(docs.where("false"), path, with_ids=False)).count() == 0
