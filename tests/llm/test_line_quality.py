import re
import textwrap

import pytest

from ridelake.llm.line_quality import LineRules, clean_lines, document_quality
from tests.llm.texts import odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    seen, repeated = {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i:i + 8]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            repeated |= {i + k for i in places for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), failed)


COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def test_measures_equal_a_plain_count(spark):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r["doc"]["doc_id"]: tuple(r[c] for c in COLUMNS) for r in clean_lines(docs).collect()}
    assert got == {n: measures(t) for n, _, t in rows}


def test_measures_of_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in document_quality(spark, folder).collect()}
    assert got == {n: measures(t) for n, t in texts.items()}


def test_bad_lines_go_and_prose_stays(spark):
    prose = "It was a quiet morning, and the boats lay still in the harbour while the town woke up.\n" \
            "Later the wind rose; nobody minded, because the nets were full already."
    junk = "Home | News | Sport | Contact\nAll rights reserved.\n" + "thing " * 60
    docs = spark.createDataFrame(
        [(1, prose, "k", 7), (2, prose + "\nHome | News | Sport", "k", 7), (3, junk + "\n" + prose, "k", 7), (1, prose, "k", 7)],
        "doc_id long, text string, kept string, n_words int")
    got = clean_lines(docs).collect()
    by_id = {r["doc"]["doc_id"]: r for r in got}
    assert len(got) == 4 and by_id[1]["kept"] and by_id[2]["kept"] and not by_id[3]["kept"]
    assert by_id[1]["clean_text"] == prose == by_id[2]["clean_text"]
    assert by_id[1]["doc"]["kept"] == "k" and by_id[1]["doc"]["n_words"] == 7


@pytest.mark.parametrize("width", [40, 70, 160])
def test_wrapped_prose_keeps_every_line(spark, width):
    prose = [
        "The old ferry that used to carry farmers and their animals across the lake every morning before sunrise "
        "was sold to a museum last spring, where visitors can now walk through the engine room and read the letters "
        "that the crew wrote home during the long winters when the ice kept them in the harbour for weeks.",
        "Nobody on the island expected the new bridge to change the daily life of the village as much as it did. "
        "Children who had never seen a traffic light before the summer now wait at one on their way to school, and "
        "the baker sells more bread to people passing through than to the neighbours who have known the shop for years."]
    text = "\n\n".join(["What the bridge changed", *[textwrap.fill(p, width) for p in prose], "- bread and rolls\n- fresh milk"])
    junk = textwrap.fill("thing house table green " * 60, width=90)
    docs = spark.createDataFrame([(1, text), (2, f"{text}\n\n{junk}\n\n# $ % & *")], "doc_id long, text string")
    got = {r["doc"]["doc_id"]: r["clean_text"] for r in clean_lines(docs).collect()}
    assert got[1] == text == got[2].rstrip()


def test_lost_share_decides_and_empty_tables_pass(spark):
    text = "menu | home | news | about\n" * 1 + "A line of plain words that ends as it should, with a full stop and nothing else to say."
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert clean_lines(docs, LineRules(max_lost=0.5)).first()["kept"]
    assert not clean_lines(docs, LineRules(max_lost=0.1)).first()["kept"]
    assert clean_lines(docs.where("false")).count() == 0
