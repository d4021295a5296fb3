"""The corpus pipeline over small made-up tables with odd rows and clashing columns."""

import random

import pytest

import corpus_pipeline

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, drop string, of_doc int, n_lines string, "
           "component_id long, tags map<string,int>")


def made_up_texts():
    """Made-up documents of random words: a near copy, a repeated line, a benchmark passage and toxic ones."""
    r = random.Random(12)

    def words(n):
        return [f"{r.choice('bcdfg')}{r.choice('aeiou')}{r.choice('lmnrst')}{r.randrange(900)}" for _ in range(n)]

    texts = {k: " ".join(words(60)) for k in range(400)}
    texts[3] = "\n".join(words(60))  # lines too short to count as repeated
    texts[500] = texts[3] + "\nmore"
    texts[501] = texts[4] + "\n" + " ".join(words(50))
    leaked = " ".join(words(14))
    texts[502] = " ".join(words(30)) + " " + leaked + " " + " ".join(words(30))
    for k in range(600, 660):
        texts[k] = " ".join(words(20) + ["vilebad", "awfulbad", "nastybad"] * 8 + words(20))
    return texts | {700: None, 701: ""}, leaked


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts, leaked = made_up_texts()
    rows = [(k, t, "en", "web", len(t or ""), "d", 7, "many", -1, {"a": 1}) for k, t in texts.items()]
    spark.createDataFrame(rows + [rows[5], (None, texts[6], "en", "web", 1, "d", 7, "many", -1, None)], COLUMNS).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", leaked), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(k, 1, int(k >= 600)) for k in texts if k < 700], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder


def test_stages_keep_columns_and_decide_each_document(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts, _ = made_up_texts()
    gone = [set(range(600, 660)), set(), {500}, {502}]
    for (_, stage), left_out in zip(corpus_pipeline.STAGES, gone):
        before = {r.doc_id for r in docs.collect()}
        docs = stage(spark, docs, folder).checkpoint()
        rows = docs.collect()
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        assert before - {r.doc_id for r in rows} == left_out
        assert all((r.drop, r.of_doc, r.n_lines, r.component_id) == ("d", 7, "many", -1) for r in rows)
    rows = {r.doc_id: r for r in docs.collect()}
    assert docs.count() == len(rows) and rows[501].text == texts[501].split("\n")[1] and rows[501].n_chars == len(rows[501].text)


def test_pipeline_returns_the_tokens(spark, folder):
    from immolake.llm import bpe
    found = corpus_pipeline.run(spark, folder).collect()
    assert len({r.doc_id for r in found}) == len(found) and {700, 701, None} <= {r.doc_id for r in found}
    for r in found:
        assert len(r.ids) == 4 * r.n_tokens
        assert bpe.decode_ids(bytes(r.ids), f"{bpe.tokenizer_folder(None)}/{bpe.RANKS}").decode() == (r.text or "")


def test_pipeline_of_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
