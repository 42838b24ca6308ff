import random

import corpus_pipeline
from tests.llm.rows import documents, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_apply_their_decisions(spark, tmp_path):
    rng = random.Random(3)
    item = words(rng, 40)
    texts = {i: "\n".join(words(rng, 30) for _ in range(4)) for i in range(60)}
    texts[20] = texts[10].replace("\n", " \n", 1) + "\nthe end"
    texts[30] += "\n" + item
    texts[40] = "short"
    texts[50] = texts[0]  # nothing is left of it once its lines stand in one document only
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", "), name
    assert {r["doc_id"] for r in docs.collect()} - {20} == set(range(60)) - {20, 30, 40, 50}
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in out} <= set(texts) - {30, 40, 50}
    words_of = {s: sum(len(r["text"].split()) for r in out if r["source"] == s) for s in ("s0", "s1", "s2")}
    assert words_of["s0"] * 2 - words_of["s1"] < 500 and words_of["s0"] * 3 - words_of["s2"] < 500


def test_odd_and_empty_tables(spark, tmp_path):
    for name, rows in (("odd", documents()), ("empty", [])):
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        assert (corpus_pipeline.run(spark, folder).count() > 0) == bool(rows)
