"""The stages that prepare documents for training, one after another."""

from llm.rows import prose

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect(spark, tmp_path):
    # Made-up documents: clean ones, a copy, junk, a benchmark leak and an address.
    clean = {i: prose(i, 90) for i in range(8)}
    item = prose(50, 20)
    texts = clean | {
        10: clean[0] + " more",
        11: " ".join(["again"] * 90),
        12: f"{prose(60, 60)} {item} {prose(61, 20)}",
        13: f"{prose(62, 70)} write to ann@host.org now",
        14: None,
    }
    rows = [(i, t, "en", "src", len(t or "")) for i, t in texts.items()]
    rows += [rows[1], (None, prose(70, 90), None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "'kept' as copy", "1 as node", "2 as row", "3 as counts", "4 as key")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "pieces"]
    rows = result.collect()
    found = {r.doc_id: r for r in rows}
    assert set(found) == {*clean, 13, None} and len(rows) == len(found) + 1
    assert all(r["copy"] == "kept" for r in rows)
    assert "[EMAIL]" in found[13].text and found[13].n_chars == len(found[13].text)
    assert all(found[i].text == text and found[i].pieces for i, text in clean.items())


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
