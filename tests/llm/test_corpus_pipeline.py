"""The whole pipeline over a few made-up documents, odd ones included."""

from __future__ import annotations

import corpus_pipeline


def test_clean_documents_pass_once(spark, tmp_path):
    def prose(name, words):
        return " ".join(f"{name}{i}" for i in range(words))

    texts = {1: prose("a", 40), 2: prose("a", 40), 3: None, 4: "", 5: prose("b", 5000), 6: prose("c", 25) + "\n" + prose("a", 40), 7: prose("a", 40)}
    rows = [(i, text, "en", "web", len(text or ""), 1) for i, text in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long, dropped int"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    # Line removal empties the copies 2 and 7; of these, as of any near duplicates, one stays.
    assert sorted(r.doc_id for r in found.collect()) == [1, 2, 5, 6]
