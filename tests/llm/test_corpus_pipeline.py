"""The stages between raw documents and packed sequences; all texts are made up for the tests."""

import corpus_pipeline


def test_repeated_rows_and_copies_without_keys_stay_once(spark, documents):
    texts = ["one two three", "one two three", "four five six", "seven eight", "seven eight", "nine ten"]
    docs = documents(texts).selectExpr("if(doc_id < 3, int(doc_id / 2), null) as doc_id", "text", "lang", "source", "n_chars")
    rows = corpus_pipeline.near_duplicates(spark, docs.selectExpr("cast(doc_id as long) doc_id", "text", "lang", "source", "n_chars"), "").collect()
    assert sorted((str(r.doc_id), r.text) for r in rows) == [
        ("0", "one two three"), ("1", "four five six"), ("None", "nine ten"), ("None", "seven eight")]
