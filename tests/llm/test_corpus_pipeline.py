import os

import corpus_pipeline
from fleetpulse.llm.simhash import near_duplicates


def test_stages_clean_the_corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == documents.columns
        assert kept.exceptAll(docs).count() == 0 and 0 < kept.count() <= docs.count()
        if name == "simhash near-dedup":
            groups = near_duplicates(docs).select("component_id").distinct()
            assert groups.exceptAll(kept.selectExpr("doc_id AS component_id")).count() == 0
            assert groups.count() == kept.count()
        docs = kept
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*documents.columns, "placement"]
    assert result.select("doc_id").exceptAll(docs.select("doc_id").union(docs.select("doc_id"))).count() == 0
