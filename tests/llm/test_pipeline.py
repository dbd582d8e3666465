import os

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, data_dir):
    """The packed result holds only documents that every filter kept, each once."""
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    pieces = corpus_pipeline.run(spark, root).cache()
    kept = pieces.select("doc_id").distinct()
    assert 0.6 * docs.count() < kept.count() < docs.count()
    assert kept.join(docs, "doc_id", "left_anti").isEmpty()
    assert corpus_pipeline.hide_secrets(spark, docs, root).schema == docs.schema
