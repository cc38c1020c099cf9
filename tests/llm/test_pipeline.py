"""Every stage of the corpus pipeline on small rows made up for the test, and the whole run."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import byte_bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory):
    """Real documents with some that stages must treat, and a benchmark."""
    root = str(tmp_path_factory.mktemp("tables"))
    random.seed(3)
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "lang", "source", F.col("n_chars").cast("long").alias("n_chars"))
    foreign = " ".join("".join(random.choices("bdgjkqxz", k=6)) for _ in range(180))
    item = " ".join(f"question{i}" for i in range(40))
    made = [(9_001, foreign, None), (9_002, "12 !?", None), (9_003, None, None), (9_004, "The words of " + item, "en"),
            (9_005, 'It has password = "Tr0ub4dor&3x!" in the text of it', "en")]  # no real password
    extra = spark.createDataFrame([(i, t, lang, "made", len(t or "")) for i, t, lang in made], SCHEMA)
    docs.union(extra).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_keep_clean_documents_and_treat_the_others(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids = lambda df: {r[0] for r in df.select("doc_id").collect()}
    assert ids(docs) - ids(corpus_pipeline.known_language(spark, docs, tables)) == {9_001, 9_002, 9_003}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {9_001, 9_004} <= ids(corpus_pipeline.known_language(spark, unlabelled, tables))
    assert 9_004 not in ids(corpus_pipeline.without_benchmarks(spark, docs, tables))
    masked = corpus_pipeline.without_secrets(spark, docs, tables)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.where("doc_id = 9005").first()["text"] == 'It has password = "[SECRET]" in the text of it'


def test_whole_run_gives_ids_that_decode_to_the_text(spark, tables):
    rows = corpus_pipeline.run(spark, tables)
    assert rows.where("NOT exact").count() == 0
    kept = {r["doc_id"]: r["ids"] for r in rows.select("doc_id", "ids").collect()}
    assert 9_005 in kept and not {9_001, 9_002, 9_003, 9_004} & set(kept)
    token = byte_bpe.token_bytes(byte_bpe.default_ranks())
    assert b"".join(token[i] for i in kept[9_005]) == b'It has password = "[SECRET]" in the text of it'
