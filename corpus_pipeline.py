"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that its predecessor kept and returns those it keeps, with the
columns of ``documents``; the last returns token ids.  Stages are written as Parquet and read
again, so that a failure costs one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import byte_bpe, language_crf, secret_forest
from sluice.llm.decontaminate import find_matches
from sluice.llm.near_duplicates import near_duplicates
from sluice.session import job_dir
from sluice.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the languages learned from the labelled ones; those without a letter go as well.

    A low score rejects nothing, as clean texts that mix languages have one.  Without any label there is
    nothing to judge by, and only documents without a letter go.
    """
    model = language_crf.fit_sample(docs, "doc_id", "text", "lang")
    if not model.languages:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = language_crf.identify(docs, "text", model, fits=True)
    return docs.withColumn("_found", found).where(F.col("_found.fits")).drop("_found")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its shingles or more, and one of rows that share an id."""
    groups = near_duplicates(docs, "doc_id", "text", 80)
    kept = docs.join(groups.where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    nameless = F.when(F.col("doc_id").isNull(), F.col("text"))
    return kept.withColumn("_nameless", nameless).dropDuplicates(["doc_id", "_nameless"]).drop("_nameless")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents of which a twentieth or more copies benchmark items."""
    found = find_matches(docs, "text", read_table(spark, sf_dir, "benchmark"), "item_id", "text", name="_found")
    return found.where("NOT _found.contaminated").drop("_found")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets; every document stays."""
    forest = secret_forest.train(secret_forest.unreviewed_findings(docs, "text", "source"))
    masked = secret_forest.mask_secrets(F.col("text"), secret_forest.find_secrets(docs["text"], docs["source"], forest))
    return docs.withColumn("text", masked).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; ``exact`` tells whether the ids decode to the same bytes."""
    docs = docs.select("doc_id", "lang", "source", "text")
    encoded = byte_bpe.encode_texts(docs, "text", byte_bpe.default_ranks(), decoded=True)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), same.alias("exact"))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("secret masking", without_secrets),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir`` and return the token ids."""
    docs, root = read_table(spark, sf_dir, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
