"""The operators applied to whole tables with their production settings.

Every function takes a session and a folder of Parquet tables and returns one digest row per
document, query or finding; the operators themselves also return texts, spans, ids and files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import byte_bpe, id_planes, language_crf, secret_forest
from sluice.llm.decontaminate import find_matches
from sluice.llm.license_scan import find_licenses
from sluice.llm.near_duplicates import near_duplicates
from sluice.llm.token_counts import count_tokens
from sluice.llm.top_k import top_k
from sluice.llm.url_templates import filter_urls
from sluice.llm.word_bpe import default_vocabulary
from sluice.session import job_dir
from sluice.tables import read_table

#: Per cent of shared shingles from which two documents are near duplicates.
NEAR_DUPLICATE = 85
#: Tokens that fit a training window.
TOKEN_LIMIT = 2_048
#: What the web crawl may keep: verdict, host with its subdomains, start of the path.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses that documents state, one row per document and license."""
    return find_licenses(read_table(spark, sf_dir, "documents"), "doc_id", "text")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document copies benchmark items, and which."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_matches(docs, "text", read_table(spark, sf_dir, "benchmark"), "item_id", "text")
    items = F.sort_array(F.array_distinct(F.col("contamination.matches.item_id")).cast("array<string>"))
    return found.select("doc_id", "contamination.n_words", "contamination.n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), "contamination.contaminated")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_crf.fit_sample(docs.where(~held_out), "doc_id", "text", "lang")
    return (docs.withColumn("found", language_crf.identify(docs, "text", model))
            .select("doc_id", held_out.alias("held_out"), "found.lang_pred", "found.score"))


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text they decode to."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_texts(docs, "text", byte_bpe.default_ranks(), decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth embedding, in 1/1024 steps."""
    rows = read_table(spark, sf_dir, "embeddings")
    value = lambda x: x.cast("double")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(value(x)) < float("inf")))
    vectors = rows.where(finite).select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(value(x) * 1024)).alias("vector"))
    return top_k(vectors, vectors.where("id % 100 = 0"), 10)


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token-id files, read them back and digest each document's ids."""
    path = job_dir(spark, "token_ids")
    id_planes.write(read_table(spark, sf_dir, "documents"), "doc_id", "text", path, default_vocabulary())
    return id_planes.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each crawled page may be kept, by rule or by what its URL template shows."""
    return filter_urls(read_table(spark, sf_dir, "pages"), "page_id", "url", URL_RULES)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in documents, one row per finding: doc_id, value digest, the words before it, score."""
    docs = read_table(spark, sf_dir, "documents")
    forest = secret_forest.train(secret_forest.unreviewed_findings(docs, "text", "source"))
    found = docs.select("doc_id", F.explode(secret_forest.find_secrets(docs["text"], docs["source"], forest)).alias("secret"))
    return found.select("doc_id", F.sha2("secret.value", 256).alias("secret_sha256"), "secret.before", "secret.score")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates of each document, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), "doc_id", "text", NEAR_DUPLICATE)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds the training window."""
    docs = read_table(spark, sf_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), count_tokens(docs["text"], default_vocabulary()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
