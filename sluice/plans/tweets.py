"""Tweets: raw status documents loaded into a typed table and normalized into child tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefn import parse_tweet_time
from ..operators.table_store import StoredTable
from ..session import job_dir
from ..sources.documents import elements, get, parse, present
from ..tables import read_table


def _docs(spark, sf_dir) -> DataFrame:
    return read_table(spark, sf_dir, "tweet_docs").withColumn("v", parse(F.col("raw_status")))


def typed_tweets(docs: DataFrame) -> DataFrame:
    v = F.col("v")
    return docs.select(
        "file_name",
        get(v, "id", "bigint").alias("tweet_id"),
        parse_tweet_time(get(v, "created_at")).alias("created_at"),
        get(v, "user.name").alias("user_name"),
        get(v, "user.screen_name").alias("screen_name"),
        get(v, "text").alias("tweet_text"),
        get(v, "lang").alias("lang"),
        F.coalesce(F.size(elements(v, "$.entities.hashtags")), F.lit(0)).cast("int")
        .alias("n_hashtags"),
    )


def child_rows(docs: DataFrame, array_path: str, member: str, name: str) -> DataFrame:
    """One row per element of a status's nested array, with the status's user and id."""
    v = F.col("v")
    exploded = docs.select(get(v, "user.name").alias("user_name"),
                           get(v, "id", "bigint").alias("tweet_id"),
                           F.posexplode(elements(v, array_path)).alias("position", "elem"))
    return exploded.select("user_name", "tweet_id", get(F.col("elem"), member).alias(name),
                           F.col("position").cast("int").alias("position"))


def hashtags(docs: DataFrame) -> DataFrame:
    return child_rows(docs, "$.entities.hashtags", "text", "hashtag")


def load_tweets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load statuses into a stored typed table and check its row count against the input."""
    docs = _docs(spark, sf_dir)
    table = StoredTable(spark, job_dir(spark, "tweets"))
    table.write(typed_tweets(docs))
    loaded = table.read()
    n_in, n_out = docs.count(), loaded.count()
    if n_in != n_out:
        raise RuntimeError(f"tweet load wrote {n_out} rows for {n_in} documents")
    return loaded


def tweet_hashtags(spark: SparkSession, sf_dir: str) -> DataFrame:
    return hashtags(_docs(spark, sf_dir))


def tweet_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    return child_rows(_docs(spark, sf_dir), "$.entities.urls", "display_url", "url")


def tweets_without_hashtags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statuses whose hashtag array is absent or JSON null (an empty array does not count)."""
    docs = _docs(spark, sf_dir)
    v = F.col("v")
    return (docs.where(~present(v, "$.entities.hashtags"))
            .select("file_name", get(v, "id", "bigint").alias("tweet_id"),
                    get(v, "user.name").alias("user_name"),
                    present(v, "$.entities").alias("has_entities")))


def hashtag_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct tweets and users per hashtag, case folded; a re-delivered tweet counts once."""
    tags = hashtags(_docs(spark, sf_dir))
    return (tags.groupBy(F.lower("hashtag").alias("tag"))
            .agg(F.countDistinct("tweet_id").alias("tweets"),
                 F.countDistinct("user_name").alias("users")))


_HASHTAG_ROWS_SQL = """
h AS (
  SELECT json_extract_string(raw_status, '$.user.name') AS user_name,
         TRY_CAST(json_extract(raw_status, '$.id') AS BIGINT) AS tweet_id,
         json_extract(raw_status, '$.entities.hashtags') AS arr
  FROM tweet_docs),
tags AS (
  SELECT user_name, tweet_id, json_extract_string(arr, '$[' || i || '].text') AS hashtag, i::INTEGER AS position
  FROM h, range(CAST(coalesce(CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr) END, 0) AS BIGINT)) t(i))
"""

HASHTAG_ROWS_SQL = "WITH " + _HASHTAG_ROWS_SQL + "SELECT user_name, tweet_id, hashtag, position FROM tags"

URL_ROWS_SQL = """
WITH h AS (
  SELECT json_extract_string(raw_status, '$.user.name') AS user_name,
         TRY_CAST(json_extract(raw_status, '$.id') AS BIGINT) AS tweet_id,
         json_extract(raw_status, '$.entities.urls') AS arr
  FROM tweet_docs)
SELECT user_name, tweet_id, json_extract_string(arr, '$[' || i || '].display_url') AS url, i::INTEGER AS position
FROM h, range(CAST(coalesce(CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr) END, 0) AS BIGINT)) t(i)
"""

MISSING_HASHTAGS_SQL = """
SELECT file_name, TRY_CAST(json_extract(raw_status, '$.id') AS BIGINT) AS tweet_id,
       json_extract_string(raw_status, '$.user.name') AS user_name,
       coalesce(json_type(json_extract(raw_status, '$.entities')) <> 'NULL', false) AS has_entities
FROM tweet_docs
WHERE json_extract(raw_status, '$.entities.hashtags') IS NULL
   OR json_type(json_extract(raw_status, '$.entities.hashtags')) = 'NULL'
"""

HASHTAG_USAGE_SQL = "WITH " + _HASHTAG_ROWS_SQL + """
SELECT lower(hashtag) AS tag, count(DISTINCT tweet_id)::BIGINT AS tweets, count(DISTINCT user_name)::BIGINT AS users
FROM tags GROUP BY lower(hashtag)
"""

REFERENCE_SQL = {
    "tweet_hashtags": HASHTAG_ROWS_SQL,
    "tweet_urls": URL_ROWS_SQL,
    "tweets_without_hashtags": MISSING_HASHTAGS_SQL,
    "hashtag_usage": HASHTAG_USAGE_SQL,
}
