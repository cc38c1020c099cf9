"""Library catalog: staged author and book documents, surrogate keys and the bridge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.keys import dense_keys
from ..operators.table_store import StoredTable
from ..session import job_dir
from ..sources.documents import explode_array, get, parse
from ..sources.staged import files_in
from ..tables import read_table


def authors(stage: DataFrame) -> DataFrame:
    """One row per element of each author file (upper-case keys matched exactly)."""
    files = files_in(stage, "authors")
    rows = explode_array(files, parse(F.col("content")), ["relative_path"], pos_name="file_row",
                         one_based=True)
    e = F.col("elem")
    return rows.select("relative_path", "file_row",
                       get(e, "AUTHOR_UID", "bigint").alias("author_uid"),
                       get(e, "FIRST_NAME").alias("first_name"),
                       get(e, "MIDDLE_NAME").alias("middle_name"),
                       get(e, "LAST_NAME").alias("last_name"))


def book_authors(stage: DataFrame) -> DataFrame:
    """One row per (book, author) of the staged book files; books without authors give none."""
    files = files_in(stage, "books")
    books = explode_array(files, parse(F.col("content")), ["relative_path"], pos_name="book_row",
                          elem_name="book", one_based=True)
    pairs = books.select("relative_path", "book_row",
                         get(F.col("book"), "title").alias("title"),
                         get(F.col("book"), "year_published", "int").alias("year_published"),
                         F.explode(F.try_variant_get(F.col("book"), "$.authors", "array<variant>"))
                         .alias("author"))
    return pairs.select("relative_path", "book_row", "title", "year_published",
                        get(F.col("author"), "first_name").alias("first_name"),
                        get(F.col("author"), "last_name").alias("last_name"))


def load_authors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return authors(read_table(spark, sf_dir, "stage_files"))


def book_author_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return book_authors(read_table(spark, sf_dir, "stage_files"))


def author_sequence_keys(spark: SparkSession, sf_dir: str, start: int = 3,
                         step: int = 1) -> DataFrame:
    """Number staged authors from a sequence, files inserted in path order, rows in file order.

    Numbering all files in one ordered pass gives the same keys as inserting file
    after file with the sequence continuing, without a driver-side loop.
    """
    rows = authors(read_table(spark, sf_dir, "stage_files"))
    keyed = dense_keys(rows, ["relative_path", "file_row"], "seq_uid", start, step)
    return keyed.select("relative_path", "file_row", "seq_uid", "first_name", "last_name")


def book_author_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Books and authors get dense keys, the bridge links them, and a join resolves names.

    Writes the book, author and bridge tables below the job folder.
    """
    rows = book_authors(read_table(spark, sf_dir, "stage_files"))
    root = job_dir(spark, "library")
    books = dense_keys(rows.select("relative_path", "book_row", "title", "year_published")
                       .dropDuplicates(["relative_path", "book_row"]),
                       ["relative_path", "book_row"], "book_uid")
    book_t = StoredTable(spark, f"{root}/book")
    book_t.write(books)
    names = rows.select("first_name", "last_name").distinct()
    author_t = StoredTable(spark, f"{root}/author")
    author_t.write(dense_keys(names, ["first_name", "last_name"], "author_uid"))
    book, author = book_t.read(), author_t.read()
    bridge = (rows.join(book.select("relative_path", "book_row", "book_uid"),
                        ["relative_path", "book_row"])
              .join(author, [rows["first_name"].eqNullSafe(author["first_name"]),
                             rows["last_name"].eqNullSafe(author["last_name"])])
              .select("book_uid", "author_uid"))
    bridge_t = StoredTable(spark, f"{root}/book_to_author")
    bridge_t.write(bridge)
    resolved = (bridge_t.read()
                .join(book, "book_uid")
                .join(author, "author_uid")
                .select("book_uid", "title", "year_published", "author_uid", "first_name",
                        "last_name"))
    return resolved
