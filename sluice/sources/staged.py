"""Staged files: delimited and JSON files kept as rows of a stage table.

A stage table has one row per file: ``relative_path``, ``size``,
``last_modified`` and ``content`` (the whole text, NULL for binary files).  A
load picks the files of one folder, splits each file into records on the
format's record separator, numbers the records from 1 within their file, skips
header records, splits fields and casts them by position.  Every step is a
native expression over the ``content`` column, so a load is one narrow stage:
each file is handled by the task that reads its row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DelimitedFormat:
    """Parse options of a delimited file, like a named file format.

    ``field_sep`` None means one field per record.  ``quote`` enables fields
    wholly enclosed in that character, which may then contain separators and
    stand for one quote by a doubled quote.  ``strip_line_breaks`` removes every
    CR and LF from a record (for records ending in ';' or '^' that keep stray
    line breaks); ``drop_empty`` drops records that are empty after stripping and
    trimming.  The empty last record after a trailing separator is never a record.
    """

    field_sep: str | None = ","
    record_sep: str = "\n"
    skip_header: int = 0
    trim: bool = False
    quote: str | None = None
    strip_line_breaks: bool = False
    drop_empty: bool = False


def files_in(stage: DataFrame, folder: str) -> DataFrame:
    """Stage rows whose relative path contains ``/<folder>/``."""
    return stage.where(F.col("relative_path").contains(f"/{folder}/"))


def records(files: DataFrame, fmt: DelimitedFormat) -> DataFrame:
    """One row per record: ``relative_path``, ``record_no`` (from 1, all records counted) and ``record``."""
    parts = F.split(F.coalesce(F.col("content"), F.lit("")), re.escape(fmt.record_sep), -1)
    exploded = files.select("relative_path", F.posexplode(parts).alias("_pos", "record"),
                            F.size(parts).alias("_n"))
    # The text after a trailing separator is not a record.
    exploded = exploded.where(~((F.col("_pos") == F.col("_n") - 1) & (F.col("record") == "")))
    rec = F.col("record")
    if fmt.strip_line_breaks:
        rec = F.regexp_replace(rec, "[\r\n]", "")
    if fmt.trim:
        rec = F.trim(rec)
    out = exploded.select("relative_path", (F.col("_pos") + 1).cast("bigint").alias("record_no"),
                          rec.alias("record"))
    out = out.where(F.col("record_no") > fmt.skip_header)
    if fmt.drop_empty:
        out = out.where(F.col("record") != "")
    return out


def record_texts(content: Column, fmt: DelimitedFormat) -> Column:
    """The records that :func:`records` gives for one file, as an array of texts."""
    parts = F.split(F.coalesce(content, F.lit("")), re.escape(fmt.record_sep), -1)
    ended = F.element_at(parts, -1) == ""  # the text after a trailing separator is not a record
    kept = F.slice(parts, fmt.skip_header + 1, F.greatest(F.size(parts) - ended.cast("int") - fmt.skip_header, F.lit(0)))
    if fmt.strip_line_breaks:
        kept = F.transform(kept, lambda r: F.regexp_replace(r, "[\r\n]", ""))
    if fmt.trim:
        kept = F.transform(kept, F.trim)
    return F.filter(kept, lambda r: r != "") if fmt.drop_empty else kept


def _unquote(field: Column, quote: str) -> Column:
    q = re.escape(quote)
    inner = F.regexp_extract(field, f"(?s)^{q}(.*){q}\\z", 1)
    return F.when(field.rlike(f"(?s)^{q}.*{q}\\z"), F.replace(inner, F.lit(quote * 2), F.lit(quote))).otherwise(field)


def _parts(record: Column, fmt: DelimitedFormat) -> Column:
    """The raw fields of a record as an array."""
    if fmt.field_sep is None:
        return F.array(record)
    sep = re.escape(fmt.field_sep)
    if not fmt.quote:
        return F.split(record, sep, -1)
    q = re.escape(fmt.quote)
    # One pass over the record: each match is a separator and its field.  Only a quote that
    # opens a field and closes it before the next separator protects separators.
    quoted = f"{q}[^{q}]*+(?:{q}{q}[^{q}]*+)*+{q}(?={sep}|\\z)"
    found = F.regexp_extract_all(F.concat(F.lit(fmt.field_sep), record), F.lit(f"{sep}(?:{quoted}|[^{sep}]*+)"), F.lit(0))
    return F.transform(found, lambda f: F.substring(f, len(fmt.field_sep) + 1, 2_147_483_647))


def _plain(field: Column, fmt: DelimitedFormat) -> Column:
    field = F.trim(field) if fmt.trim else field
    return _unquote(field, fmt.quote) if fmt.quote else field


def field_texts(record: Column, fmt: DelimitedFormat) -> Column:
    """All fields of a record as texts, trimmed and unquoted as the format says."""
    return F.transform(_parts(record, fmt), lambda f: _plain(f, fmt))


def split_fields(record: Column, fmt: DelimitedFormat, n_fields: int) -> list[Column]:
    """The first ``n_fields`` fields of a record (NULL where the record is shorter)."""
    if fmt.field_sep is None:
        fields = [record] + [F.lit(None).cast("string")] * (n_fields - 1)
        return fields[:n_fields]
    parts = _parts(record, fmt)
    return [_plain(F.get(parts, i), fmt) for i in range(n_fields)]


def field_count(record: Column, fmt: DelimitedFormat) -> Column:
    """Number of fields in a record."""
    if fmt.field_sep is None:
        return F.lit(1)
    return F.size(F.split(record, re.escape(fmt.field_sep), -1))


def load_delimited(stage: DataFrame, folder: str, fmt: DelimitedFormat,
                   columns: list[tuple[str, str]], keep_record_no: bool = False) -> DataFrame:
    """Load the files of ``folder`` into typed columns by position.

    ``columns`` is a list of (name, Spark type).  A field that does not convert
    to its numeric type is NULL.
    """
    recs = records(files_in(stage, folder), fmt)
    fields = split_fields(F.col("record"), fmt, len(columns))
    typed = []
    for (name, dtype), f in zip(columns, fields):
        typed.append((f if dtype == "string" else F.trim(f).try_cast(dtype)).alias(name))
    extra = [F.col("record_no")] if keep_record_no else []
    return recs.select("relative_path", *extra, *typed)


def directory_listing(stage: DataFrame, base_url: str) -> DataFrame:
    """One row per non-empty staged file with size, modification time and a link.

    The link is ``base_url`` followed by the relative path with every character
    outside ``A-Z a-z 0-9 - _ . /`` percent-encoded as UTF-8 bytes.  Empty files
    are not listed, like a directory listing of loadable files.
    """
    return (stage.where(F.col("size") > 0)
            .select("relative_path", "size", "last_modified",
                    F.concat(F.lit(base_url), percent_encode_path(F.col("relative_path")))
                    .alias("file_url")))


def percent_encode_path(path: Column) -> Column:
    """Percent-encode a path, keeping ``A-Z a-z 0-9 - _ . /`` as they are."""
    hexed = F.hex(F.encode(path, "UTF-8"))
    pairs = F.regexp_extract_all(hexed, F.lit("(..)"), F.lit(1))

    def enc(h):
        ch = F.unhex(h).cast("string")
        return F.when(ch.rlike("^[A-Za-z0-9._/-]$"), ch).otherwise(F.concat(F.lit("%"), h))

    return F.array_join(F.transform(pairs, enc), "")
