"""Loads of staged delimited files into typed tables, one format per folder.

Each format mirrors a named file format: its field and record separators, the
header records to skip, trimming and optional quoting.  Loads keep
``relative_path`` as lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.table_store import StoredTable
from ..session import job_dir
from ..sources.staged import (DelimitedFormat, directory_listing, field_count,
                              files_in, load_delimited, record_texts, records, split_fields)
from ..tables import read_table

# Named file formats of the staged folders.
COUNTRIES = DelimitedFormat(field_sep="|", record_sep="\r", skip_header=1, quote='"')
CURRENCIES = DelimitedFormat(field_sep=",", record_sep="\n", skip_header=1)
FRUIT = DelimitedFormat(field_sep="%", record_sep="\n", skip_header=2, trim=True)
PLANT_HEIGHTS = DelimitedFormat(field_sep=",", record_sep="\n", skip_header=1, quote='"')
SOIL_TYPES = DelimitedFormat(field_sep="\t", record_sep="\n", skip_header=1)
PLANT_SOIL = DelimitedFormat(field_sep="|", record_sep="\n", skip_header=1)
SIZES = DelimitedFormat(field_sep=None, record_sep=";", strip_line_breaks=True, trim=True,
                        drop_empty=True)
PRODUCT_LINES = DelimitedFormat(field_sep="|", record_sep=";", strip_line_breaks=True, trim=True,
                                drop_empty=True)
COORDINATION = DelimitedFormat(field_sep="=", record_sep="^", strip_line_breaks=True, trim=True,
                               drop_empty=True)
# Reading a file with no declared format: LF records, comma fields, nothing else.
DEFAULT_TEXT = DelimitedFormat(field_sep=",", record_sep="\n", drop_empty=True)

#: The format of each subfolder's files.
FOLDER_FORMATS = {"countries": COUNTRIES, "currencies": CURRENCIES, "fruit": FRUIT, "plant_heights": PLANT_HEIGHTS, "soil_types": SOIL_TYPES,
                  "plant_soil": PLANT_SOIL, "sizes": SIZES, "product_line": PRODUCT_LINES, "coordination": COORDINATION}

STAGE_URL = "https://stage.example/files/"


def _stage(spark, sf_dir):
    return read_table(spark, sf_dir, "stage_files")


def countries(stage: DataFrame) -> DataFrame:
    return load_delimited(stage, "countries", COUNTRIES, [
        ("iso_country_name", "string"), ("country_name_official", "string"),
        ("sovereignty", "string"), ("alpha_code_2digit", "string"),
        ("alpha_code_3digit", "string"), ("numeric_country_code", "bigint"),
        ("iso_subdivision", "string"), ("internet_domain_code", "string")])


def currencies(stage: DataFrame) -> DataFrame:
    return load_delimited(stage, "currencies", CURRENCIES, [
        ("currency_id", "bigint"), ("currency_char_code", "string"), ("currency_symbol", "string"),
        ("currency_digital_code", "string"), ("currency_digital_name", "string")])


def fruit_options(stage: DataFrame) -> DataFrame:
    rows = load_delimited(stage, "fruit", FRUIT, [("fruit_name", "string"), ("fruit_id", "bigint")])
    return rows.select("relative_path", "fruit_id", "fruit_name")


def plant_heights(stage: DataFrame) -> DataFrame:
    return load_delimited(stage, "plant_heights", PLANT_HEIGHTS, [
        ("plant_name", "string"), ("uom", "string"), ("low_end_of_range", "bigint"),
        ("high_end_of_range", "bigint")])


def soil_types(stage: DataFrame) -> DataFrame:
    return load_delimited(stage, "soil_types", SOIL_TYPES, [
        ("soil_type_id", "bigint"), ("soil_type", "string"), ("soil_description", "string")])


def plant_soil(stage: DataFrame) -> DataFrame:
    return load_delimited(stage, "plant_soil", PLANT_SOIL, [
        ("plant_name", "string"), ("soil_type", "bigint")])


def sweatsuit_sizes(stage: DataFrame) -> DataFrame:
    return load_delimited(stage, "sizes", SIZES, [("sizes_available", "string")],
                          keep_record_no=True)


def product_lines(stage: DataFrame) -> DataFrame:
    return load_delimited(stage, "product_line", PRODUCT_LINES, [
        ("product_code", "string"), ("headband_description", "string"),
        ("wristband_description", "string")])


def sweatband_coordination(stage: DataFrame) -> DataFrame:
    return load_delimited(stage, "coordination", COORDINATION, [
        ("product_code", "string"), ("has_matching_sweatsuit", "string")])


def preview(stage: DataFrame) -> DataFrame:
    return load_delimited(stage, "preview", DEFAULT_TEXT, [
        ("field_1", "string"), ("field_2", "string"), ("field_3", "string")],
        keep_record_no=True)


# ---------------------------------------------------------------- registered queries

def load_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the country files into a stored table and check the row count against the files."""
    stage = _stage(spark, sf_dir)
    table = StoredTable(spark, job_dir(spark, "countries"))
    table.write(countries(stage))
    loaded = table.read()
    expected = records(files_in(stage, "countries"), COUNTRIES).count()
    found = loaded.count()
    if found != expected:
        raise RuntimeError(f"country load wrote {found} rows for {expected} records")
    return loaded


def load_currencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    return currencies(_stage(spark, sf_dir))


def load_fruit_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the fruit lists into a stored fruit table and return it."""
    table = StoredTable(spark, job_dir(spark, "fruit_options"))
    table.write(fruit_options(_stage(spark, sf_dir)))
    return table.read()


def load_plant_heights(spark: SparkSession, sf_dir: str) -> DataFrame:
    return plant_heights(_stage(spark, sf_dir))


def load_soil_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    return soil_types(_stage(spark, sf_dir))


def load_plant_soil(spark: SparkSession, sf_dir: str) -> DataFrame:
    return plant_soil(_stage(spark, sf_dir))


def load_sweatsuit_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sweatsuit_sizes(_stage(spark, sf_dir))


def load_product_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return product_lines(_stage(spark, sf_dir))


def load_sweatband_coordination(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sweatband_coordination(_stage(spark, sf_dir))


def preview_raw_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return preview(_stage(spark, sf_dir))


def stage_directory_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    return directory_listing(_stage(spark, sf_dir), STAGE_URL)


def _by_format(stage: DataFrame, measures) -> DataFrame:
    """One row per file and declared folder that it lies in, with the columns that ``measures`` makes of its records.

    Each file is split only in the format of its own folder, so one pass over the stage serves all formats.
    """
    found = [F.when(F.col("relative_path").contains(f"/{folder}/"),
                    F.struct(F.lit(folder).alias("folder"), *measures(record_texts(F.col("content"), fmt), fmt, n)))
             for folder, fmt, n in DECLARED_FIELDS]
    return stage.select("relative_path", F.inline(F.array_compact(F.array(*found)))).where("records > 0")


def records_per_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows each delimited load gives per file, for files that give at least one row."""
    counted = _by_format(_stage(spark, sf_dir), lambda texts, fmt, n: [F.size(texts).alias("records")])
    return counted.groupBy("relative_path").agg(F.sum("records").alias("records"))


class BadRecords(RuntimeError):
    """A strict load found records that do not fit the declared format."""


def strict_fruit_load(spark: SparkSession, stage: DataFrame, table: StoredTable,
                      purge: bool = False, stage_table: StoredTable | None = None) -> DataFrame:
    """All-or-nothing load of the fruit lists.

    Every record is validated before anything is written: it must have exactly
    two fields and an integer second field.  Any bad record raises
    :class:`BadRecords` and nothing is written.  With ``purge``, after the write
    has committed, the next state of ``stage_table`` lists the stage without the
    loaded files (the loaded files themselves are left to the stage's owner).
    """
    recs = records(files_in(stage, "fruit"), FRUIT)
    n_fields = field_count(F.col("record"), FRUIT)
    second = F.trim(F.get(F.split(F.col("record"), "%", -1), 1))
    bad = recs.where((n_fields != 2) | second.try_cast("bigint").isNull())
    n_bad = bad.count()
    if n_bad:
        raise BadRecords(f"{n_bad} fruit records are malformed; nothing was loaded")
    table.write(fruit_options(stage))
    if purge and stage_table is not None:
        loaded = files_in(stage, "fruit").select("relative_path")
        stage_table.write(stage.join(loaded, "relative_path", "left_anti"))
    return table.read()


def load_fruit_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    table = StoredTable(spark, job_dir(spark, "fruit_strict"))
    return strict_fruit_load(spark, _stage(spark, sf_dir), table)


# Name corrections applied to the fruit table's search column, in order.
SEARCH_TERM_FIXES = [("Apples", "Apple"), ("Blueberries", "Blueberry"), ("Jack Fruit", "Jackfruit"),
                     ("Raspberries", "Raspberry"), ("Strawberries", "Strawberry")]


def fruit_search_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add ``search_on`` to the stored fruit table, fill it from the name, then fix selected names.

    The added column and the chain of updates are each committed as one new
    table state; every update of the chain sees the previous update's result.
    """
    from ..operators.mutations import add_column, update_chain
    table = StoredTable(spark, job_dir(spark, "fruit_options"))
    table.write(fruit_options(_stage(spark, sf_dir)))
    table.write(add_column(table.read(), "search_on", "string"))
    steps = [({"search_on": F.col("fruit_name")}, None)]
    steps += [({"search_on": F.lit(new)}, F.col("fruit_name") == old) for old, new in SEARCH_TERM_FIXES]
    table.write(update_chain(table.read(), steps))
    return table.read().select("relative_path", "fruit_id", "fruit_name", "search_on")


def country_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every loaded country with its nation and region where the upper-cased name matches."""
    countries_df = countries(_stage(spark, sf_dir))
    nation = read_table(spark, sf_dir, "nation")
    region = read_table(spark, sf_dir, "region")
    with_nation = countries_df.join(nation, F.upper(countries_df["iso_country_name"]) == nation["n_name"],
                                    "left")
    with_region = with_nation.join(region, with_nation["n_regionkey"] == region["r_regionkey"], "left")
    return with_region.select("iso_country_name", "alpha_code_2digit", "n_nationkey", "r_name")


# Declared field counts of the delimited folders, with their formats.
DECLARED_FIELDS = [("countries", COUNTRIES, 8), ("currencies", CURRENCIES, 5), ("fruit", FRUIT, 2),
                   ("plant_heights", PLANT_HEIGHTS, 4), ("soil_types", SOIL_TYPES, 3),
                   ("plant_soil", PLANT_SOIL, 2), ("product_line", PRODUCT_LINES, 3),
                   ("coordination", COORDINATION, 2), ("sizes", SIZES, 1)]


def stage_format_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per staged delimited file: records, and records whose field count differs from its format.

    Quoted separators do not count as field separators.  Run before a strict
    load to see which files would abort it.
    """
    def measures(texts, fmt, n):
        def misfit(text):
            fields = split_fields(text, fmt, n + 1)
            return fields[n - 1].isNull() | fields[n].isNotNull()
        return [F.size(texts).alias("records"), F.size(F.filter(texts, misfit)).alias("bad_records")]

    return (_by_format(_stage(spark, sf_dir), measures).groupBy("relative_path", "folder")
            .agg(F.sum("records").alias("records"), F.sum("bad_records").alias("bad_records")))
