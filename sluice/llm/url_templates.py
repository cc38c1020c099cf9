"""URL filter that learns a tree of path templates for every host.

A path is a way through its host's tree, one segment after the other.  A segment is fixed when it
has few siblings at its place over all hosts, or stands out among many; the others are variable
and become a wildcard, so the size of a host changes nothing.  Pages whose verdict is known label
the branches.  From the host down, a branch whose labels don't differ significantly from its
parent's is merged with it, and a template is rejected when the smoothed share of blocked pages
reaches a threshold.  What the same template shows on other hosts, and then the parent, fills in
for missing labels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import job_dir

#: Places with so few different segments hold no variable ones; among more, a fixed segment has so many times the mean number of pages.
FEW_SIBLINGS, STANDS_OUT = 20, 5
#: The tree ends where so many levels in a row hold nothing but variable segments.
VARIABLE_LEVELS = 2
#: Labelled pages that the estimate from elsewhere counts for.
SMOOTHING = 4.0
#: Standard errors by which a branch must differ from all pages of its parent to stand alone.
DISTINCT_Z = 2.0
REJECT_FROM = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of a URL; both empty without a scheme or for null."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits: struct<rule, verdict>, or null.

    A rule is (verdict, host, path).  It fits its host and all subdomains when the path starts
    with the rule's path.  Of equally long rules the first in the list wins.
    """
    found = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                    F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
             for verdict, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def _counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("pages"), F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad")]


def template_verdicts(pages: DataFrame) -> DataFrame:
    """Add ``template`` and ``template_verdict`` (allow or block) to pages.

    Needs the columns host, path and blocked (1, 0 or null where unknown).  Repeated pages count
    as often as they occur.  Without any label every template is allowed.
    """
    spark, root = pages.sparkSession, job_dir(pages.sparkSession, "url_templates")
    now = pages.withColumn("template", F.lit(""))
    level, variable = 0, 0
    while variable < VARIABLE_LEVELS:
        now.withColumn("segment", F.get(F.split(F.regexp_replace("path", "^/", ""), "/"), F.lit(level))).write.parquet(f"{root}/{level}")
        now = spark.read.parquet(f"{root}/{level}")
        kinds = now.where("segment IS NOT NULL").groupBy("template", "segment").agg(F.count(F.lit(1)).alias("pages"))
        places = kinds.groupBy("template").agg((F.sum("pages") / F.count(F.lit(1))).alias("mean"), F.count(F.lit(1)).alias("siblings"))
        fixed = kinds.join(places, "template").where((F.col("siblings") <= FEW_SIBLINGS) | (F.col("pages") >= STANDS_OUT * F.col("mean")))
        fixed.select("template", "segment", F.lit(True).alias("fixed")).write.parquet(f"{root}/fixed_{level}")
        fixed = spark.read.parquet(f"{root}/fixed_{level}")
        variable = 0 if not fixed.isEmpty() else variable + 1
        if kinds.isEmpty():
            break
        step = F.when(F.col("fixed"), F.concat(F.lit("/"), "segment")).when(F.col("segment").isNotNull(), "/*").otherwise("")
        now = now.join(fixed, ["template", "segment"], "left").withColumn("template", F.concat("template", step)).drop("fixed", "segment")
        level += 1
    now = now.drop("segment")

    leaves = now.groupBy("host", "template").agg(*_counts())
    steps = F.split("template", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    ways = leaves.select("host", "template", "labelled", "bad", F.posexplode(above).alias("level", "branch"))
    branches = ways.groupBy("host", "branch").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    elsewhere = branches.groupBy("branch").agg(F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"))
    whole = ways.drop("labelled", "bad").join(branches, ["host", "branch"]).join(elsewhere, "branch")
    ordered = F.array_sort(F.collect_list(F.struct("level", *[F.col(c).cast("double").alias(c) for c in ("labelled", "bad", "all_labelled", "all_bad")])))
    none = F.struct(F.lit(0.0).alias("labelled"), F.lit(0.0).alias("bad"), F.lit(0.25).alias("purity"))
    judged = whole.groupBy("host", "template").agg(ordered.alias("way")).select(
        "host", "template", F.when(F.aggregate("way", none, _judged)["purity"] >= REJECT_FROM, "block").otherwise("allow").alias("template_verdict"))
    return now.join(judged, ["host", "template"])


def _judged(parent: Column, branch: Column) -> Column:
    """Labels that count for a branch, its own or those merged with its parent's, and its share of blocked pages."""
    share = parent["bad"] / F.greatest(parent["labelled"], F.lit(1.0))
    labelled = F.greatest(branch["labelled"], F.lit(1.0))
    error = F.sqrt(F.greatest(share * (1 - share), F.lit(0.01)) / labelled)
    alone = (branch["labelled"] > 0) & ((parent["labelled"] == 0) | (F.abs(branch["bad"] / labelled - share) > DISTINCT_Z * error))
    counts = [F.when(alone, branch[c]).otherwise(parent[c]) for c in ("labelled", "bad")]
    prior = (branch["all_bad"] + SMOOTHING * parent["purity"]) / (branch["all_labelled"] + SMOOTHING)
    return F.struct(counts[0].alias("labelled"), counts[1].alias("bad"), ((counts[1] + SMOOTHING * prior) / (counts[0] + SMOOTHING)).alias("purity"))


def filter_urls(pages: DataFrame, id_col: str, url_col: str, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Judge every URL: page_id, host, path, rule, verdict, template.

    The longest fitting rule decides; its verdicts also label the tree, which decides the rest.
    """
    host, path = host_and_path(pages[url_col])
    ruled = (pages.select(pages[id_col].alias("page_id"), host.alias("host"), path.alias("path"))
             .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
             .select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("ruled"))
             .withColumn("blocked", F.when(F.col("ruled") == "block", 1).when(F.col("ruled") == "allow", 0)))
    return template_verdicts(ruled).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "template_verdict").alias("verdict"), "template")
