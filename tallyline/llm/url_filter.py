"""Allow or block urls by rules, and by templates of their paths where no rule speaks.

The urls that rules decide serve as labels. Each host's paths form a tree: segment by segment, values
that lead to many different paths, on the host or over all hosts, stay; all others become the
wildcard ``*``. A template branches as long as it holds both blocked paths and others; what is left of a
path then becomes ``/**``. How often a url is repeated plays no part. Branches of the same
template on different hosts are merged unless a host's labels differ from the rest by more than
chance, and a template is rejected if the smoothed share of blocked urls reaches one half.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.stored import stored
from tallyline.session import new_work_dir

COMMON_PATHS = 5  # different ones, for a segment to be a branch of its own
COMMON_SHARE = 0.02  # of a parent's different paths, needed as well
PRIOR_SHARE = 0.25  # of blocked urls, expected of a template before its labels are seen
PRIOR_WEIGHT = 5.0  # labels that this expectation counts for
UNLIKELY = 2.6  # standard errors by which a host's branch differs to stand alone


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a url; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.translate(host, upper, upper.lower())
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule (verdict, host, path) that fits, or null."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, of, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Judge every url of ``pages`` (page_id, url).

    ``rules`` are (``allow`` or ``block``, host, start of the path). A rule holds for its host and all
    subdomains; the longest rule that fits wins. Returns page_id, host, path, rule (host and path
    joined, or null), verdict, and template and block_share, from which urls without a rule are
    judged. Null and malformed urls have an empty host and path and are judged as such; without any
    label all other urls are allowed. Each input row gives one row.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    match = matching_rule(F.col("host"), F.col("path"), rules)
    labelled = F.col("match.verdict").isNotNull().cast("int")
    blocked = F.coalesce((F.col("match.verdict") == "block").cast("int"), F.lit(0))
    paths = rows.select("host", "path").distinct().withColumn("match", match)
    paths = _templates(paths.select("host", "path", labelled.alias("labelled"), blocked.alias("blocked")))
    branches = paths.groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("bad"))
    merged = branches.groupBy("template").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    merged = merged.withColumn(
        "of_template", (F.col("all_bad") + PRIOR_WEIGHT * PRIOR_SHARE) / (F.col("all_n") + PRIOR_WEIGHT)
    )
    expected = F.col("of_template")
    error = F.sqrt(expected * (1 - expected) / F.greatest("n", F.lit(1)))
    apart = (F.col("n") > 0) & (F.abs(F.col("bad") / F.greatest("n", F.lit(1)) - expected) > UNLIKELY * error)
    judged = branches.join(merged, "template").select(
        "host",
        "template",
        F.when(apart, (F.col("bad") + PRIOR_WEIGHT * expected) / (F.col("n") + PRIOR_WEIGHT))
        .otherwise(expected)
        .alias("block_share"),
    )
    by_template = F.when(F.col("block_share") >= 0.5, "block").otherwise("allow")
    judged_paths = paths.select("host", "path", "template").join(judged, ["host", "template"])
    return rows.withColumn("match", match).join(judged_paths, ["host", "path"]).select(
        "page_id",
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", by_template).alias("verdict"),
        "template",
        "block_share",
    )


def _common(paths: DataFrame, parent: list[str]) -> DataFrame:
    """Segments that enough of their parent's different paths go through."""
    values = paths.select(*parent, "segment", "path").distinct().groupBy(*parent, "segment").agg(F.count("*").alias("n"))
    totals = values.groupBy(*parent).agg(F.sum("n").alias("total"))
    enough = F.greatest(F.lit(COMMON_PATHS), COMMON_SHARE * F.col("total"))
    return values.join(totals, parent).where(F.col("n") >= enough).select(*parent, "segment")


def _templates(paths: DataFrame) -> DataFrame:
    """Add the template of every path (host, path, labelled, blocked).

    Each round names one more segment of the templates that still branch. Rounds are written, so the plan stays small
    however deep the paths are.
    """
    spark, finished = paths.sparkSession, new_work_dir(paths.sparkSession, "url-templates")
    left, depth = stored(paths.withColumn("template", F.lit("")), "url-paths"), 0
    schema = left.schema
    while True:
        size = F.count(F.lit(1))
        worth = (size >= COMMON_PATHS) & (F.sum("blocked") > 0) & (F.sum("blocked") < size)
        branching = stored(left.groupBy("template").agg(worth.alias("branches")).where("branches"), "url-branching")
        marked = left.join(branching, "template", "left")
        deeper = F.size(F.split(F.regexp_replace("path", "/$", ""), "/")) > depth + 1
        goes_on = F.coalesce("branches", F.lit(False)) & deeper
        rest = F.concat("template", F.when(deeper, "/**").otherwise(""))
        marked.where(~goes_on).withColumn("template", rest).select(schema.names).write.mode("append").parquet(finished)
        left = stored(_branch(marked.where(goes_on).drop("branches"), depth).select(schema.names), "url-paths")
        if left.isEmpty():
            return spark.read.schema(schema).parquet(finished)
        depth += 1


def _branch(paths: DataFrame, depth: int) -> DataFrame:
    """Add each path's next segment to its template, as a wildcard unless it is common.

    A host takes over the segments that are common over all hosts, so small hosts have them too.
    """
    paths = paths.withColumn("segment", F.coalesce(F.get(F.split("path", "/"), F.lit(depth + 1)), F.lit("")))
    everywhere = paths.select("host", "template", "segment").distinct().join(_common(paths, ["template"]), ["template", "segment"])
    common = _common(paths, ["host", "template"]).unionByName(everywhere).distinct().withColumn("name", F.col("segment"))
    named = F.when(F.col("segment") == "", F.lit("")).otherwise(F.concat(F.lit("/"), F.coalesce("name", F.lit("*"))))
    return paths.join(common, ["host", "template", "segment"], "left").withColumn("template", F.concat("template", named))
