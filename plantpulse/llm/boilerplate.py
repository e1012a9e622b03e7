"""Remove lines that many different sites repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import free_name, materialise, same, table

MIN_SITES = 10
SKETCH_BITS = 10


def lines_of(text: Column) -> Column:
    """Hashes of a text's lines in order; null for blank lines.

    Letter case and the amount of white space make no difference.
    """
    plain = F.transform(F.split(text, "\n"), lambda x: F.lower(F.trim(F.regexp_replace(x, r"\s+", " "))))
    return F.transform(plain, lambda x: F.when(x != "", F.xxhash64(x)))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Keys of the lines found at ``min_sites`` different sites or more, from rows (line, site).

    One HyperLogLog sketch of sites per line, merged by the aggregation, tells
    how far each line has spread. Lines whose estimate lies within four
    standard errors of the threshold are counted exactly. A null site is no site.
    """
    spread = lines.groupBy("line").agg(F.hll_sketch_agg("site", sketch_bits).alias("sites")) \
        .select("line", F.hll_sketch_estimate("sites").alias("sites"))
    margin = max(1.0, 4 * 1.04 / (1 << sketch_bits) ** 0.5 * min_sites)
    spread = materialise(spread.filter(F.col("sites") >= min_sites - margin), "line-spread")
    sure = spread.filter(F.col("sites") > min_sites + margin).select("line")
    near = spread.filter(F.col("sites") <= min_sites + margin).select("line")
    exact = lines.join(near, "line", "left_semi").distinct().groupBy("line") \
        .agg(F.count("site").alias("sites")).filter(F.col("sites") >= min_sites).select("line")
    return sure.unionByName(exact)


def remove_boilerplate(docs: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source",
                       min_sites: int = MIN_SITES) -> DataFrame:
    """All rows, with boilerplate lines cut from the text, and n_lines and n_removed.

    Other lines, blank ones included, stay as written and in order; a null text
    stays null and has no lines. Rows that repeat are treated alike and all
    stay. Input columns named n_lines or n_removed are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    # Only lines seen at two sites or more can be boilerplate; the cheap test spares the others a sketch.
    found = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.xxhash64(site).alias("site"),
                        F.col(site).isNull().alias("nowhere"), F.explode(lines_of(F.col(text))).alias("line")) \
        .filter("line is not null")
    found = materialise(found, "line-keys")
    sites = found.select("line", F.when(~F.col("nowhere"), F.col("site")).alias("site"))
    several = sites.groupBy("line").agg(F.min("site").alias("a"), F.max("site").alias("b")).filter("a != b")
    several = materialise(several.select("line"), "lines-of-several-sites")
    common = materialise(boilerplate_lines(sites.join(several, "line", "left_semi"), min_sites), "boilerplate-lines")
    hits = found.join(common, "line", "left_semi").groupBy("key", "version").agg(F.collect_set("line").alias("cut"))
    version, cut = free_name(docs, "_version"), free_name(docs, "_cut")
    docs = docs.withColumn(version, F.xxhash64(text))
    hits = hits.select(F.col("key").alias("k"), F.col("version").alias("v"), F.col("cut").alias(cut))
    joined = docs.join(hits, same(docs, hits, {key: "k", version: "v"}), "left")
    parts = F.arrays_zip(F.split(text, "\n").alias("t"), lines_of(F.col(text)).alias("h"))
    kept = F.filter(parts, lambda x: F.coalesce(~F.array_contains(cut, x["h"]), F.lit(True)))
    cleaned = F.when(F.col(cut).isNull(), F.col(text)).otherwise(F.array_join(F.transform(kept, lambda x: x["t"]), "\n"))
    n_lines = F.when(F.col(text).isNull(), 0).otherwise(F.size(F.split(text, "\n"))).cast("long")
    n_kept = F.when(F.col(cut).isNull(), n_lines).otherwise(F.size(kept)).cast("long")
    return joined.withColumns({"n_lines": n_lines, "n_removed": n_lines - n_kept, text: cleaned}) \
        .select(*[c for c in docs.columns if c != version], "n_lines", "n_removed")


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more sources repeat."""
    return remove_boilerplate(table(spark, folder, "documents").select("doc_id", "source", "text"))
