"""Removal of boilerplate lines that many sites share.

The sites of each line are counted by HyperLogLog sketches, one per line hash,
which merge in the aggregation. Where the estimate is too close to the limit
to decide, the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored
from fleetpulse.llm.text import text_key, text_or_empty
from fleetpulse.operators.skew import SALTS, salt

BOILERPLATE_LINES_SQL = r"""
WITH lines AS (
    SELECT row_no, doc_id, site, unnest(string_split(coalesce(text, ''), chr(10))) AS line
    FROM (SELECT row_number() OVER () AS row_no, doc_id, source AS site, text FROM documents)
), shared AS (
    SELECT trim(line) AS line FROM lines WHERE trim(line) <> ''
    GROUP BY 1 HAVING count(DISTINCT site) >= 10
)
SELECT any_value(doc_id) AS doc_id, count(*) AS n_lines, count(shared.line) AS n_removed
FROM lines LEFT JOIN shared ON trim(lines.line) = shared.line
GROUP BY row_no
"""

#: The sketches have 2^10 registers: a relative standard error of 3.25 %.
SKETCH_BITS = 10
#: Estimates within four standard errors of the limit are checked exactly.
MARGIN = 0.13


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def shared_lines(documents: DataFrame, site: str, min_sites: int) -> DataFrame:
    """Hashes (line) of the lines that occur on `min_sites` sites or more."""
    lines = documents.select(F.col(site).alias("site"), F.explode(_lines(F.col("text"))).alias("line"))
    lines = lines.filter("trim(line) <> '' AND site IS NOT NULL").select("site", _line_hash(F.col("line")).alias("line"))
    sites = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("site").cast("string"), F.lit(SKETCH_BITS)))
    spread = stored(
        lines.groupBy("line").agg(sites.alias("sites")).filter(F.col("sites") >= min_sites * (1 - MARGIN)), "line-spread"
    )
    close = spread.filter(F.col("sites") <= min_sites * (1 + MARGIN)).select("line")
    exact = (
        lines.join(close, "line", "left_semi").distinct().groupBy("line").count().filter(F.col("count") >= min_sites)
    )
    return spread.filter(F.col("sites") > min_sites * (1 + MARGIN)).select("line").unionByName(exact.select("line"))


def remove_boilerplate(documents: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """Remove from every text the lines that `min_sites` sites or more have.

    Lines are compared without the spaces around them; blank lines are never
    boilerplate. Returns one row per row of `documents`: doc_id, n_lines,
    n_removed, text (what is left). Null text has one blank line and stays
    null. Rows without a site lose shared lines, but don't count as a site.
    """
    shared = stored(shared_lines(documents, site, min_sites), "shared-lines")
    # A line may be in a large part of all texts: every shared line meets the
    # texts in each of the salts.
    spread = shared.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    row_key = F.struct(F.col("doc_id"), text_key(text_or_empty()).alias("text")).alias("row_key")
    found = (
        documents.select(row_key, F.explode(F.array_distinct(_lines(F.col("text")))).alias("line"))
        .select("row_key", _line_hash(F.col("line")).alias("line"), salt("row_key").alias("salt"))
        .join(spread, ["line", "salt"])
        .groupBy("row_key")
        .agg(F.collect_set("line").alias("shared"))
    )
    lines = _lines(text_or_empty())
    kept = F.filter(lines, lambda x: F.trim(x).eqNullSafe("") | ~F.array_contains("shared", _line_hash(x)))
    rows = documents.select("doc_id", "text", row_key).join(found, "row_key", "left")
    return rows.select(
        "doc_id",
        F.size(lines).alias("n_lines"),
        F.when(F.col("shared").isNull(), 0).otherwise(F.size(lines) - F.size(kept)).alias("n_removed"),
        F.when(F.col("shared").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
    )
