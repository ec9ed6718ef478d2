"""URL filter by host rules and by a tree of path templates.

Per host, paths form a tree of segments.  Segments that vary (numbers, and
places where most values are rare) become wildcards.  Pages that are known to
be good or bad, for example by a classifier of their text, are examples.
Sibling branches with similar shares of bad examples are merged, and a
template is rejected when the smoothed share of its branch is high.  A page
without evidence of its own is thus judged by others of its template.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rows import stored

#: (host suffix + path prefix, verdict); the longest that fits wins.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: What a page does not show: scripts, styles and comments (to the end if not closed), and tags.
UNSEEN = r"(?is)<(script|style)\b.*?(?:</\1|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"
#: Path levels of the tree; deeper segments count as one value of the last level.
LEVELS = 4
#: A level varies if it has over so many values with fewer than FEW pages each on average.
MANY, FEW = 8, 4
#: Smoothing: examples that the host's share counts for, the share from which a template is rejected, and the usual one.
PRIOR_PAGES, BAD_SHARE, COMMON_SHARE = 1.0, 0.5, 0.05
#: Siblings whose bad shares differ from that of all of them by less than this many standard errors are merged.
ALIKE = 2.0


def ascii_lower(value: Column) -> Column:
    return F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return ascii_lower(host), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits the host or a parent domain and the start of the path, else NULL."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda pair: (len(pair[0]), pair[0])):
        domain, prefix = rule.split("/", 1)
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def visible_text(html: Column) -> Column:
    """What a page shows: its text without scripts, styles, comments and tags."""
    return F.regexp_replace(html, UNSEEN, " ")


def templates(pages: DataFrame) -> DataFrame:
    """Replace variable segments of ``segments`` by ``*``, level by level from the host down.

    Each level counts values under the same parent template; only these counts
    are joined back, so a host with a third of all pages is split by value.
    """
    numbered = F.transform("segments", lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s))
    paths = pages.select("host", numbered.alias("segments"), "bad", "good").groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.sum("bad").alias("bad"), F.sum("good").alias("good")
    )
    paths = stored(paths.withColumn("template", F.lit("")))
    for level in range(LEVELS):
        paths = paths.withColumn("value", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
        values = paths.groupBy("host", "template", "value").agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        parents = values.groupBy("host", "template").agg(
            F.count("*").alias("n_values"), F.sum("pages").alias("n"), F.sum("bad").alias("n_bad"), F.sum(F.col("bad") + F.col("good")).alias("n_known")
        )
        joined = paths.join(parents, ["host", "template"])
        varies = (F.col("n_values") > MANY) & (F.col("n") < FEW * F.col("n_values"))
        paths = joined.withColumn(
            "template", F.when(F.col("value") == "", F.col("template")).otherwise(F.concat("template", F.lit("/"), F.when(varies, F.lit("*")).otherwise(F.col("value"))))
        ).select("host", "segments", "pages", "bad", "good", "template")
    return paths


def judge_templates(paths: DataFrame) -> DataFrame:
    """(host, segments) with template and ``bad_share``, after merging similar branches.

    Branches under one parent are compared with the share of all of them.
    Those that are alike form one branch, and so do those clearly below and
    those clearly above; the examples of a merged branch count together,
    smoothed towards the host's share.
    """
    keys = ["host", "parent"]
    leaves = paths.groupBy("host", "template").agg(F.sum("bad").alias("bad"), F.sum(F.col("bad") + F.col("good")).alias("known"))
    leaves = leaves.withColumn("parent", F.regexp_extract("template", "^(.*)/", 1))
    siblings = leaves.groupBy(keys).agg(F.sum("bad").alias("all_bad"), F.sum("known").alias("all_known"))
    hosts = siblings.groupBy("host").agg(F.sum("all_bad").alias("host_bad"), F.sum("all_known").alias("host_known"))

    def smoothed(bad: str, known: str, share: Column | float) -> Column:
        return (F.col(bad) + PRIOR_PAGES * share) / (F.col(known) + PRIOR_PAGES)

    common = smoothed("all_bad", "all_known", COMMON_SHARE)
    apart = (F.col("bad") - F.col("known") * common) / F.sqrt(F.greatest(F.col("known"), F.lit(1)) * common * (1 - common))
    side = F.when(apart > ALIKE, 1).when(apart < -ALIKE, -1).otherwise(0)
    leaves = leaves.join(siblings, keys).withColumn("side", side).select(*keys, "side", "template", "bad", "known")
    branches = leaves.groupBy(*keys, "side").agg(F.sum("bad").alias("bad"), F.sum("known").alias("known")).join(hosts, "host")
    share = smoothed("bad", "known", smoothed("host_bad", "host_known", COMMON_SHARE))
    judged = leaves.select(*keys, "side", "template").join(branches.select(*keys, "side", share.alias("bad_share")), [*keys, "side"])
    return paths.join(judged, ["host", "template"]).select("host", "segments", "template", "bad_share")


def judge(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = RULES,
    bad: str | None = None,
    id_column: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """One row per page: host, path, the fitting rule, its template with its bad share, and the verdict.

    A fitting rule decides; else the page's template does.  ``bad`` names a
    boolean column that tells good from bad examples; pages where it is NULL
    are none, nor are good pages that a rule blocks.  Without examples,
    templates are allowed.  NULL URLs and those without ``://`` have an empty
    host and path and share one template.
    """
    host, path = split_url(F.col(url))
    is_bad = F.col(bad) if bad else F.lit(None).cast("boolean")
    rows = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"), is_bad.alias("is_bad"))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("rule").isin([rule for rule, verdict in rules if verdict == "block"])
    pieces = F.filter(F.split("path", "/"), lambda s: s != "")
    segments = F.when(F.size(pieces) > LEVELS, F.concat(F.slice(pieces, 1, LEVELS - 1), F.array(F.array_join(F.slice(pieces, LEVELS, 1 << 30), "/")))).otherwise(pieces)
    rows = rows.withColumn("segments", segments)
    rows = stored(rows)
    counts = [F.coalesce(known, F.lit(False)).cast("long") for known in (F.col("is_bad"), ~F.col("is_bad") & ~F.coalesce(blocked, F.lit(False)))]
    judged = judge_templates(templates(rows.select("host", "segments", counts[0].alias("bad"), counts[1].alias("good"))))
    numbered = F.transform("segments", lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s))
    rows = rows.withColumn("segments", numbered)
    verdict = F.when(F.col("rule").isNotNull(), F.when(blocked, "block").otherwise("allow")).otherwise(
        F.when(F.col("bad_share") >= BAD_SHARE, "block").otherwise("allow")
    )
    return rows.join(judged, ["host", "segments"]).select(
        F.col("id").alias(id_column), "host", "path", "rule", verdict.alias("verdict"), "template", "bad_share"
    )
