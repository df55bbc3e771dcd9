"""URL allow and block rules, with blocks that follow redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faceoff.llm.graph import connected_components
from faceoff.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# A page's other addresses: its canonical link, and where it sends its readers.
CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>;]+)"


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, AFTER_SCHEME, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 2), F.lit(""))


def address(url: Column) -> Column:
    """A url without scheme and fragment: what makes two links lead to the same page."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(url_host(url) != "", F.concat(url_host(url), rest))


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) of the canonical links and page-level redirects in `pages` (url, html)."""
    found = pages.select("url", F.explode(F.array(
        F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1)
    )).alias("target")).where("target <> '' and url is not null")
    plain = F.regexp_replace("target", "(?i)&(amp|#38|#x26);", "&")
    return found.select("url", resolved(F.col("url"), plain).alias("target"))


def resolved(url: Column, target: Column) -> Column:
    """`target` as a browser follows it from the page `url`: relative links become whole ones."""
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)?", 1)
    path, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.regexp_extract(url_path(url), r"(?s)^(.*/)", 1)
    whole = (
        F.when(path == "", url_path(url))
        .when(path.startswith("/"), path)
        .otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path))
    )
    steps = F.split(F.regexp_replace(whole, "^/", ""), "/")
    up = lambda taken: F.slice(taken, 1, F.greatest(F.size(taken) - 1, F.lit(0)))
    taken = F.aggregate(
        steps, F.array().cast("array<string>"),
        lambda taken, step: F.when(step == "..", up(taken)).when(step == ".", taken).otherwise(F.concat(taken, F.array(step))),
    )
    # A link that ends in a dot step leads to the folder itself.
    taken = F.when(F.element_at(steps, -1).isin(".", ".."), F.concat(taken, F.array(F.lit("")))).otherwise(taken)
    same_query = (path == "") & ~rest.startswith("?")
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .otherwise(F.concat(site, F.lit("/"), F.array_join(taken, "/"), F.when(same_query, query).otherwise(""), rest))
    )


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """`urls` (host, path, ...) with `rule` and `verdict` of the longest rule that fits, else null.

    `rules` has verdict, host and path. Every distinct host is looked up once under
    each of its parent domains and gets the list of rules that can fit; each url
    then tries only those. An allow rule wins over an equally long block rule.
    """
    hosts = urls.select("host").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    by_host = rules.groupBy("host").agg(F.collect_set(F.struct(
        (F.length("host") + F.length("path")).alias("n"), (F.col("verdict") == "allow").alias("allow"), "path",
        F.concat("host", "path").alias("rule"), "verdict",
    )).alias("rules"))
    fitting = hosts.select(F.col("host").alias("site"), F.explode(parents).alias("host")).join(by_host, "host")
    fitting = fitting.groupBy("site").agg(F.flatten(F.collect_list("rules")).alias("rules"))
    # Read back, this side has no partitioning that the join would have to keep, so
    # Spark can split a host that very many urls share.
    fitting = materialize(fitting, "host-rules")
    best = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["path"])))
    return (
        urls.join(fitting, urls.host == fitting.site, "left").withColumn("best", best)
        .withColumn("rule", F.col("best.rule")).withColumn("verdict", F.col("best.verdict"))
        .drop("site", "rules", "best")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of `pages` (page_id, url, html).

    A page that a rule fits gets the rule's verdict. Any other page shares the
    fate of its aliases: pages and addresses connected by redirects or canonical
    links, whichever way they point. If a rule allows one of them it is allowed;
    else if a rule blocks one it is blocked; else it is allowed. `links` (url,
    target) adds redirects known from elsewhere, such as a crawl log. A null url
    has an empty host and path and no aliases.
    """
    edges = page_links(pages)
    if links is not None:
        edges = edges.union(links.select("url", "target"))
    ends = edges.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"))
    members = connected_components(ends)
    judged = matching_rules(
        members.withColumn("url", F.concat(F.lit("//://"), "node"))
        .select("component", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")),
        rules,
    )
    fates = judged.groupBy("component").agg(
        F.max((F.col("verdict") == "allow").cast("int")).alias("allowed"),
        F.max((F.col("verdict") == "block").cast("int")).alias("blocked"),
    ).where("blocked = 1 and coalesce(allowed, 0) = 0")
    blocked = members.join(fates, "component", "left_semi").select("node")
    rows = matching_rules(
        pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                     address(F.col("url")).alias("address")),
        rules,
    )
    own = rows.join(blocked.withColumn("hit", F.lit(True)), rows.address == blocked.node, "left")
    fate = F.when(F.col("hit"), "block").otherwise("allow")
    return own.select("page_id", "host", "path", "rule", F.coalesce("verdict", fate).alias("verdict"))
