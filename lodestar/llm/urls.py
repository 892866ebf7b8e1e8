"""Allow and block decisions for urls, shared between aliases of one page."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.lines import ascii_lower
from lodestar.operators.graph import component_labels
from lodestar.session import materialize

#: (verdict, host, path); a rule holds for the host, its subdomains and all paths that begin so.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Query parameters that only say where a visitor came from.
_TRACKING = r"(?i)(?<=^|&)(utm_[^=&]*|gclid|dclid|gbraid|wbraid|fbclid|msclkid|yclid|igshid|mc_[ce]id|_ga|_gl|_hsenc|_hsmi)(=[^&]*)?(&|$)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)"""
_BASE = r"""(?is)<base\b[^>]*\bhref=["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\bcontent=["'][^"'>]*?url=([^"'\s>]+)"""


def host(url: Column) -> Column:
    """What stands between the first :// and the path, A-Z lower-cased; empty without a ://."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1))


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def plain_url(url: Column) -> Column:
    """The address that sites send variants of a url to: no scheme, www. or
    m., tracking parameters, fragment, .html or closing slash.  Other queries
    stay, as many sites address their pages by them.  Null without a host."""
    name = F.regexp_replace(host(url), r"^(www|m)\.", "")
    query = F.rtrim(F.regexp_replace(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), _TRACKING, ""), F.lit("&"))
    return F.when(name != "", F.concat(name, F.regexp_replace(path(url), r"(\.html?|/)$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _without_dots(path: Column) -> Column:
    """``path`` with its . and .. parts resolved."""
    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    up = lambda done: F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
    step = lambda done, part: F.when(part == "..", up(done)).when(part == ".", done).otherwise(F.array_append(done, part))
    kept = F.aggregate(F.slice(parts, F.lit(2), F.size(parts)), F.array(F.lit("")), step)
    return F.when(path.contains("/."), F.array_join(kept, "/")).otherwise(path)


def absolute_url(target: Column, base: Column) -> Column:
    """The url that a link to ``target`` leads to from the page at ``base``.
    Null for links that name no page, such as mailto:."""
    site, folder = F.regexp_extract(base, r"^.*?://[^/?#]*", 0), F.regexp_extract(path(base), "^.*/", 0)
    full = (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(target.startswith("//"), F.concat(F.regexp_extract(base, "^(.*?:)//", 1), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path(base), target))
        .when(target.startswith("#"), base)
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target))
    )
    piece = lambda group: F.regexp_extract(full, r"(?s)^(.*?://[^/?#]*)([^?#]*)(.*)$", group)
    return F.concat(piece(1), _without_dots(piece(2)), piece(3))


def _page_links(pages: DataFrame) -> DataFrame:
    """(source, target): each page's url, and those that its canonical link and refresh lead to."""
    named = F.array(*(F.regexp_extract("html", pattern, 1) for pattern in (_CANONICAL, _REFRESH)))
    named = F.transform(F.filter(named, lambda target: target != ""), lambda target: F.struct(target.alias("target"), F.regexp_extract("html", _BASE, 1).alias("base")))
    links = pages.select(F.col("url").alias("source"), F.inline(named))
    target, base = (F.regexp_replace(name, "&(amp|#38|#x26);", "&") for name in ("target", "base"))
    base = F.when(base == "", F.col("source")).otherwise(absolute_url(base, F.col("source")))
    links = materialize(links.select("source", target.alias("target"), base.alias("base")), "page-links")
    return links.select("source", absolute_url(F.col("target"), F.col("base")).alias("target"))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """struct<size,rule,verdict> of the longest rule that fits, else null."""
    fits = lambda name, start: ((host == name) | host.endswith("." + name)) & path.startswith(start)
    found = [F.when(fits(h, p), F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for v, h, p in rules]
    return F.greatest(*found, F.lit(None).cast("struct<size:int,rule:string,verdict:string>"), F.lit(None).cast("struct<size:int,rule:string,verdict:string>"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of ``pages`` (page_id, url, html).

    A url takes the verdict of the longest rule that fits.  One without a rule
    takes that of its aliases: urls connected through ``redirects`` (source,
    target), canonical links and refreshes in the html, relative ones too, and
    the plain form of each url.  If any alias is allowed by a rule, it is allowed; else, if any
    is blocked, it is blocked; else it is allowed.  ``rules`` is a short list.
    A null url, or one without ://, has an empty host and path, no aliases,
    and is allowed.  Other columns are ignored.
    """
    url = F.col("url")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select("page_id", plain_url(url).alias("node"), host(url).alias("host"), path(url).alias("path")).withColumn("found", rule)
    judged = materialize(judged.select("page_id", "node", "host", "path", "found.rule", "found.verdict"), "judged-urls")

    links = _page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    links = materialize(links, "links")
    edges = links.select(plain_url(F.col("source")).alias("a"), plain_url(F.col("target")).alias("b"))
    aliases = materialize(component_labels(edges.filter("a != b")), "aliases")

    # Linked urls count by their own rules, whether or not they are among the pages.
    ends = links.select(F.explode(F.array("source", "target")).alias("url"))
    ends = ends.select(plain_url(url).alias("node"), matching_rule(host(url), path(url), rules)["verdict"].alias("verdict"))
    votes = judged.select("node", "verdict").unionByName(ends)
    votes = votes.groupBy("node").agg(F.max(F.col("verdict") == "allow").alias("allow"), F.max(F.col("verdict") == "block").alias("block"))
    votes = votes.filter("node IS NOT NULL AND (allow OR block)").join(aliases, votes.node == aliases.v, "left")
    groups = votes.groupBy(F.coalesce("label", "node").alias("group")).agg(F.max("allow").alias("allow"))
    shared = materialize(groups.select("group", F.when(F.col("allow"), "allow").otherwise("block").alias("shared")), "shared-verdicts")

    named = judged.join(aliases, judged.node == aliases.v, "left").withColumn("group", F.coalesce("label", "node"))
    return named.join(shared, "group", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict"))
