"""Judge URLs by host and path rules, and carry blocks over to aliases of a page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .graph import connected_components

#: Host, path and verdict of each rule.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path; both empty if the URL is null or has no ://."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def alias_key(url: Column) -> Column:
    """One text for the addresses that sites redirect to each other; null for a URL without a host.

    These are the mobile and www forms of a host, http and https, any
    fragment, and a path with or without its last slash, .html or index page.
    Addresses with different queries are different pages.
    """
    host, path = host_and_path(url)
    path = F.regexp_replace(path, r"(/index)?(\.html?)?/?$", "")
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]+)", 1)
    return F.when(host != "", F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), path, query))


def resolve(link: Column, url: Column) -> Column:
    """The address that a link on the page `url` leads to; null for links that lead to no page, such as mailto:.

    The fragment of a relative link is left out.
    """
    site = F.regexp_extract(url, "^[^/?#]*://[^/?#]*", 0)
    own, path = F.regexp_extract(url, "^[^/?#]*://[^/?#]*([^?#]*)", 1), F.regexp_extract(link, "^[^?#]*", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(own, "^/(.*/)?", 1))
    path = F.when(path == "", own).when(F.startswith(path, F.lit("/")), path).otherwise(F.concat(folder, path))
    # A last . or .. names a folder.
    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    parts = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: (
        F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(part == ".", done).otherwise(F.concat(done, F.array(part)))))
    return (
        F.when(F.rlike(link, F.lit("^[A-Za-z][A-Za-z0-9+.-]*://")), link)
        .when((link == "") | F.rlike(link, F.lit("^[A-Za-z][A-Za-z0-9+.-]*:")) | (site == ""), None)
        .when(F.startswith(link, F.lit("//")), F.concat(F.regexp_extract(site, "^[^:]*:", 0), link))
        .otherwise(F.concat(site, F.array_join(parts, "/"), F.regexp_extract(link, r"^[^?#]*(\?[^#]*)", 1)))
    )


def page_links(html: Column, url: Column) -> Column:
    """The addresses that the page `url` names as its own: canonical links, and refreshes to another page."""
    tags = F.regexp_extract_all(html, F.lit(r"""(?i)<(?:link|meta)\s[^>]*(?:canonical|refresh)[^>]*>"""), F.lit(0))
    named = F.transform(tags, lambda tag: F.regexp_extract(tag, r"""(?i)(?:href|url)\s*=\s*["']?\s*([^"'\s>]+)""", 1))
    marked = F.contains(F.lower(html), F.lit("canonical")) | F.contains(F.lower(html), F.lit("refresh"))
    return F.filter(F.transform(F.when(marked, named), lambda link: resolve(link, url)), lambda link: link.isNotNull())


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """`urls` (host, path, ...) with `rule` and `explicit`, the longest rule that fits and its verdict.

    A rule fits its host and all subdomains if the path starts with the
    rule's.  Each address looks up its host's suffixes, and there the starts
    of its path in the lengths that the suffix has rules for, so both joins
    are on equal keys, whatever the number of rules.  Of two equal rules the
    allowing one counts.
    """
    rules = rules.groupBy("host", "path").agg(F.min("verdict").alias("explicit"))
    lengths = rules.groupBy("host").agg(F.collect_set(F.length("path")).alias("lengths"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    wanted = urls.select("host", "path").distinct()
    tries = wanted.select("host", "path", F.explode(suffixes).alias("suffix")).join(lengths.withColumnRenamed("host", "suffix"), "suffix")
    tries = tries.select("host", "path", "suffix", F.explode("lengths").alias("n")).where("length(path) >= n")
    tries = tries.withColumn("start", F.expr("left(path, n)"))
    found = tries.join(rules.toDF("suffix", "start", "explicit"), ["suffix", "start"])
    rule = F.struct(F.length(F.concat("suffix", "start")).alias("n"), F.concat("suffix", "start").alias("rule"), "explicit")
    found = found.groupBy("host", "path").agg(F.max(rule).alias("best")).select("host", "path", "best.rule", "best.explicit")
    return urls.join(found, ["host", "path"], "left")


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict, alias_of) of every row of `pages` (page_id, url, html).

    A rule that fits decides.  Other pages take the verdict of their aliases:
    addresses are tied by the usual redirects (see alias_key) and by the
    canonical and refresh links of the pages, and connected components of
    these ties are aliases of each other.  A page is blocked if a rule blocks
    one of its aliases and none is allowed by a rule; without such an alias it
    is allowed.  The target of a link counts whether or not it is a page of
    the table itself.  Missing URLs and html are no error: such a page has an empty
    host and path, no rule and no alias, and is allowed.
    """
    host, path = host_and_path(F.col("url"))
    own = pages.select("page_id", host.alias("host"), path.alias("path"), alias_key(F.col("url")).alias("alias"),
                       page_links(F.col("html"), F.col("url")).alias("links"))
    own = own.checkpoint()
    host, path = host_and_path(F.col("link"))
    links = own.select("alias", F.explode("links").alias("link")).where("alias is not null").select(
        F.col("alias").alias("a"), host.alias("host"), path.alias("path"), alias_key(F.col("link")).alias("b")
    )
    groups = connected_components(links.select("a", "b")).toDF("alias", "root")

    targets = links.select("host", "path", F.col("b").alias("alias"), F.lit(False).alias("is_page")).distinct()
    addresses = own.drop("links").withColumn("is_page", F.lit(True)).unionByName(targets, allowMissingColumns=True)
    judged = match_rules(addresses, rules).join(groups, "alias", "left")
    judged = judged.withColumn("alias_of", F.coalesce("root", "alias"))
    ruled = judged.where("explicit is not null and alias_of is not null").groupBy("alias_of").agg(
        (F.count_if(F.col("explicit") == "allow") == 0).alias("blocked")
    )
    verdict = F.coalesce("explicit", F.when(F.col("blocked"), "block").otherwise("allow"))
    return judged.where("is_page").join(ruled, "alias_of", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "alias_of")


def rules_table(spark: SparkSession) -> DataFrame:
    """RULES as a table (host, path, verdict)."""
    return spark.sql(f"SELECT * FROM VALUES {', '.join(map(str, RULES))} AS rules (host, path, verdict)")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of RULES, or of its aliases, for every page."""
    return judge_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), rules_table(spark))
