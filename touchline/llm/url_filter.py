"""Apply allow and block rules to pages by URL, propagating verdicts across URL aliases.

URLs connected by redirects or canonical links form alias groups, computed as connected
components. Only built-in Spark functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import to_valid_utf8, ascii_lower, join_results
from touchline.llm.urls import (
    normalize_url,
    extract_alias_urls,
    resolve_url,
    url_host,
    url_path,
)
from touchline.operators.graphs import connected_components
from touchline.operators.skew import salted_join
from touchline.session import materialize


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, a `verdict` of allow or block, and its `reason`.

    `pages` has `page_id`, `url` and `html`, and `rules` has `host`, `path` and `verdict`. A rule
    matches URLs on its host or any subdomain whose path starts with the rule's path. The longest
    match takes precedence, and allow wins ties. Aliases come from the canonical links and
    meta-refresh redirects in `html`, and from a crawler's `redirects` (`url`, `location`).

        reason          verdict       when
        rule            the rule's    a rule matches the page's own URL
        allowed_alias   allow         otherwise, if a rule explicitly allows any of its aliases
        blocked_alias   block         otherwise, if a rule blocks any of its aliases
        default         allow         otherwise

    An alias applies even if it was never crawled. A null URL or one without `://` has an empty host
    and path, no aliases, and is allowed. Null HTML has no links, and long HTML is scanned in full.
    A rule with a null path matches every path; one with no host or an unknown verdict is ignored.
    All rows are returned, including duplicates, and the new columns replace any of the same name.
    """
    rules = materialize(_deduplicate_rules(rules))
    url = to_valid_utf8(F.col("url"))
    # The page ID is in the key only as a salt, to avoid skew from frequently fetched URLs.
    join_key = F.struct(url.alias("url"), F.xxhash64("page_id").alias("spread"))
    references = extract_alias_urls(to_valid_utf8(F.col("html"))).alias("references")
    crawled_pages = materialize(
        pages.select(join_key.alias("key"), url.alias("url"), references)
    )

    alias_links = crawled_pages.select("url", F.explode("references").alias("location"))
    if redirects is not None:
        alias_links = alias_links.union(
            redirects.select(url, to_valid_utf8(F.col("location")))
        )
    alias_verdicts = _alias_verdicts(alias_links, rules)

    rule_matches = _with_matching_rule(crawled_pages.select("key", "url"), rules)
    rule_matches = materialize(
        rule_matches.withColumn("address", F.coalesce(normalize_url(url), F.lit("")))
    )
    allowed = F.col("allowed")
    alias_allowed = F.col("alias_allowed")
    verdicts = salted_join(rule_matches, alias_verdicts, "address", "left").select(
        "key",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "rule",
        F.when(~F.coalesce(allowed, alias_allowed), "block")
        .otherwise("allow")
        .alias("verdict"),
        F.when(allowed.isNotNull(), "rule")
        .when(alias_allowed, "allowed_alias")
        .when(~alias_allowed, "blocked_alias")
        .otherwise("default")
        .alias("reason"),
    )
    return join_results(pages, join_key, verdicts)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one row per `domain` and path `prefix`, `allowed` if any of its rules allows it."""
    return (
        rules.select(
            *(
                to_valid_utf8(F.col(name)).alias(name)
                for name in ("host", "path", "verdict")
            )
        )
        .filter("host != '' AND verdict IN ('allow', 'block')")
        .groupBy(
            ascii_lower(F.col("host")).alias("domain"), F.col("path").alias("prefix")
        )
        .agg(F.bool_or(F.col("verdict") == "allow").alias("allowed"))
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return distinct rows with the best matching `rule` for their `url` and its `allowed` flag.

    To avoid comparing a URL with every rule for a domain, its host suffixes and path prefixes are
    used as join keys, only at lengths that occur in the rules. The rule tables have a known size,
    so Spark either broadcasts them or splits a skewed domain's join across several tasks.
    """
    domain_depths = rules.agg(F.collect_set(F.size(F.split("domain", r"\.")))).first()[
        0
    ]
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    domains = F.array(
        *(F.substring_index("host", ".", -depth) for depth in domain_depths or [1])
    )
    prefixes = F.transform("lengths", lambda length: F.left(F.col("path"), length))

    url = F.col("url")
    rule_name = F.concat("domain", "prefix")
    precedence = F.struct(F.length(rule_name), "allowed", rule_name.alias("rule"))
    return (
        urls.withColumns({"host": url_host(url), "path": url_path(url)})
        .withColumn("domain", F.explode(F.array_distinct(domains)))
        .join(materialize(prefix_lengths), "domain", "left")
        .withColumn("prefix", F.explode_outer(F.array_distinct(prefixes)))
        .join(rules, ["domain", "prefix"], "left")
        .groupBy(urls.columns)
        .agg(F.max(F.when(F.isnotnull("allowed"), precedence)).alias("winner"))
        .select(*urls.columns, "winner.rule", "winner.allowed")
    )


def _alias_verdicts(alias_links: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `alias_allowed` for every `address` in an alias group with at least one rule match."""
    url = F.col("url")
    edge_columns = (
        normalize_url(url).alias("a"),
        resolve_url(url, F.col("location")).alias("b"),
    )
    components = materialize(
        connected_components(materialize(alias_links.select(*edge_columns)))
    )
    rule_matches = _with_matching_rule(
        components.withColumnRenamed("node", "url"), rules
    ).filter("rule IS NOT NULL")
    verdicts = rule_matches.groupBy("component").agg(
        F.bool_or("allowed").alias("alias_allowed")
    )
    node_verdicts = salted_join(components, materialize(verdicts), "component")
    return materialize(node_verdicts.selectExpr("node AS address", "alias_allowed"))
