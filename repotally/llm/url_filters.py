"""URL allowlist and blocklist filtering that propagates blocks to URL aliases.

Redirects and canonical links group URLs into connected components. A URL that matches a rule gets
that rule's verdict, so an explicit allow is never overridden. Any other URL is blocked if a rule
blocks any URL in its component, whether or not that URL was crawled.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    isnotnull,
    isnull,
    left,
    lit,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from repotally.llm import urls
from repotally.llm.columns import text_or_empty
from repotally.llm.staging import staged_job
from repotally.operators.components import connected_components, renamed
from repotally.operators.joins import skew_safe_join
from repotally.workspace import materialise, materialise_with_metrics

ALLOW, BLOCK = "allow", "block"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build ``(verdict, host, path)`` rows from pairs such as ``("block", "example.com/en/")``."""
    rows = []
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        rows.append(struct(lit(verdict), lit(host), lit(slash + path)))
    rule_array = array(*rows).cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rule_array))


def _match_best_rules(distinct_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(url, rule, verdict)`` with the highest-precedence rule for each matching URL.

    URLs are joined on host suffix, then on path prefix, using only the prefix lengths found in the
    rules for that suffix. Both are equi-joins, so a host may have any number of rules.
    """
    valid_rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & isnotnull("host")
    ).select(
        urls.ascii_lower(col("host")).alias("suffix"),
        text_or_empty("path").alias("prefix"),
        "verdict",
    )
    valid_rules, metrics = materialise_with_metrics(
        valid_rules.groupBy("suffix", "prefix").agg(F.min("verdict").alias("verdict")),
        labels=F.max(size(split("suffix", r"\."))),
    )
    prefix_lengths = valid_rules.groupBy("suffix").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    label_counts = range(1, (metrics.get("labels") or 1) + 1)
    suffixes = array(*[substring_index("host", ".", -count) for count in label_counts])
    url = col("url")
    url_suffixes = distinct_urls.select(
        url, urls.extract_host(url).alias("host"), urls.extract_path(url).alias("path")
    ).select(url, "path", explode(array_distinct(suffixes)).alias("suffix"))
    prefixes = array_distinct(transform("lengths", lambda length: left("path", length)))
    url_prefixes = skew_safe_join(url_suffixes, prefix_lengths, ["suffix"]).select(
        url, "suffix", explode(prefixes).alias("prefix")
    )
    rule = concat("suffix", "prefix")
    precedence = struct(-F.length(rule), "verdict", rule.alias("rule"))
    return (
        skew_safe_join(url_prefixes, valid_rules, ["suffix", "prefix"])
        .groupBy(url)
        .agg(F.min(precedence).alias("best"))
        .select(url, "best.rule", "best.verdict")
    )


def _extract_aliases(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Return ``(url, target)`` for every canonical link and redirect, with absolute target URLs."""
    aliases = pages.select("url", explode("targets").alias("target"))
    if redirects is not None:
        aliases = aliases.unionByName(redirects.select("url", "target"))
    return aliases.withColumn(
        "target", urls.resolve_url(col("url"), col("target"))
    ).dropna()


def _find_alias_components(distinct_urls: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find connected components over URL-to-normalized-URL edges and normalized alias pairs."""
    url, target = col("url"), col("target")
    normalization_edges = distinct_urls.select(
        url.alias("a"), urls.normalize_url(url).alias("b")
    )
    alias_edges = aliases.select(urls.normalize_url(url), urls.normalize_url(target))
    edges, metrics = materialise_with_metrics(
        normalization_edges.union(alias_edges).filter("a <> b").distinct()
    )
    return connected_components(edges, metrics["rows"])


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Apply ``(verdict, host, path)`` rules to each ``(page_id, url, html)`` row.

    A rule matches URLs on its host and all subdomains whose path starts with the rule's path. The
    longest rule takes precedence, and allow wins ties. Aliases come from canonical links and
    refresh redirects in the pages, ``redirects`` (``url``, ``target``) and :func:`urls.normalize_url`.

    Returns ``page_id``, ``url``, ``host``, ``path``, the matching ``rule`` or null, ``verdict``,
    and ``blocked_alias``: for pages with no matching rule, the lexicographically smallest blocked
    URL in their component.

    Every row gets a result, including duplicates and rows with a null id. A URL that is null or
    lacks ``://`` has an empty host and path, has no aliases, and is allowed. Null HTML contributes
    no aliases. Rules with a null host or unknown verdict, redirects containing a null, and other
    columns are ignored.
    """
    url = col("url")
    with staged_job(pages.sparkSession) as write_result:
        targets = urls.extract_alias_targets(text_or_empty("html")).alias("targets")
        pages = materialise(pages.select("page_id", url, targets))
        aliases = materialise(_extract_aliases(pages, redirects))
        alias_urls = aliases.select(explode(array(url, "target")))
        distinct_urls = materialise(
            pages.select(url).union(alias_urls).dropna().distinct()
        )

        urls_with_rules = distinct_urls.join(
            _match_best_rules(distinct_urls, rules), "url", "left"
        )
        singletons = urls_with_rules.withColumn("component", url)
        url_components = materialise(
            renamed(
                singletons, "component", _find_alias_components(distinct_urls, aliases)
            )
        )
        blocked = (
            url_components.filter(col("verdict") == BLOCK)
            .groupBy("component")
            .agg(F.min(url).alias("blocked_alias"))
        )
        joined = skew_safe_join(
            pages,
            skew_safe_join(url_components, blocked, ["component"], "left"),
            ["url"],
            "left",
        )
        inherited_verdict = when(isnotnull("blocked_alias"), BLOCK).otherwise(ALLOW)
        return write_result(
            joined.select(
                "page_id",
                url,
                urls.extract_host(url).alias("host"),
                urls.extract_path(url).alias("path"),
                "rule",
                coalesce("verdict", inherited_verdict).alias("verdict"),
                when(isnull("rule"), col("blocked_alias")).alias("blocked_alias"),
            )
        )
