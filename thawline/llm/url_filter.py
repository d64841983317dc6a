"""Apply URL allow and block rules to pages and their aliases, using only DataFrame operations.

Redirects and canonical links make URLs equivalent. A block rule on one URL propagates to its whole connected component,
unless any URL in the component is explicitly allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thawline.llm import urls
from thawline.llm.components import connected_components
from thawline.llm.frames import build_lookup, deduplicate_by_key, checkpoint_to_scratch

RULE_SCHEMA = "host string, path string, action string"


def _with_rules(named: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, and the best-matching ``rule`` and its ``action`` by joining on host suffixes."""
    valid_rules = rules.filter(
        F.col("action").isin("allow", "block") & (F.col("host") != "")
    ).select(
        urls.extract_host(F.concat(F.lit("://"), "host")).alias("suffix"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "action",
    )
    max_host_labels = (
        valid_rules.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    )
    suffixes = F.array_distinct(
        F.array(
            *(F.substring_index("host", ".", -n) for n in range(1, max_host_labels + 1))
        )
    )
    parsed_urls = named.withColumns(
        {
            "host": urls.extract_host(F.col("url")),
            "path": urls.extract_path(F.col("url")),
        }
    )
    candidates = build_lookup(valid_rules.distinct(), ["suffix"], "url-rules").join(
        parsed_urls.withColumn("suffix", F.explode(suffixes)),
        F.struct(*named.columns),
        "left",
    )
    rule = F.concat("suffix", "prefix")
    priority = F.struct(
        F.length(rule), F.col("action") == "allow", rule.alias("rule"), "action"
    )
    best_matches = candidates.groupBy(*parsed_urls.columns).agg(
        F.max(F.when(F.startswith("path", "prefix"), priority)).alias("best")
    )
    return best_matches.select(*parsed_urls.columns, "best.rule", "best.action")


def _build_alias_edges(links: DataFrame, evaluated_urls: DataFrame) -> DataFrame:
    declared_edges = links.select(
        urls.normalize_url(F.col("url")), urls.normalize_url(F.col("target"))
    )
    return declared_edges.union(
        evaluated_urls.select("address", urls.infer_redirect_target(F.col("address")))
    ).toDF("one", "other")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page (``page_id``, ``url``, ``html``).

    A rule (``host``, ``path``, ``action``) matches URLs on its host or any subdomain by path prefix. The longest match
    takes precedence, and ties resolve to allow. A page that matches a rule gets that rule's action as its verdict. An
    unmatched page is blocked if any of its aliases is blocked and none is explicitly allowed. Aliases come from
    canonical links, meta refresh tags, crawler ``redirects`` (``url``, ``target``) and ``urls.infer_redirect_target``;
    they need not have been crawled themselves.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``alias_group`` and, for a page blocked through an
    alias, ``inherited_rule``. A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is
    allowed. Null HTML has no links. Pages are deduplicated by ``page_id``, keeping the greatest URL. Rules with no host
    or an unknown action are ignored, and a null rule path matches every path.
    """
    pages = deduplicate_by_key(pages.select("page_id", "url", "html"), "page_id", "url")
    pages = checkpoint_to_scratch(
        pages.select(
            "page_id",
            "url",
            urls.extract_declared_aliases(F.col("html")).alias("targets"),
        ),
        "page-links",
    )
    links = pages.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = checkpoint_to_scratch(
        links.withColumn("target", urls.resolve_url(F.col("url"), F.col("target"))),
        "links",
    )

    # Deduplicate before joining to the rules: salting cannot spread the identical rows of a heavily linked URL.
    linked_urls = links.select(
        F.explode(F.array("url", "target")).alias("url")
    ).distinct()
    all_urls = pages.select("page_id", "url").unionByName(
        linked_urls, allowMissingColumns=True
    )
    evaluated_urls = checkpoint_to_scratch(
        _with_rules(all_urls, rules).withColumn(
            "address", urls.normalize_url(F.col("url"))
        ),
        "judged-urls",
    )
    roots = connected_components(
        _build_alias_edges(links, evaluated_urls)
    ).withColumnRenamed("node", "address")
    grouped_urls = build_lookup(roots, ["address"], "alias-roots").join(
        evaluated_urls, F.struct("page_id", "url"), "left"
    )
    grouped_urls = grouped_urls.withColumn("alias_group", F.coalesce("root", "address"))

    matches_by_group = grouped_urls.dropna(subset="rule").groupBy("alias_group")
    group_verdicts = matches_by_group.agg(
        F.every(F.col("action") == "block").alias("is_blocked"),
        F.min("rule").alias("group_rule"),
    )
    blocked_groups = build_lookup(
        group_verdicts.filter("is_blocked"), ["alias_group"], "blocked-groups"
    )
    inherited_rule = F.when(F.col("rule").isNull(), F.col("group_rule"))
    verdict = F.coalesce("action", F.when(F.col("is_blocked"), "block"), F.lit("allow"))
    return blocked_groups.join(
        grouped_urls.dropna(subset="page_id"), "page_id", "left"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "alias_group",
        inherited_rule.alias("inherited_rule"),
    )
