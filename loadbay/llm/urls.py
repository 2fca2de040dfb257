"""Allow or block pages using host and path rules. Scales to rule lists of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.prefix_join import prefix_join
from loadbay.llm.text import ascii_lower, or_empty

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def host_key(host: Column) -> Column:
    """Build a reverse-domain key, such as `org.example.www.` for www.example.org.

    A host's key is a prefix of its subdomains' keys.
    """
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(reversed_host: Column | str, path: Column | str) -> Column:
    """Join host key and path with a slash. Hosts have none, so paths can't match subdomains."""
    return F.concat(reversed_host, F.lit("/"), path)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return (
        rules.select(
            ascii_lower(or_empty("host")).alias("host"),
            or_empty("path").alias("path"),
            "verdict",
        )
        .filter(F.col("host").rlike("^[^/]+$") & F.isnotnull("verdict"))
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("host_key", host_key(F.col("host")))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Evaluate pages (page_id, url) against rules (host, path, verdict).

    Returns page_id, host, path, rule and verdict. The host runs from the first `://` to the next
    `/`, `?` or `#` and is ASCII-lowercased; the path continues up to `?` or `#`. Both are empty if
    the url is null or has no `://`. A rule matches its host and all subdomains when its path is a
    prefix of the page's path. The longest matching rule wins, with ties broken by the longer host.
    `rule` holds its host and path. If none matches, `rule` is null and the verdict is `default`.

    Verdicts are `allow` and `block`; if a rule is listed with both, `block` takes precedence. A
    null rule path matches all paths, and rules without a host or verdict are ignored. The output
    is deduplicated on page_id, host and path.

    Uses two range joins: the first finds the rule hosts that match each page, and the second finds
    the matching rule paths for each of those hosts.
    """
    rules = _normalize_rules(rules)
    url = or_empty("url")
    parsed_df = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    host_matches_df = prefix_join(
        parsed_df.select(
            host_key(F.col("host")).alias("key"), F.struct("*").alias("point")
        ),
        rules.selectExpr("host_key AS key", "host_key AS value").distinct(),
    ).select("point", F.explode_outer("values").alias("host_key"))

    rule_name = F.concat("host", "path")
    ranked_rule = F.struct(
        F.length(rule_name).alias("length"),
        F.length("host").alias("host_length"),
        rule_name.alias("rule"),
        "verdict",
    )
    path_matches_df = prefix_join(
        host_matches_df.select(
            or_empty(_path_key("host_key", "point.path")).alias("key"), "point"
        ),
        rules.select(
            _path_key("host_key", "path").alias("key"), ranked_rule.alias("value")
        ),
    )
    return (
        path_matches_df.groupBy("point.page_id", "point.host", "point.path")
        .agg(F.max(F.array_max("values")).alias("best"))
        .select(
            "page_id",
            "host",
            "path",
            "best.rule",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )
