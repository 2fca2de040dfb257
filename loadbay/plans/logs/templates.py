"""Mine recurring templates from log messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.pages import last_exception
from loadbay.functions.times import timestamp_literal
from loadbay.operators.joins import lookup_join
from loadbay.operators.scratch import materialize
from loadbay.plans.logs.pages import page_events
from loadbay.sources.tables import StagingArea

PLACEHOLDER = "<*>"
TRUNCATION_MARKER = "(cut off)"

_SOURCE_COLUMNS = ("log_level", "logger")
_QUOTED_PATTERN = r"""(?<!\w)(?:'(?:[^']|\b'\b)*+'|"[^"]*+")"""
_PATH_OR_NUMBER_PATTERN = (
    r"(?<![^\s=(\[,])(?=[^\s=(),;\[\]]*?[0-9/])[^\s=(),;\[\]]*[^\s=(),;\[\]:.]"
)


def _mark_truncated_pages(log_pages: DataFrame) -> DataFrame:
    """Append `TRUNCATION_MARKER` to pages that end in the middle of a line."""
    html = F.col("html")
    is_complete = F.right(html, F.lit(1)).isin(">", "\n", "\r")
    marked_html = F.when(is_complete, html).otherwise(
        F.concat(html, F.lit(TRUNCATION_MARKER))
    )
    return log_pages.withColumn("html", marked_html)


def _mask_variables(message: Column) -> Column:
    """Mask the quoted strings, paths and tokens containing a digit in a message.

    Truncated messages all map to `TRUNCATION_MARKER`, or each would look like a rare template.
    """
    masked = F.trim(
        F.regexp_replace(
            message, f"{_QUOTED_PATTERN}|{_PATH_OR_NUMBER_PATTERN}", PLACEHOLDER
        )
    )
    return F.when(message.endswith(TRUNCATION_MARKER), TRUNCATION_MARKER).otherwise(
        masked
    )


def _derive_templates(masked_messages: DataFrame, min_variants: int) -> DataFrame:
    """Mask token positions with at least `min_variants` values in otherwise identical messages.

    A token's context key is the XOR of the hashes of all other tokens. This keeps the cost linear
    in message length and lets messages be matched by grouping instead of pairwise comparison.
    """
    token_hashes = F.transform(
        F.split("shape", " +"), lambda token, index: F.xxhash64(index, token)
    )
    message_hash = F.aggregate(
        "hashes", F.xxhash64(*_SOURCE_COLUMNS), lambda acc, x: acc.bitwiseXOR(x)
    )
    contexts = (
        masked_messages.withColumn("hashes", token_hashes)
        .withColumn("whole", message_hash)
        .select("shape_id", "whole", F.posexplode("hashes").alias("index", "word"))
        .select(
            "shape_id",
            "index",
            F.col("whole").bitwiseXOR(F.col("word")).alias("surroundings"),
        )
    )
    context_key = ["surroundings", "index"]
    variable_contexts = (
        contexts.groupBy(*context_key).count().filter(F.col("count") >= min_variants)
    )
    wildcard_positions = (
        lookup_join(
            contexts,
            variable_contexts,
            context_key,
            "left_semi",
            spread_by=["shape_id"],
        )
        .groupBy("shape_id")
        .agg(F.collect_list("index").alias("open"))
    )
    tokens = F.transform(
        F.split("shape", " +"),
        lambda token, index: F.when(
            F.array_contains("open", index), PLACEHOLDER
        ).otherwise(token),
    )
    templates = masked_messages.join(wildcard_positions, "shape_id", "left")
    return templates.select("shape_id", F.array_join(tokens, " ").alias("template"))


def message_templates(events: DataFrame, min_variants: int) -> DataFrame:
    """Return counts, first/last seen and an example per level, logger, template and exception."""
    masked = _mask_variables(F.col("message"))
    exception = last_exception(F.col("detail"))
    page_stats = materialize(
        events.groupBy(
            *_SOURCE_COLUMNS, masked.alias("shape"), exception.alias("exception"), "url"
        )
        .agg(
            F.count("*").alias("events"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
            F.min("message").alias("example"),
        )
        .withColumn(
            "shape_id", F.unhex(F.md5(F.concat_ws(" ", *_SOURCE_COLUMNS, "shape")))
        )
    )
    masked_messages = page_stats.select(
        "shape_id", *_SOURCE_COLUMNS, "shape"
    ).distinct()
    templates = _derive_templates(masked_messages, min_variants)
    return (
        lookup_join(page_stats, templates, ["shape_id"], spread_by=["url"])
        .groupBy(*_SOURCE_COLUMNS, "template", "exception")
        .agg(
            F.sum("events").alias("events"),
            F.count_distinct("url").alias("pages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("example").alias("example"),
        )
    )


def log_templates(
    spark: SparkSession,
    data_dir: str,
    min_variants: int = 5,
    rare_share: float = 0.001,
    lookback_hours: int = 24,
) -> DataFrame:
    """Mine recurring message templates from the task logs and flag rare or new ones.

    Variable parts are masked as `<*>`: numbers, paths, quoted strings, and tokens with at least
    `min_variants` variants. The same message with a different `exception` is a separate template. A
    template is rare if it accounts for less than `rare_share` of all events, and new if it first
    appeared within `lookback_hours` of the latest event.
    """
    events = page_events(
        _mark_truncated_pages(StagingArea(spark, data_dir).read("log_pages"))
    )
    templates = materialize(message_templates(events, min_variants))
    cutoff_expr = F.max("last_seen") - F.make_dt_interval(hours=F.lit(lookback_hours))
    total_events, cutoff = templates.agg(F.sum("events"), cutoff_expr).first()
    share = F.col("events") / F.lit(total_events)
    is_new = F.col("first_seen") > (timestamp_literal(cutoff) if cutoff else None)
    is_complete = F.col("template") != TRUNCATION_MARKER
    return templates.withColumns(
        {
            "share": share,
            "is_rare": is_complete & (share < rare_share),
            "is_new": is_complete & is_new,
        }
    )
