"""Referential integrity checks from claims to members and prior claims."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.text import field_at, first_field
from loadbay.operators.graphs import follow_links
from loadbay.operators.joins import lookup_join
from loadbay.operators.layouts import validate_lines
from loadbay.plans.loading.claims import CLAIM_TABLE, claim_versions
from loadbay.plans.loading.stage import stageable_files
from loadbay.plans.warehouse.members import MEMBER_TABLE
from loadbay.sources.landing import SOURCE_ORDER
from loadbay.sources.tables import StagingArea


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose member is missing from the site's effective member snapshot.

    The effective snapshot is the site's latest daily MEMBER file as of the claim file's data date.
    `reason` is no_snapshot if there is no such file, otherwise unknown_member.
    """
    staging = StagingArea(spark, data_dir)
    landing = staging.landing
    table_name = F.col("table_name")
    line = F.col("line")
    daily_files = landing.daily(
        staging.control.filter(table_name.isin(CLAIM_TABLE, MEMBER_TABLE))
    )

    snapshot = F.when(table_name == MEMBER_TABLE, F.struct("data_date", "file_id"))
    effective_file_id = F.max(snapshot).over(
        Window.partitionBy("site_id").orderBy("data_date")
    )["file_id"]
    references_members = (table_name == CLAIM_TABLE) & (F.col("width") >= 2)
    claim_files = daily_files.withColumn("member_file_id", effective_file_id).filter(
        references_members
    )
    lines_with_key = landing.lines.withColumn("key", first_field(line))
    claims = landing.attach(
        lines_with_key.withColumn("member_id", field_at(line, F.lit(2))).filter(
            "member_id != ''"
        ),
        claim_files.select("file_id", "member_file_id"),
    )
    members = landing.attach(
        lines_with_key, daily_files.filter(table_name == MEMBER_TABLE).select("file_id")
    ).selectExpr("key AS member_id", "file_id AS member_file_id")
    reason = F.when(F.col("member_file_id").isNull(), "no_snapshot").otherwise(
        "unknown_member"
    )
    return (
        lookup_join(
            claims,
            members.distinct(),
            members.columns,
            "left_anti",
            spread_by=["line_pos"],
        )
        .selectExpr("file_id", "line_pos", "key AS claim_id", *members.columns)
        .withColumn("reason", reason)
    )


def claim_adjustment_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each claim's adjustment chain to its root claim, `depth` hops away.

    Uses the latest delivered version of each claim. `state` is rooted if the chain ends at an
    original claim, dangling if a prior claim was never delivered, and cyclic if it reaches a cycle.
    """
    staging = StagingArea(spark, data_dir)
    config = staging.config.only(CLAIM_TABLE)
    lines = staging.landing.lines_of(
        stageable_files(staging.landing, config), "layout_no", *SOURCE_ORDER
    )
    edges = (
        claim_versions(validate_lines(lines, config.layouts), config)
        .groupBy(F.col("claim_id").alias("node"))
        .agg(F.max_by("prior_claim_id", "source_order").alias("next"))
    )
    return follow_links(edges).toDF("claim_id", "state", "root_claim_id", "depth")
