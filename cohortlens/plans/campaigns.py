"""Advertising campaign KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import ratio
from cohortlens.sources import TableSet



def campaign_kpis(ad_campaigns: DataFrame) -> DataFrame:
    """Every campaign row with click-through, conversion, cost-per-click, cost-per-acquisition
    and return-on-spend ratios; a zero or NULL divisor gives NULL.

    A row-wise projection: no shuffle, and it runs inside one whole-stage-codegen stage.
    """
    c = F.col
    return ad_campaigns.select(
        "id", "campaign_name", "impressions", "clicks", "conversions", "cost", "revenue",
        ratio(c("clicks"), c("impressions"), 4).alias("ctr"),
        ratio(c("conversions"), c("clicks"), 4).alias("conversion_rate"),
        ratio(c("cost"), c("clicks"), 2).alias("cpc"),
        ratio(c("cost"), c("conversions"), 2).alias("cpa"),
        ratio(c("revenue"), c("cost"), 2).alias("roas"),
    )


def campaign_portfolio_kpis(ad_campaigns: DataFrame) -> DataFrame:
    """One row of totals and KPIs over all campaigns, each campaign id counted once.

    Rows that share an id are copies of one campaign, so copies are dropped first (one shuffle by
    id); the totals are then a single global aggregate whose partial sums are combined per
    partition. Ratios use the totals of non-null values.
    """
    totals = ad_campaigns.dropDuplicates(["id"]).agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("conversions").cast("bigint").alias("conversions"),
        F.sum("cost").cast("decimal(28,2)").alias("cost"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )
    c = F.col
    return totals.select(
        "campaigns", "impressions", "clicks", "conversions", "cost", "revenue",
        ratio(c("clicks"), c("impressions"), 4).alias("ctr"),
        ratio(c("conversions"), c("clicks"), 4).alias("conversion_rate"),
        ratio(c("cost"), c("clicks"), 2).alias("cpc"),
        ratio(c("cost"), c("conversions"), 2).alias("cpa"),
        ratio(c("revenue"), c("cost"), 2).alias("roas"),
    )


def campaign_portfolio_kpis_from(spark: SparkSession, location: str) -> DataFrame:
    return campaign_portfolio_kpis(TableSet(spark, location)["ad_campaigns"])


def campaign_kpis_from(spark: SparkSession, location: str) -> DataFrame:
    return campaign_kpis(TableSet(spark, location)["ad_campaigns"])
