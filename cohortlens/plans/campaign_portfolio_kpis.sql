-- Totals and KPIs over all campaigns, each campaign id counted once.
WITH one_per_id AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY id) AS copy_no FROM ad_campaigns
    ) WHERE copy_no = 1
),
t AS (
    SELECT COUNT(*) AS campaigns,
           SUM(impressions) AS impressions, SUM(clicks) AS clicks, SUM(conversions) AS conversions,
           CAST(SUM(cost) AS DECIMAL(28, 2)) AS cost, CAST(SUM(revenue) AS DECIMAL(28, 2)) AS revenue
    FROM one_per_id
)
SELECT CAST(campaigns AS BIGINT) AS campaigns,
       CAST(impressions AS BIGINT) AS impressions,
       CAST(clicks AS BIGINT) AS clicks,
       CAST(conversions AS BIGINT) AS conversions,
       cost, revenue,
       SIGN(clicks) * SIGN(impressions) * CAST((2 * ABS(CAST(clicks AS HUGEINT)) * 10000 + ABS(CAST(impressions AS HUGEINT))) // NULLIF(2 * ABS(CAST(impressions AS HUGEINT)), 0) AS DOUBLE) / 10000 AS ctr,
       SIGN(conversions) * SIGN(clicks) * CAST((2 * ABS(CAST(conversions AS HUGEINT)) * 10000 + ABS(CAST(clicks AS HUGEINT))) // NULLIF(2 * ABS(CAST(clicks AS HUGEINT)), 0) AS DOUBLE) / 10000 AS conversion_rate,
       SIGN(cost) * SIGN(clicks) * CAST((2 * ABS(CAST(cost * 100 AS HUGEINT)) * 100 + ABS(CAST(clicks AS HUGEINT) * 100)) // NULLIF(2 * ABS(CAST(clicks AS HUGEINT) * 100), 0) AS DOUBLE) / 100 AS cpc,
       SIGN(cost) * SIGN(conversions) * CAST((2 * ABS(CAST(cost * 100 AS HUGEINT)) * 100 + ABS(CAST(conversions AS HUGEINT) * 100)) // NULLIF(2 * ABS(CAST(conversions AS HUGEINT) * 100), 0) AS DOUBLE) / 100 AS cpa,
       SIGN(revenue) * SIGN(cost) * CAST((2 * ABS(CAST(revenue * 100 AS HUGEINT)) * 100 + ABS(CAST(cost * 100 AS HUGEINT))) // NULLIF(2 * ABS(CAST(cost * 100 AS HUGEINT)), 0) AS DOUBLE) / 100 AS roas
FROM t
