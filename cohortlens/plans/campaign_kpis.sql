-- Campaign rows with CTR, conversion rate, CPC, CPA and ROAS, rounded half away from zero.
SELECT id, campaign_name, impressions, clicks, conversions, cost, revenue,
       SIGN(CAST(clicks AS HUGEINT)) * SIGN(CAST(impressions AS HUGEINT)) * CAST((2 * ABS(CAST(clicks AS HUGEINT)) * 10000 + ABS(CAST(impressions AS HUGEINT))) // NULLIF(2 * ABS(CAST(impressions AS HUGEINT)), 0) AS DOUBLE) / 10000 AS ctr,
       SIGN(CAST(conversions AS HUGEINT)) * SIGN(CAST(clicks AS HUGEINT)) * CAST((2 * ABS(CAST(conversions AS HUGEINT)) * 10000 + ABS(CAST(clicks AS HUGEINT))) // NULLIF(2 * ABS(CAST(clicks AS HUGEINT)), 0) AS DOUBLE) / 10000 AS conversion_rate,
       SIGN(CAST(cost * 100 AS HUGEINT)) * SIGN(CAST(clicks AS HUGEINT) * 100) * CAST((2 * ABS(CAST(cost * 100 AS HUGEINT)) * 100 + ABS(CAST(clicks AS HUGEINT) * 100)) // NULLIF(2 * ABS(CAST(clicks AS HUGEINT) * 100), 0) AS DOUBLE) / 100 AS cpc,
       SIGN(CAST(cost * 100 AS HUGEINT)) * SIGN(CAST(conversions AS HUGEINT) * 100) * CAST((2 * ABS(CAST(cost * 100 AS HUGEINT)) * 100 + ABS(CAST(conversions AS HUGEINT) * 100)) // NULLIF(2 * ABS(CAST(conversions AS HUGEINT) * 100), 0) AS DOUBLE) / 100 AS cpa,
       SIGN(CAST(revenue * 100 AS HUGEINT)) * SIGN(CAST(cost * 100 AS HUGEINT)) * CAST((2 * ABS(CAST(revenue * 100 AS HUGEINT)) * 100 + ABS(CAST(cost * 100 AS HUGEINT))) // NULLIF(2 * ABS(CAST(cost * 100 AS HUGEINT)), 0) AS DOUBLE) / 100 AS roas
FROM ad_campaigns
