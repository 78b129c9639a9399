SELECT feed, year, week, total, CAST(coalesce(aurora_id, 0) + coalesce(boreale_id, 0) + coalesce(corallo_id, 0) + coalesce(delta_id, 0) + coalesce(eridano, 0) + coalesce(fenice, 0) + coalesce(girasole, 0) + coalesce(helios, 0) + coalesce(iride, 0) + coalesce(lince, 0) AS BIGINT) AS provider_sum,
       CAST(total - (coalesce(aurora_id, 0) + coalesce(boreale_id, 0) + coalesce(corallo_id, 0) + coalesce(delta_id, 0) + coalesce(eridano, 0) + coalesce(fenice, 0) + coalesce(girasole, 0) + coalesce(helios, 0) + coalesce(iride, 0) + coalesce(lince, 0)) AS BIGINT) AS difference
FROM identity_weekly WHERE total IS NULL OR total <> coalesce(aurora_id, 0) + coalesce(boreale_id, 0) + coalesce(corallo_id, 0) + coalesce(delta_id, 0) + coalesce(eridano, 0) + coalesce(fenice, 0) + coalesce(girasole, 0) + coalesce(helios, 0) + coalesce(iride, 0) + coalesce(lince, 0)
