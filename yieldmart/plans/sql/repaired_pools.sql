-- The staged pools by day, with no yield part marked missing.
SELECT * REPLACE (
    if(apybase = -1, 0, apybase)::DECIMAL(8, 5) AS apybase,
    CASE WHEN apyreward != -1 THEN apyreward WHEN apybase = -1 AND apy != -1 THEN apy ELSE 0 END
        ::DECIMAL(8, 5) AS apyreward
), ts::DATE AS date_
FROM stg_pools
