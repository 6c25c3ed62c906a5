-- Every rating row as one row per feature.
SELECT id, rew_token_id, date_, unnest(['24h', '7d', '30d', '60d', '200d', 'mcap']) AS feature,
    unnest([stability_24h, stability_7d, stability_30d, stability_60d, stability_200d, mcap_rating])
        AS label
FROM dds_token_ratings
