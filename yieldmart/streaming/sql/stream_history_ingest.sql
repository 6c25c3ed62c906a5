SELECT pool_id, date_, id AS source_id, tvlusd, apy, apybase, apyreward FROM {{daily_series}}
