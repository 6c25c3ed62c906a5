-- Each pool's first staged point of each day.
SELECT * FROM {{repaired_points}}
QUALIFY row_number() OVER (PARTITION BY pool_id, date_ ORDER BY id) = 1
