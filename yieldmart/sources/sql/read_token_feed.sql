SELECT * EXCLUDE (fetched_at, fetch_day) FROM {{market_documents}}
