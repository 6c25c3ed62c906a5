-- Each wanted token with its day's first market document.
SELECT *
FROM {{token_requests}} AS wanted
JOIN {{market_documents}} AS documents USING (fetch_day, platform, address)
QUALIFY row_number() OVER (PARTITION BY fetch_day, chain, address ORDER BY response_id) = 1
