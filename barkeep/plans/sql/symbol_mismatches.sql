SELECT
    symbol, stated_symbol, count(DISTINCT response_id) AS n_responses,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
    upper(trim(symbol)) = upper(trim(stated_symbol)) AS same_spelling
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body ->> '$."Meta Data"."2. Symbol"' END AS stated_symbol
    FROM responses
    WHERE http_status < 400
)
WHERE symbol <> stated_symbol
GROUP BY symbol, stated_symbol
