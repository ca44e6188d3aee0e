bar_texts AS (
    SELECT
        * EXCLUDE (bar, place),
        bar ->> '$."1. open"' AS open_text,
        bar ->> '$."2. high"' AS high_text,
        bar ->> '$."3. low"' AS low_text,
        bar ->> '$."4. close"' AS price_text,
        list_has_all(json_keys(bar), ['1. open', '2. high', '3. low', '4. close']) AS has_all_keys
    FROM (
        SELECT
            response_id, run_id, symbol, attempt, fetched_at, problem,
            unnest(json_keys(series)) AS date_text,
            unnest(json_extract(series, '$.*')) AS bar,
            generate_subscripts(json_keys(series), 1) AS place
        FROM envelopes
    )
    QUALIFY row_number() OVER (PARTITION BY response_id, date_text ORDER BY place DESC) = 1
)
