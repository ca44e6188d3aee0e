WITH ${answers},
${bar_texts},
voided_runs AS (
    SELECT run_id FROM envelopes WHERE attempt = 1 AND (NOT is_object OR (has_series_key AND series IS NULL))
    UNION
    SELECT run_id FROM bar_texts WHERE attempt = 1 AND NOT has_all_keys
),
written AS (
    SELECT
        symbol, date_text AS date, open_text AS open, high_text AS high, low_text AS low, price_text AS price,
        fetched_at, response_id
    FROM bar_texts ANTI JOIN voided_runs USING (run_id)
    WHERE attempt = 1
)
SELECT symbol, date, open, high, low, price
FROM (FROM legacy_stocks UNION ALL BY NAME FROM written)
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC NULLS LAST, response_id DESC) = 1
