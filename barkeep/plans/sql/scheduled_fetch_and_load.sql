WITH ${due_replies},
${bars},
extracted AS (
    SELECT symbol, fetched_at AS day, arg_min(response_id, attempt) AS response_id
    FROM envelopes
    WHERE problem IS NULL
    GROUP BY symbol, fetched_at
),
transformed AS (
    SELECT response_id, bool_and(is_valid) AS is_valid, count(*) AS n_bars FROM bars GROUP BY response_id
),
final_closes AS (
    SELECT symbol, arg_max(price, fetched_at) AS price
    FROM flawless_bars SEMI JOIN extracted USING (response_id)
    GROUP BY symbol, date
)
SELECT
    list_id, day, slot, symbol,
    CASE WHEN response_id IS NULL THEN 'extract' WHEN NOT is_valid THEN 'transform' END AS failed_stage,
    CASE WHEN is_valid THEN n_bars ELSE 0 END AS rows_written,
    price_sum
FROM entries
LEFT JOIN extracted USING (symbol, day)
LEFT JOIN transformed USING (response_id)
LEFT JOIN (SELECT symbol, sum(price) AS price_sum FROM final_closes GROUP BY symbol) USING (symbol)
