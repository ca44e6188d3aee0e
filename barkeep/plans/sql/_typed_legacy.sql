typed_legacy AS (
    SELECT *, ${typed_date} AS date, ${typed_values}
    FROM (
        SELECT symbol, date AS date_text, open AS open_text, high AS high_text, low AS low_text, price AS price_text
        FROM legacy_stocks
    )
)
