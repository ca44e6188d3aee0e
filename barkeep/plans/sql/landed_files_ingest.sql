WITH ${answers},
${bar_texts},
files AS (
    SELECT last(response_id ORDER BY fetched_at, response_id) AS response_id
    FROM responses
    WHERE body IS NOT NULL
    GROUP BY symbol
)
SELECT symbol, date, open, high, low, price
FROM (SELECT *, ${typed_date} AS date, ${typed_values} FROM bar_texts SEMI JOIN files USING (response_id))
QUALIFY bool_and(date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND price IS NOT NULL)
    OVER (PARTITION BY response_id)
