${answers},
${bar_texts},
bars AS (
    SELECT
        *,
        date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND price IS NOT NULL AS is_valid
    FROM (SELECT *, ${typed_date} AS date, ${typed_values} FROM bar_texts WHERE problem IS NULL)
),
flawless_bars AS (
    SELECT * FROM bars QUALIFY bool_and(is_valid) OVER (PARTITION BY response_id)
)
