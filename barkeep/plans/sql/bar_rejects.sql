WITH ${bars}
SELECT
    response_id, date_text, symbol,
    CASE WHEN date IS NULL THEN 'date' WHEN open IS NULL THEN 'open' WHEN high IS NULL THEN 'high'
        WHEN low IS NULL THEN 'low' ELSE 'close' END AS field,
    CASE
        WHEN field = 'date' THEN 'bad_date'
        WHEN CASE field WHEN 'open' THEN open_text WHEN 'high' THEN high_text WHEN 'low' THEN low_text
            ELSE price_text END IS NULL THEN 'missing_value'
        ELSE 'bad_number'
    END AS problem
FROM bars
WHERE NOT is_valid
