WITH ${typed_legacy}
SELECT *, 'current' AS origin FROM stocks
UNION ALL
SELECT symbol, date, open, high, low, price, 'legacy'
FROM typed_legacy ANTI JOIN stocks USING (symbol, date)
WHERE date IS NOT NULL
    AND (open IS NULL) = (open_text IS NULL) AND (high IS NULL) = (high_text IS NULL)
    AND (low IS NULL) = (low_text IS NULL) AND (price IS NULL) = (price_text IS NULL)
