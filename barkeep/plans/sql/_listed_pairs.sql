listed_pairs AS (
    SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b
    FROM watchlists AS a JOIN watchlists AS b ON a.list_id = b.list_id AND a.symbol < b.symbol
)
