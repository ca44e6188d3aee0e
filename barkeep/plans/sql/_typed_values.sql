CASE WHEN regexp_full_match(
        COLUMNS('^(open|high|low|price)_text$'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'
    )
    THEN TRY_CAST(trim(COLUMNS('^(open|high|low|price)_text$')) AS DECIMAL(18, 4)) END AS '\1'
