answers AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_object
    FROM (SELECT DISTINCT * FROM responses)
),
top_level AS (
    SELECT response_id, e.key, e.type, e.value
    FROM (SELECT * FROM answers WHERE is_object) AS a, json_each(a.body) AS e
    QUALIFY row_number() OVER (PARTITION BY response_id, e.key ORDER BY e.id DESC) = 1
),
fields AS (
    SELECT
        response_id,
        bool_or(key = 'Time Series (Daily)') AS has_series_key,
        any_value(value) FILTER (key = 'Time Series (Daily)' AND type = 'OBJECT') AS series,
        nullif(any_value(value ->> '$') FILTER (key = 'Note' AND type = 'VARCHAR'), '') AS note,
        nullif(any_value(value ->> '$') FILTER (key = 'Information' AND type = 'VARCHAR'), '') AS information,
        nullif(any_value(value ->> '$') FILTER (key = 'Error Message' AND type = 'VARCHAR'), '') AS error_message
    FROM top_level
    GROUP BY response_id
),
envelopes AS (
    SELECT
        *,
        CASE
            WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN NOT is_object THEN 'not_json_object'
            WHEN series IS NULL THEN 'no_series'
        END AS problem,
        coalesce(note, information, error_message, body) AS reason
    FROM answers LEFT JOIN fields USING (response_id)
)
