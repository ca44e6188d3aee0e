WITH scheduled AS (
    SELECT DISTINCT list_id, started_at::DATE AS due_day FROM flow_runs WHERE kind = 'schedule'
),
periods AS (
    SELECT list_id, starts_on, ends_on FROM list_schedules
    UNION ALL
    SELECT list_id, min(due_day), NULL FROM scheduled ANTI JOIN list_schedules USING (list_id) GROUP BY list_id
),
days AS (
    SELECT
        list_id, ends_on,
        unnest(generate_series(starts_on, (SELECT max(started_at) FROM flow_runs), INTERVAL 1 DAY))::DATE AS due_day
    FROM periods
),
due AS (
    SELECT DISTINCT list_id, due_day FROM days WHERE isodow(due_day) <= 5 AND (ends_on IS NULL OR due_day <= ends_on)
)
SELECT
    list_id, due_day,
    EXISTS (FROM flow_runs AS run WHERE run.list_id = due.list_id AND run.started_at::DATE = due.due_day) AS made_up
FROM due ANTI JOIN scheduled USING (list_id, due_day)
