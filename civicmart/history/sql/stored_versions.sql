-- The distinct versions, with how often each is stored and what follows it.
SELECT *, lead(valid_from) OVER versions AS next_from, lead(status) OVER versions AS next_status,
    lag(valid_from) OVER versions AS previous_from, lag(status) OVER versions AS previous_status
FROM (SELECT *, count(*) AS copies FROM status_history GROUP BY ALL)
WINDOW versions AS (PARTITION BY unique_key ORDER BY valid_from)
