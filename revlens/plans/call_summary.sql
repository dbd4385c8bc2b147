-- Calls per outcome plus a total row, with sorted distinct call types and reps.
SELECT outcome, count(*) AS calls, list_sort(list(DISTINCT call_type) FILTER (WHERE call_type IS NOT NULL)) AS call_types,
       list_sort(list(DISTINCT rep_name) FILTER (WHERE rep_name IS NOT NULL)) AS reps
FROM sales_calls GROUP BY outcome
UNION ALL
SELECT NULL, count(*), list_sort(list(DISTINCT call_type) FILTER (WHERE call_type IS NOT NULL)),
       list_sort(list(DISTINCT rep_name) FILTER (WHERE rep_name IS NOT NULL)) FROM sales_calls
