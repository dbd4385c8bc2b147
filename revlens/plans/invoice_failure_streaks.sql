-- Runs of two or more consecutive billing periods whose first attempt failed.
WITH periods AS (
    SELECT DISTINCT ON (charge_id) charge_id, subscription_id, charge_date, status
    FROM billing_charges
    WHERE kind = 'subscription' AND subscription_id IS NOT NULL AND attempt = 1
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY charge_date, charge_id)
            - row_number() OVER (PARTITION BY subscription_id, status = 'open' ORDER BY charge_date, charge_id) AS grp
    FROM periods
)
SELECT subscription_id, min(charge_date) AS streak_start, max(charge_date) AS streak_end, count(*) AS periods
FROM marked WHERE status = 'open'
GROUP BY subscription_id, grp
HAVING count(*) >= 2
