-- Invoice attempts, periods, failures and failure rate per subscription.
WITH c AS (SELECT DISTINCT * FROM billing_charges WHERE kind = 'subscription' AND subscription_id IS NOT NULL)
SELECT subscription_id, count(*) AS attempts, count(*) FILTER (WHERE attempt = 1) AS periods,
       count(*) FILTER (WHERE status = 'open') AS failures,
       CASE WHEN count(*) FILTER (WHERE attempt = 1) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE status = 'open') / count(*) FILTER (WHERE attempt = 1) END AS failure_rate
FROM c GROUP BY subscription_id
