-- The charge ledger: one row per distinct charge id.
SELECT DISTINCT ON (charge_id) charge_id, subscription_id, customer_email, charge_date, amount, currency, status, kind,
       description, attempt, payment_method
FROM billing_charges
