-- Distinct customer versions with validity intervals.
WITH d AS (SELECT DISTINCT * FROM bank_customer),
t AS (SELECT DISTINCT customer_id, updated_at FROM d),
n AS (SELECT customer_id, updated_at, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to FROM t)
SELECT d.*, d.updated_at AS valid_from, n.valid_to, (n.valid_to IS NULL AND NOT d.is_deleted) AS is_current
FROM d JOIN n USING (customer_id, updated_at)
