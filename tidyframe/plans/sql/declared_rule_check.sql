-- Distinct records that break each declared rule.
WITH txn AS (SELECT DISTINCT * FROM bank_txn), people AS (SELECT DISTINCT * FROM bank_customer),
  accounts AS (SELECT DISTINCT * FROM bank_account), rates AS (SELECT DISTINCT * FROM fx_rate)
SELECT 1, 'bank_txn', count(*), count(*) FILTER (channel NOT IN ('branch', 'atm', 'online', 'mobile', 'wire')) FROM txn
UNION ALL
SELECT 2, 'bank_txn', count(*), count(*) FILTER (account_id NOT IN (SELECT account_id FROM accounts)) FROM txn
UNION ALL
SELECT 3, 'bank_txn', count(*), count(*) FILTER (
  customer_id IS NOT NULL AND EXISTS (FROM accounts a WHERE a.account_id = txn.account_id)
  AND NOT EXISTS (FROM accounts a WHERE a.account_id = txn.account_id AND a.customer_id = txn.customer_id)) FROM txn
UNION ALL
SELECT 4, 'bank_customer', count(*), count(*) FILTER (NOT regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) FROM people
UNION ALL
SELECT 5, 'bank_account', count(*), count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM people)) FROM accounts
UNION ALL
SELECT 6, 'fx_rate', count(*), count(*) FILTER (shared > 1)
FROM (SELECT count(*) OVER (PARTITION BY rate_date, currency) AS shared FROM rates)
