-- Account ids used by bank_txn but missing from bank_account.
SELECT t.account_id, CAST(count(*) AS BIGINT) AS records, min(t.ingested_at) AS first_ingested_at
FROM bank_txn t
WHERE t.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_account a WHERE a.account_id = t.account_id)
GROUP BY t.account_id
