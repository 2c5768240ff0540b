-- Distinct bank_txn records with their copy counts.
SELECT txn_id, account_id, customer_id, branch_name, currency, amount, unit_price, fee_amount, txn_date, posted_at, channel, description, ingested_at, load_batch, CAST(count(*) AS BIGINT) AS copies FROM bank_txn GROUP BY ALL
