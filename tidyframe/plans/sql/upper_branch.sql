-- Every bank_txn row with its branch name upper-cased.
SELECT txn_id, account_id, customer_id, upper(branch_name) AS branch_name, currency, amount, unit_price, fee_amount,
  txn_date, posted_at, channel, description, ingested_at, load_batch
FROM bank_txn
