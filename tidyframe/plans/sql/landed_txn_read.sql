-- Every stored bank_txn row with the declared columns.
SELECT txn_id, account_id, customer_id, branch_name, currency, amount, unit_price, fee_amount, txn_date, posted_at, channel, description, ingested_at, load_batch FROM bank_txn
