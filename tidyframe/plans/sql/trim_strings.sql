-- Every bank_txn row with outer spaces removed from its text columns.
SELECT txn_id, account_id, trim(customer_id, ' ') AS customer_id, trim(branch_name, ' ') AS branch_name,
  trim(currency, ' ') AS currency, trim(amount, ' ') AS amount, unit_price, fee_amount, trim(txn_date, ' ') AS txn_date,
  posted_at, trim(channel, ' ') AS channel, trim(description, ' ') AS description, ingested_at, trim(load_batch, ' ') AS load_batch
FROM bank_txn
