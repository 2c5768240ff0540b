-- Updates and deletes naming a transaction that never landed.
SELECT c.change_id, c.txn_id, c.op, c.changed_at
FROM txn_correction c
WHERE c.op IN ('U', 'D') AND NOT EXISTS (SELECT 1 FROM bank_txn t WHERE t.txn_id = c.txn_id)
