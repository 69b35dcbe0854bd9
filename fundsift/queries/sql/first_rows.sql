SELECT * FROM payments ORDER BY txn_id LIMIT 5
