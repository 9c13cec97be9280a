-- One row per id of the raw bill copy (rows sharing an id are identical).
SELECT DISTINCT ON (id) * FROM raw_transactions
