-- Watermark, millisecond cutoff and load mode of a present and an absent raw table.
SELECT 'raw_transactions' AS target,
       max(loaded_at_ts) AS watermark,
       date_trunc('millisecond', max(loaded_at_ts) AT TIME ZONE 'UTC') AS cutoff,
       CASE WHEN max(loaded_at_ts) IS NULL THEN 'full' ELSE 'incremental' END AS mode
FROM raw_transactions
UNION ALL
SELECT 'raw_ca', CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS TIMESTAMP), 'full'
