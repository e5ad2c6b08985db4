-- The verdicts of all five sources in one table.
SELECT 'transactions_history' AS dataset, row_id, is_repeated, reason FROM transaction_verdicts
UNION ALL SELECT 'outlet_master', row_id, is_repeated, reason FROM outlet_verdicts
UNION ALL SELECT 'outlet_coordinates', row_id, is_repeated, reason FROM coordinate_verdicts
UNION ALL SELECT 'distributor_seasonality', row_id, is_repeated, reason FROM seasonality_verdicts
UNION ALL SELECT 'holiday_list', row_id, is_repeated, reason FROM holiday_verdicts
