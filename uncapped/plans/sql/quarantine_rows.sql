SELECT dataset AS source_dataset, row_id, reason AS failure_reason FROM source_verdicts WHERE reason IS NOT NULL
UNION
SELECT dataset, row_id, 'duplicated_record' FROM source_verdicts WHERE is_repeated
