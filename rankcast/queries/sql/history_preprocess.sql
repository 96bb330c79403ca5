WITH fitted AS $history_features,
applied AS (SELECT * FROM fitted)
SELECT * FROM $preprocessed_rows
