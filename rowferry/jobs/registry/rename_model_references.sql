WITH cell AS (
    SELECT 'external_ids' AS table_name, id AS row_id, 'model' AS column_name, model AS old_value FROM external_ids
    UNION SELECT 'messages', id, 'model', model FROM messages
    UNION SELECT 'attachments', id, 'res_model', res_model FROM attachments
    UNION SELECT 'property_values', id, 'model', model FROM property_values
    UNION SELECT 'property_values', id, 'relation', relation FROM property_values
    UNION SELECT 'property_values', id, 'res_id', res_id FROM property_values
    UNION SELECT 'property_values', id, 'value_reference', value_reference FROM property_values
)
SELECT cell.*, new_name || substr(old_value, length(old_name) + 1) AS new_value
FROM cell
JOIN (VALUES ('hr_contracts', 'agreements'), ('partners', 'contacts')) AS renamed(old_name, new_name)
    ON if(column_name IN ('res_id', 'value_reference'), starts_with(old_value, old_name || ','), old_value = old_name)
