WITH reference(table_name, column_name, text) AS (
    SELECT 'property_values', 'res_id', res_id FROM property_values
    UNION ALL SELECT 'property_values', 'value_reference', value_reference FROM property_values
    UNION ALL SELECT 'doc_files', 'reference_doc', reference_doc FROM doc_files
), mention(table_name, column_name, old_name) AS (
    SELECT table_name, column_name, split_part(text, ',', 1) FROM reference WHERE contains(text, ',')
    UNION ALL SELECT 'app_modules', 'records.model', unnest(records).model FROM app_modules
    UNION ALL SELECT 'attachments', 'res_model', res_model FROM attachments
    UNION ALL SELECT 'external_ids', 'model', model FROM external_ids
    UNION ALL SELECT 'messages', 'model', model FROM messages
    UNION ALL SELECT 'property_values', 'model', model FROM property_values
    UNION ALL SELECT 'property_values', 'relation', relation FROM property_values
    UNION ALL SELECT 'setup_records', 'model', model FROM setup_records
)
SELECT table_name, column_name, old_name, new_name, count(*) AS cells
FROM mention
JOIN (VALUES ('hr_contracts', 'agreements'), ('partners', 'contacts')) renamed(old_name, new_name) USING (old_name)
GROUP BY ALL
