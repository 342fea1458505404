SELECT id AS post_id, unnest(['facebook', 'instagram', 'linkedin', 'twitter']) AS network, body AS message,
    len(images) AS image_count, coalesce(array_to_string(images, ','), '') AS image_ids
FROM (
    SELECT DISTINCT id, body, coalesce(list_sort(list_distinct(attachment_ids)), []) AS images
    FROM messages WHERE kind = 'post'
)
