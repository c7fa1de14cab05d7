SELECT message_id,
       CASE WHEN verdict != 'valid' THEN verdict
            WHEN json_type(object, '$.category') = 'NULL' THEN 'null_category'
            WHEN length(object ->> '$.category') > 50 THEN 'category_too_long'
            ELSE 'duplicate_url' END AS reason,
       if(verdict = 'valid', url, NULL) AS url,
       if(reason = 'duplicate_url', NULL, payload) AS payload
FROM ${checked_messages} ANTI JOIN ${insert_articles} USING (message_id)
