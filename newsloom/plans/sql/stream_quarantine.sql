SELECT message_id, source_name, topic_partition, topic_offset, verdict AS reason, payload
FROM ${checked_messages}
WHERE verdict != 'valid'
