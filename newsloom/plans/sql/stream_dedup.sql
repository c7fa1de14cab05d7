SELECT url, message_id, source_name, sent_at, title, content FROM ${first_messages}
