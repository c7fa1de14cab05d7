SELECT url, title, strftime(write_date, '%Y-%m-%dT%H:%M:%S') AS index_date, write_date::DATE AS file_day,
       1::BIGINT AS table_rows, 1::BIGINT AS index_docs, 1::BIGINT AS landing_records
FROM ${first_messages} ANTI JOIN articles USING (url)
