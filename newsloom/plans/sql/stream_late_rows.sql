SELECT url, m.write_date::DATE AS file_day,
       replace(strftime(m.write_date, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') || coalesce(utc_offset, '') AS write_date,
       title, ((sent_at + INTERVAL 9 HOUR)::DATE - file_day)::INT AS days_late
FROM ${first_messages} AS m
