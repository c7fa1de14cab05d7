SELECT message_id, verdict, if(verdict = 'valid', url, NULL) AS url, if(verdict = 'valid', write_date, NULL) AS write_date
FROM ${checked_messages}
