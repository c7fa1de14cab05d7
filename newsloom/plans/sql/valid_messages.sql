SELECT * FROM ${checked_messages} WHERE verdict = 'valid'
