WITH indexed AS ${sync_index}
SELECT * FROM ${term_postings}
UNION ALL
SELECT doc_key, 'keywords.ngram', gram, tf FROM ${gram_postings}
