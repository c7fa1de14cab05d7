WITH indexed AS (SELECT * FROM search_docs) SELECT * FROM ${term_postings}
