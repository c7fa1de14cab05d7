SELECT keyword, count(*) AS n FROM (SELECT unnest(keywords) AS keyword FROM ${read_landing}) GROUP BY keyword
