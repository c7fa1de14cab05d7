-- Each request with every article that meets its filters.
SELECT r.* EXCLUDE (category), a.*
FROM search_requests r JOIN articles a
  ON coalesce(r.category = a.category, true)
 AND coalesce(a.write_date::DATE >= date_from, true)
 AND coalesce(a.write_date::DATE <= date_to, true)
