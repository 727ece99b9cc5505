"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
  SELECT page_id, coalesce(url, 'about:blank') AS uri, coalesce(html, '') AS body,
    nullif(if(strlen(body) >= 100, min(page_id) OVER (PARTITION BY body), NULL), page_id) AS refers_to
  FROM pages)
SELECT page_id, strlen(body) AS payload_bytes, sha256(body) AS payload_digest,
  if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
  uri.replace(' ', '%20').replace(chr(9), '%09').replace(chr(13), '%0D').replace(chr(10), '%0A')
    AS target_uri
FROM payloads
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
  SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM placed
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
  QUALIFY count(*) OVER ahead = 13),
repeats AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
  SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
  FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
  sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS body, regexp_replace(body, '[\x20\x09-\x0D]', '', 'g') AS content
  FROM documents)
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY length(body) DESC, doc_id) AS keep_id,
  count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept,
  sha256(content) AS text_sha256
FROM texts
"""
