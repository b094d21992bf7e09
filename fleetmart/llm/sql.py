"""DuckDB reference queries for validating jobs with exact results on small tables."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT node, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT node, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY node ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT node, count(*) AS size FROM shingles GROUP BY node
), common AS (
    SELECT a.node, b.node AS partner, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT c.node, partner
    FROM common c JOIN sizes a ON a.node = c.node JOIN sizes b ON b.node = partner
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), reached (node, other_id) AS (
    SELECT node, doc_id FROM worded
    UNION SELECT partner, other_id FROM reached JOIN links USING (node)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other_id) AS component_id
FROM worded JOIN reached USING (node) LEFT JOIN sizes USING (node)
GROUP BY node, doc_id, size
"""

PAGES_WITHOUT_BOILERPLATE = r"""
WITH stripped AS (
    SELECT page_id,
           url.regexp_extract(
               '^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)', 1)
               .lower().trim('.') AS host,
           html.regexp_replace('(?is)<!--.*?(-->|$)|<script\b.*?(</script\s*>|$)'
                               || '|<style\b.*?(</style\s*>|$)', '', 'g')
               .regexp_replace('(?i)</?(address|article|aside|blockquote|br|dd|div|dl|dt|figcaption'
                               || '|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre'
                               || '|section|table|td|th|title|tr|ul)\b[^<>]*>', chr(10), 'g')
               .regexp_replace('<[!/?A-Za-z][^<>]*>', '', 'g')
               .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
               .replace('&#39;', chr(39)).replace('&#x27;', chr(39)).replace('&nbsp;', ' ')
               .replace('&copy;', '©').replace('&middot;', '·').replace('&amp;', '&')
               .regexp_extract_all('[^\x20\x09-\x0D](?:[^\n]*[^\x20\x09-\x0D])?') AS lines
    FROM pages
), texts AS (
    SELECT DISTINCT host, lines FROM stripped WHERE host != '' AND lines IS NOT NULL
), sightings AS (
    SELECT host, count(*) OVER (PARTITION BY host) AS total, unnest(list_distinct(lines)) AS line
    FROM texts
), boilerplate AS (
    SELECT host, list(line) AS repeated
    FROM (SELECT host, line FROM sightings GROUP BY host, line, total
          HAVING count(*) >= 3 AND 20 * count(*) > total)
    GROUP BY host
), cleaned AS (
    SELECT *, [line FOR line IN lines IF NOT list_contains(coalesce(repeated, []), line)] AS kept
    FROM stripped LEFT JOIN boilerplate USING (host)
)
SELECT page_id, nullif(host, '') AS host,
       if(len(kept) = 0, '', array_to_string(kept, chr(10))) AS text,
       coalesce(len(lines), 0) AS n_lines, coalesce(len(lines) - len(kept), 0) AS n_removed
FROM cleaned
"""
