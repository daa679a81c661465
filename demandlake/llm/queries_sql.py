"""DuckDB reference implementations of the ``queries`` that can be expressed in SQL; the tests compare the two."""

SOURCE_AUDIT = r"""
WITH docs AS (
    SELECT row_number() OVER () AS n, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
uses AS (SELECT n, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS total FROM uses GROUP BY ALL HAVING count(DISTINCT n) >= 3),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS used FROM uses GROUP BY ALL),
shares AS (
    SELECT lang, source, term, used,
           1 + 1000000000::HUGEINT * (coalesce(used, 0) + 1) // sum(coalesce(used, 0) + 1) OVER own AS p,
           1 + 1000000000::HUGEINT * (total + 1) // sum(total + 1) OVER own AS q
    FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)),
distances AS (
    SELECT lang, a.source, b.source AS item, (a.p - b.p) * (a.p - b.p) // b.p AS value
    FROM shares a JOIN shares b USING (lang, term)
    UNION ALL
    SELECT lang, a.source, b.source, 0 FROM sources a JOIN sources b USING (lang)),
parts AS (
    SELECT lang, source, 'pair' AS part, item, sum(value) AS value FROM distances WHERE source != item GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE used > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 200
"""
