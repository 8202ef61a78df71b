WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), vocabulary AS (
    SELECT lang, term, count(*) AS lang_count FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), counts AS (
    SELECT lang, source, term, lang_count, coalesce(cnt, 0) AS cnt
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN vocabulary USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS cnt FROM uses GROUP BY ALL) USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, cnt,
           1 + 1000000000::HUGEINT * (cnt + 5) // sum(cnt + 5) OVER (PARTITION BY lang, source) AS p,
           1 + 1000000000::HUGEINT * (lang_count + 5) // sum(lang_count + 5) OVER (PARTITION BY lang, source) AS q
    FROM counts
), pairs AS (
    SELECT lang, own.source, other.source AS item
    FROM (SELECT DISTINCT lang, source FROM docs) own JOIN (SELECT DISTINCT lang, source FROM docs) other USING (lang)
    WHERE own.source <> other.source
), distances AS (
    SELECT lang, own.source, other.source AS item, sum(abs(own.p - other.p)) AS distance
    FROM shares own JOIN shares other USING (lang, term) GROUP BY ALL
), findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(distance, 0) AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE cnt > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 50
