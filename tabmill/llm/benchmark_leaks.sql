-- The documents that hold four fifths of a benchmark item's distinct five-word shingles.
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION SELECT 'item', item_id, text FROM benchmark
), starts AS (
    SELECT side, id, hash(text) AS wording,
        regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words,
        unnest(range(1, len(words) - 3)) AS start
    FROM texts WHERE id IS NOT NULL
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY side, id, wording) AS size
    FROM (SELECT DISTINCT side, id, wording, array_to_string(words[start:start + 4], ' ') AS shingle
          FROM starts)
)
SELECT doc.id AS doc_id, item.id AS item_id, count(*) AS shared_shingles,
    item.size AS item_shingles, count(*) / item.size AS containment
FROM shingles doc JOIN shingles item USING (shingle)
WHERE doc.side = 'document' AND item.side = 'item'
GROUP BY doc.id, item.id, item.wording, item.size
HAVING 5 * count(*) >= 4 * item.size
