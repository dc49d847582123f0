"""DuckDB SQL reference implementations of the exact queries, written for clarity rather than scale."""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT row_number() OVER () AS number, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE is_item AND len(words) > 0
), numbered AS (
    SELECT *, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM split, sizes WHERE NOT is_item OR size = least(len(words), 13)
), windows AS (
    SELECT is_item, id, size, start, string_agg(word, ' ') OVER (
        PARTITION BY number, size ORDER BY start ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS phrase
    FROM numbered QUALIFY start + size - 1 <= n_words
), hit AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.size)) AS place
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hit USING (id)
GROUP BY id, n_words
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS weights FROM embeddings
    WHERE len([1 FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.weights, other.weights)]), 0)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id != other.vec_id WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

REPEAT_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS phrase
    FROM words
), judged AS (
    SELECT *, place + 19 <= size AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

WORD_OCCURRENCES_SQL = r"""
SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z\x{C0}-\x{FF}]+')) AS word
FROM documents
"""

# `occurrences` is the subquery for word occurrences. Words at edit distance 1 share a pattern in which a wildcard
# replaces a letter or is inserted next to one.
GROUPED_SPELLINGS_SQL = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM ({occurrences}) WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
), gapped AS (
    SELECT word, n, word[:place] || '_' || word[place + 1 + covered:] AS pattern
    FROM (SELECT *, unnest(range(length(word) + 1)) AS place FROM words), (VALUES (0), (1)) gaps(covered)
), near AS (
    SELECT DISTINCT own.word, other.word AS other, other.n AS other_n
    FROM gapped own JOIN gapped other USING (pattern) WHERE own.word != other.word
), formed AS (
    SELECT word, n, count(other) AS n_near, if(max(other_n) >= 10 * n, max(other_n), NULL) AS form_n,
        if(max(other_n) >= 10 * n, first(other ORDER BY other_n DESC, other), NULL) AS form
    FROM words LEFT JOIN near USING (word) GROUP BY word, n
), followed AS (
    SELECT word, word AS root, form AS onward FROM formed
    UNION ALL
    SELECT followed.word, formed.word, formed.form FROM followed JOIN formed ON onward = formed.word
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN followed USING (word) WHERE onward IS NULL
"""

SPELLING_GROUPS_SQL = GROUPED_SPELLINGS_SQL.format(occurrences=WORD_OCCURRENCES_SQL)

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*) AS total FROM uses GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, total, count(doc_id) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER own AS p,
        1 + 1000000000::HUGEINT * (total + 2) // sum(total + 2) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), pairs AS (
    SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang) WHERE a.source != b.source
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN sums USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""
