"""DuckDB equivalents of the `queries` that can be expressed in plain SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def crc32_sql(text_expr: str) -> str:
    """Build SQL for the unsigned CRC-32 of a string's UTF-8 bytes, as DuckDB has no built-in."""
    bytes_expr = f"[('0x' || b)::BIGINT FOR b IN regexp_extract_all(hex(encode({text_expr})), '..')]"
    bit_reducer = "lambda c, bit: xor(c >> 1, (c & 1) * 3988292384)"
    byte_reducer = (
        f"lambda crc, octet: list_reduce([xor(crc, octet)] || range(8), {bit_reducer})"
    )
    return f"xor(list_reduce([4294967295] || {bytes_expr}, {byte_reducer}), 4294967295)"


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 10
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY html) AS newest
    FROM pages
), marked AS (
    SELECT *, payload_bytes >= 1000 AND page_id != newest AS is_revisit FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, newest, NULL) AS refers_to
FROM marked
"""

_COMPONENTS_SQL_TEMPLATE = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {{words}} - 1 FOLLOWING
    ) AS shingle
    FROM words
    QUALIFY place <= greatest(n - {{words}} + 1, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= {{percent}} * (x.size + y.size - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id)
GROUP BY ALL
"""

NEAR_DUPLICATE_COMPONENTS_SQL = _COMPONENTS_SQL_TEMPLATE.format(words=5, percent=75)

MINHASH_COMPONENTS_SQL = f"""
SELECT *, doc_id = component_id AS kept FROM ({_COMPONENTS_SQL_TEMPLATE.format(words=4, percent=80)})
"""

REPEATED_LINES_SQL = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, trim({_LOWER_TEXT}, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))) AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
    SELECT *, coalesce(doc_id != keeper, false) AS goes FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM marked
GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (
    SELECT is_item, id,
        regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, words[place:place + 9] AS phrase
    FROM texts, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS places(place)
    WHERE is_item AND len(words) > 0
), ahead AS (
    SELECT id, place, list(word) OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM texts WHERE NOT is_item)
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + len(phrase))) AS word
    FROM (SELECT id, place, words[1:n] AS phrase
          FROM ahead, (SELECT DISTINCT len(phrase) AS n FROM windows))
    JOIN windows USING (phrase)
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""

IMPORTANCE_SAMPLE_SQL = rf"""
WITH words AS MATERIALIZED (
    SELECT is_target, doc_id,
        unnest(regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (SELECT false AS is_target, doc_id, text FROM documents
          UNION ALL SELECT true, NULL, text FROM benchmark)
), features AS MATERIALIZED (
    SELECT is_target, doc_id, bucket FROM words JOIN (
        SELECT word, {crc32_sql("word")} % 10000 AS bucket FROM (SELECT DISTINCT word FROM words)
    ) USING (word)
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000)::DOUBLE / ((s + 1) * (sum(t) OVER () + 10000)::DOUBLE)
    )) AS gain
    FROM (SELECT bucket, count(*) FILTER (NOT is_target) AS s, count(*) FILTER (is_target) AS t
          FROM features GROUP BY bucket)
), weights AS (
    SELECT doc_id, count(gain) AS n_features,
        coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
        ('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT::DOUBLE AS h
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
), scores AS (
    SELECT * EXCLUDE (h), weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score
    FROM weights
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scores WHERE n_features >= 20
    QUALIFY rank <= count(*) OVER () // 10
)
SELECT * FROM scores LEFT JOIN drawn USING (doc_id)
"""
