"""DuckDB SQL equivalents of the corpus queries that do not require a model, seeded sampling or XXH64."""

from string import ascii_lowercase, ascii_uppercase

from creditloom.llm.documents import MAX_DOC_ID
from creditloom.llm.line_dedup import MIN_KEY_LENGTH
from creditloom.llm.search import TERM_PATTERN

_TEXTS_CTE = f"""WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(doc_id, {MAX_DOC_ID}) AS id, coalesce(text, '') AS text
    FROM documents
)"""

LINE_DEDUP_SQL = rf"""{_TEXTS_CTE}, lines AS (
    SELECT row_no, doc_id, id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM texts)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), '{ascii_uppercase}', '{ascii_lowercase}'
    ) AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= {MIN_KEY_LENGTH} AND id > min(id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id"""

SUBSTRING_DEDUP_SQL = f"""{_TEXTS_CTE}, bytes AS (
    SELECT row_no, id, unnest(parts) AS byte, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, regexp_extract_all(hex(encode(text)), '..') AS parts FROM texts)
), windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS digits
    FROM bytes
), judged AS (
    SELECT row_no, place, byte, length(digits) = 100 AND id > min(id) OVER (PARTITION BY digits) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY row_no ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (row_no) GROUP BY row_no, doc_id"""

_TERMS_SQL = f"unnest(regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{TERM_PATTERN}')) AS term"

BENCHMARK_SEARCH_SQL = f"""{_TEXTS_CTE}, counts AS (
    SELECT row_no, doc_id, id, term, count(*) AS tf FROM (SELECT row_no, doc_id, id, {_TERMS_SQL} FROM texts) GROUP BY ALL
), postings AS (
    SELECT *, sum(tf) OVER (PARTITION BY row_no) AS n, count(*) OVER (PARTITION BY term) AS df,
        (SELECT count(DISTINCT row_no) FROM counts) AS n_docs, (SELECT sum(tf) FROM counts) AS n_terms
    FROM counts
), asked AS (
    SELECT DISTINCT query, item_id, {_TERMS_SQL} FROM (SELECT row_number() OVER () AS query, item_id, text FROM benchmark)
), scores AS (
    SELECT query, item_id, row_no, doc_id, id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_docs // n_terms)))
    )::BIGINT AS score
    FROM asked JOIN postings USING (term) GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY query ORDER BY score DESC, id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
