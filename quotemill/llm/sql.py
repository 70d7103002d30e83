"""The results that SQL can state, for DuckDB over the same tables. The tests compare the queries with them."""

from quotemill.llm.quality_rules import STOP_WORDS

_STOP_WORDS = ", ".join(
    f"'{spelling}'" for word in STOP_WORDS for spelling in (word, word.capitalize())
)

RULE_VERDICTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        AS five
    FROM placed
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1), range(5) t(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND word_chars / n_words BETWEEN 2 AND 15 AND n_symbols / n_words <= 0.25
        AND n_dup_lines / len(lines) <= 0.7
        AND (n_words < 50 OR len(list_filter(words, lambda word: word IN ({_STOP_WORDS}))) / n_words >= 0.03
            AND len(list_filter(lines, lambda line: regexp_matches(line, '^\s*[-*•‣◦▪●]\s'))) / len(lines) <= 0.9
            AND len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$'))) / len(lines) <= 0.5
        ) AS kept
FROM split LEFT JOIN repeated USING (doc_id)
"""

EXACT_COPIES_SQL = r"""
SELECT doc_id, first(doc_id) OVER (PARTITION BY compared ORDER BY length(body) DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY compared) AS group_size, doc_id = keep_id AS kept, sha256(compared) AS text_sha256
FROM (
    SELECT doc_id, coalesce(text, '') AS body, regexp_replace(body, '[\x20\x09-\x0D]', '', 'g') AS compared
    FROM documents
)
"""

ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(
        regexp_extract_all(unhex(sha1(payload))::BIT::VARCHAR, '.{5}'),
        lambda bits: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits)::INT + 1]
    ), '') AS payload_digest,
    if(page_id = latest, 'response', 'revisit') AS record_type, nullif(latest, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS latest FROM pages)
"""
