"""DuckDB reference implementations for testing the corpus queries that can be expressed in SQL."""

from loanatlas.llm.quality import BOILERPLATE

_TERMS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

CONTAMINATION_REPORT = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_TERMS_SQL} AS terms FROM documents
), items AS (
    SELECT item_id, {_TERMS_SQL} AS terms FROM benchmark
), windows AS (
    SELECT item_id, least(len(terms), 10) AS width,
        unnest([array_to_string(terms[i:i + 9], ' ') FOR i IN range(1, len(terms) - width + 2)])
            AS phrase
    FROM items WHERE len(terms) > 0
), words AS (
    SELECT row_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS first_word FROM docs
), passages AS (
    SELECT row_id, width, first_word, array_to_string(ahead[:width], ' ') AS phrase
    FROM (
        SELECT *, list(term) OVER (
            PARTITION BY row_id ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS ahead
        FROM words
    ), (SELECT DISTINCT width FROM windows)
), hit_words AS (
    SELECT row_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + width)) AS word
    FROM passages JOIN windows USING (phrase, width)
), hits AS (
    SELECT row_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY row_id
)
SELECT doc_id, len(terms) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.row_id IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits ON docs.row_id = hits.row_id
"""

_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

QUALITY_REPORT = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN_SQL}) AS words
    FROM documents
), lines AS (
    SELECT row_id, line, len(regexp_extract_all(line, {_WORD_PATTERN_SQL})) AS n_words,
        len(regexp_extract_all(line, '[#*$%&|<>!?~^=_]{{2,}}')) AS noise,
        len([e FOR e IN string_split(line, ' ')[2:] IF e IN ('|', '>', '»', '›', '·', '•', '/')])
            AS separators
    FROM (SELECT row_id, unnest(string_split(body, chr(10))) AS line FROM docs)
), judged AS (
    SELECT row_id, line,
        separators >= 2 AND n_words - separators <= 3 * (separators + 1)
        OR length(line) <= 200 AND regexp_matches(lower(line), '{"|".join(BOILERPLATE)}')
        OR noise >= 2 AND noise > 0.25 * n_words
        OR NOT regexp_matches(line, '[.!?…。！？؟۔।]') AS fails
    FROM lines WHERE n_words > 0
), by_lines AS (
    SELECT row_id, count(*) - count(DISTINCT line) AS duplicates,
        count(*) FILTER (fails) AS removed, sum(length(line)) FILTER (fails) AS lost
    FROM judged GROUP BY row_id
), repeated_windows AS (
    SELECT row_id, first_word FROM (
        SELECT *, list(word) OVER (
            PARTITION BY row_id ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS phrase
        FROM (
            SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS first_word
            FROM docs
        )
    ) WHERE len(phrase) = 5 QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1
), repeats AS (
    SELECT row_id, count(DISTINCT first_word + step) AS repeated
    FROM repeated_windows, range(5) AS steps(step) GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(duplicates, 0) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND 100 * coalesce(lost, 0) <= 30 * length(body) AS kept,
    coalesce(removed, 0) AS n_removed_lines,
    coalesce(lost, 0)::BIGINT AS lost_chars
FROM docs LEFT JOIN by_lines USING (row_id) LEFT JOIN repeats USING (row_id)
"""
