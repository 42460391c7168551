"""Independent DuckDB SQL reference implementations for the exactly specified query columns."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

QUALITY_MEASURES_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
        unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS triple
    FROM split
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) t(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    (len(lines) - list_unique(lines))::BIGINT AS n_dup_lines,
    coalesce(repeated.n_repeat_words, 0) AS n_repeat_words,
    len(words) < 50 OR 2 * coalesce(repeated.n_repeat_words, 0) > len(words) AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""

EXACT_LICENSE_NAMES_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
        unnest([array_to_string(words[i + 1 : i + 4], ' ') FOR i IN range(len(words))]) AS onward
    FROM split
), names(phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
        ('cc by', 'cc-by'), ('mit license', 'mit')
), found AS (
    SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM places JOIN names ON starts_with(onward || ' ', phrase || ' ')
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(found.n_base, 0) AS n_base, first_word, last_word,
    coalesce(found.base_labels, '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
"""

SOURCE_SIZES_SQL = f"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents)
"""
