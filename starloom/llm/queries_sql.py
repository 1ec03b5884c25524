"""DuckDB SQL equivalents of the corpus queries whose results can be specified exactly."""

from starloom.llm.quality import INSULTS

_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)])
               AS phrase
    FROM split
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
         range(8) steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(coalesce(array_to_string(words, ''), '')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           len(lines) AS n_lines, len(list_distinct(words)) AS vocabulary,
           length(regexp_replace(body, '[^\pL\pM]', '', 'g')) AS letters,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS capitals,
           len([run FOR run IN regexp_extract_all(body, '\pL+')
                IF regexp_full_match(run, '(?i)({"|".join(INSULTS)})s?')]) AS insults,
           len([i FOR i IN range(1, len(words)) IF words[i] = words[i + 1]]) AS echoes
    FROM split LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *, (n_words < 20)::BIGINT
        + 2 * (100 * n_repeat_words > 30 * n_words)::INT
        + 4 * (10 * n_symbols > n_words)::INT
        + 8 * (10 * capitals > 4 * letters)::INT
        + 16 * (10 * letters < 6 * word_chars)::INT
        + 32 * (word_chars NOT BETWEEN 3 * n_words AND 12 * n_words)::INT
        + 64 * (10 * n_dup_lines > 3 * n_lines)::INT
        + 128 * (vocabulary * vocabulary < n_words)::INT
        + 256 * (insults >= 2 AND 1000 * insults > n_words)::INT
        + 512 * (10 * echoes > 3 * n_words)::INT AS fail_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       fail_bits & 3 > 0 AS base_failed, fail_bits IN (0, 16, 32, 64) AS kept, fail_bits,
       3 AS policy_version
FROM judged
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{_ALPHABET.upper()}', '{_ALPHABET}'), {_WORD}) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS two, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, two FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = two
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, two FROM reach JOIN links ON one = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
