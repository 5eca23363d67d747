"""Brute-force DuckDB reference queries for the exactly computable outputs of the predefined plans."""

from string import ascii_lowercase, ascii_uppercase

_WORD = r"'[^\x20\x09-\x0D]+'"
_TEXT = "coalesce(text, '')"
_LOWERED = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"

# Bitwise CRC-32 of the id's digits, modulo 5. The hex constants are the CRC mask and polynomial.
_FOLD = f"""
xor({0xFFFFFFFF}, list_reduce(
    [{0xFFFFFFFF}] || flatten([[ascii(c), 0, 0, 0, 0, 0, 0, 0] FOR c IN split(doc_id::TEXT, '')]),
    lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * {0xEDB88320})
)) % 5"""


def _ngrams_sql(text: str, width: int) -> str:
    """Build SQL for the n-gram (``phrase``) of up to ``width`` words at each position (``place``)."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER in_text" for offset in range(width)
    )
    return f"""
    SELECT doc_id, place, n_words, concat_ws(' ', {lead_exprs}) AS phrase
    FROM (SELECT doc_id, len(w) AS n_words, unnest(w) AS word, generate_subscripts(w, 1) AS place
          FROM (SELECT doc_id, regexp_extract_all({text}, {_WORD}) AS w FROM documents))
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)"""


# Connected components. Must follow the CTEs ``nodes`` (id) and bidirectional ``links`` (id, other).
_COMPONENTS_CTE = """
reached (id, root) AS (
    SELECT id, id FROM nodes
    UNION SELECT other, root FROM reached JOIN links USING (id) WHERE root < other
), components AS (
    SELECT id, component_id, count(other) AS n_links
    FROM (SELECT id, min(root) AS component_id FROM reached GROUP BY id) LEFT JOIN links USING (id)
    GROUP BY ALL
)"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id AS id, phrase FROM ({_ngrams_sql(_LOWERED, 4)})
    WHERE place <= greatest(n_words - 3, 1)
), nodes AS (
    SELECT doc_id AS id, count(phrase) AS size
    FROM documents LEFT JOIN shingles ON doc_id = shingles.id GROUP BY doc_id
), pairs AS (
    SELECT a.id, b.id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (phrase) WHERE a.id <> b.id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT pairs.id, other FROM pairs JOIN nodes a ON a.id = pairs.id JOIN nodes b ON b.id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), {_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id, n_links FROM nodes JOIN components USING (id)
"""

# Finds all links, including any that the hash-based search misses.
ALL_VECTOR_LINKS = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON len(a.v) = len(b.v)
    WHERE a.id <> b.id AND list_cosine_similarity(a.v, b.v) >= 0.9
), {_COMPONENTS_CTE}
SELECT id AS vec_id, n_links, component_id FROM components
"""

TEXT_COUNTS = f"""
WITH repeated AS (
    SELECT doc_id, place FROM ({_ngrams_sql(_TEXT, 5)}) WHERE place <= n_words - 4
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word FROM repeated) GROUP BY doc_id
), texts AS (
    SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD}) AS words,
           regexp_extract_all({_TEXT}, '[#*$%&|<>]') AS symbols,
           [line FOR line IN split({_TEXT}, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(symbols) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

# A space serves as the end-of-text token because it cannot collide with a word.
UNIGRAM_SCORES = f"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, {_FOLD} = 1 AS held_out, regexp_extract_all({_LOWERED}, {_WORD}) AS words
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(words || [' ']) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM totals, tokens LEFT JOIN counts USING (token) GROUP BY ALL
"""

# Water-filling: sources reach their cap in order of size / weight. Each number of capped sources
# implies a level for the rest, and the highest of those levels allocates the whole budget.
SOURCE_TARGETS = f"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all({_TEXT}, {_WORD})) AS size FROM documents
), sources AS (
    SELECT source AS name, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filling - source_size))
           / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources WINDOW filling AS (ORDER BY source_size / weight, name ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(weight * (SELECT max(level) FROM levels), 3 * source_size) AS target
FROM sized JOIN sources ON source IS NOT DISTINCT FROM name
"""
