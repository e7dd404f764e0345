"""DuckDB reference implementations of the text queries, where expressible in SQL. They favour clarity over speed."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WORDS = f"regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN})"
_LOWER_CASE_WORDS = f"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN})"""

EXACT_DUPLICATES = r"""
    SELECT doc_id, first(doc_id) OVER (equal ORDER BY length(coalesce(text, '')) DESC, doc_id) AS keep_id,
           count(*) OVER equal AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
    FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
    WINDOW equal AS (PARTITION BY content)"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE runs AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER three AS shingle
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM (SELECT doc_id, {_LOWER_CASE_WORDS} AS words FROM documents))
        WINDOW three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
        QUALIFY count(*) OVER three = 3 OR place = 1),
    held AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM runs),
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY 1)
    LEFT JOIN (SELECT DISTINCT doc_id, size FROM held) USING (doc_id)"""

BASE_QUALITY_MEASURES = f"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
               list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, {_WORD_PATTERN})) AS lines
        FROM documents),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER five AS content
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
        WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY count(*) OVER five = 5),
    repeated AS (
        SELECT doc_id, count(DISTINCT place + step) AS n
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1), range(5) steps(step) GROUP BY 1)
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM split LEFT JOIN repeated USING (doc_id)"""

ARCHIVED_PAGES_WITH_HEX_DIGESTS = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           CASE page_id WHEN min(page_id) OVER equal THEN 'response' ELSE 'revisit' END AS record_type,
           nullif(min(page_id) OVER equal, page_id) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    WINDOW equal AS (PARTITION BY payload)"""

MIX_TARGETS = f"""
    WITH RECURSIVE sized AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM sized GROUP BY 1),
    levels AS (
        SELECT 0::DOUBLE AS level
        UNION
        SELECT (1.5::DOUBLE * sum(source_size) - sum(if(level * weight > 2 * source_size, 2 * source_size, 0)))
               / sum(if(level * weight > 2 * source_size, 0, weight))
        FROM levels, sources GROUP BY level)
    SELECT doc_id, size, source_size, least((SELECT max(level) FROM levels) * weight, 2 * source_size) AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""
