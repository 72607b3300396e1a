"""Reference DuckDB queries that give tests the expected output of selected jobs run with default options."""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER onward AS passage
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER onward = 20
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

HOST_RULES_SQL = r"""
WITH texts AS (
    SELECT
        doc_id,
        source AS host,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER onward AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER onward = 5
), repeated AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest(range(place, place + 5)) AS covered
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)
    )
    GROUP BY doc_id
), measured AS (
    SELECT
        doc_id,
        host,
        len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        n_symbols,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeated USING (doc_id)
), checked AS (
    SELECT
        *,
        concat_ws(
            ',',
            CASE WHEN n_words < 10 THEN 'too_short' END,
            CASE WHEN 100 * n_repeat_words > 20 * n_words THEN 'repetitive' END,
            CASE WHEN 10 * n_symbols > n_words THEN 'many_symbols' END,
            CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'odd_word_length' END,
            CASE WHEN 10 * n_dup_lines > 3 * n_lines THEN 'repeated_lines' END
        ) AS failed_rules,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM measured
), hosts AS (
    SELECT
        host,
        count(*) AS n_docs,
        count_if(failed_rules != '') AS n_failed,
        avg(n_failed / n_docs) OVER () AS mean,
        avg(1 / n_docs) OVER () AS chance,
        var_samp(n_failed / n_docs) OVER () AS variance
    FROM checked
    WHERE host IS NOT NULL
    GROUP BY host
), shrunk AS (
    SELECT
        host,
        CASE WHEN variance > 0 AND chance < 1 THEN variance / (mean * (1 - mean)) - chance END AS excess,
        CASE WHEN excess > 0 THEN least(greatest((1 - chance) / excess - 1, 2), 1000) ELSE 1000 END AS strength,
        (n_failed + mean * strength) / (n_docs + strength) AS host_failure_rate
    FROM hosts
)
SELECT checked.*, host_failure_rate, NOT (base_failed OR coalesce(host_failure_rate > 0.5, false)) AS kept
FROM checked LEFT JOIN shrunk USING (host)
"""

EMBEDDING_SEARCH_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * value::DOUBLE)::BIGINT FOR value IN embedding] AS vector
    FROM embeddings
    WHERE len([value FOR value IN embedding IF isfinite(value)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.vector, other.vector)]), 0)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""

COLLOCATIONS_SQL = r"""
WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_extract_all(text, '[^.,;:!?\x0A-\x0D]+')), '[^\x20\x09]+') AS words
    FROM lowered
), counts AS MATERIALIZED (
    SELECT lang, phrase, size, count(*) AS f
    FROM (
        SELECT lang, size, unnest(
            [array_to_string(words[start:start + size - 1], ' ') FOR start IN range(1, len(words) - size + 2)]
        ) AS phrase
        FROM pieces, range(1, 5) AS sizes(size)
    )
    GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT lang, phrase, size, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 30
), inner_phrases AS (
    SELECT lang, array_to_string(words[start:stop], ' ') AS phrase, max(a) AS longer
    FROM candidates, range(1, 5) AS starts(start), range(1, 5) AS stops(stop)
    WHERE start < stop AND stop <= size AND stop - start + 1 < size
    GROUP BY ALL
), cuts AS (
    SELECT lang, phrase, a, cut,
           array_to_string(words[:cut], ' ') AS head, array_to_string(words[cut + 1:], ' ') AS tail
    FROM candidates LEFT JOIN inner_phrases USING (lang, phrase), range(1, 4) AS places(cut)
    WHERE cut < size AND 100 * coalesce(longer, 0) < 80 * a
), scored AS (
    SELECT lang, phrase, a, l, r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts
    JOIN (SELECT lang, phrase AS head, f AS l FROM counts) USING (lang, head)
    JOIN (SELECT lang, phrase AS tail, f AS r FROM counts) USING (lang, tail)
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
