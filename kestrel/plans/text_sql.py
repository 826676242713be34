"""DuckDB reference SQL for the text jobs (see ``kestrel.plans.text``)."""

from kestrel.plans.sql_common import (
    DELIM_TOKENS,
    SPACE_TOKENS,
    WORD_TOKENS,
    WS_TOKENS,
    docs_cte,
    lines_cte,
    text_cte,
    tokens,
)

_T = "WITH " + text_cte()
_D = "WITH " + docs_cte()


def _count(rule: str) -> str:
    return _T + f"""
SELECT word, count(*) AS n FROM (SELECT unnest({tokens(rule, 's')}) AS word FROM t) GROUP BY word"""


TEXT_LINE_TOKENS_SQL = _T + f"""
SELECT line_id, {tokens(WS_TOKENS, 's')} AS ws_tokens, {tokens(SPACE_TOKENS, 's')} AS space_tokens,
       {tokens(DELIM_TOKENS, 's')} AS delim_tokens
FROM t"""

WORD_COUNTS_WHITESPACE_SQL = _count(WS_TOKENS)
WORD_COUNTS_SPACE_SQL = _count(SPACE_TOKENS)
WORD_COUNTS_DELIMITED_SQL = _count(DELIM_TOKENS) + " ORDER BY word"

WORD_COUNTS_BY_FILE_SQL = _T + f"""
SELECT source_file, word, count(*) AS n
FROM (SELECT source_file, unnest({tokens(WS_TOKENS, 's')}) AS word FROM t) GROUP BY source_file, word"""

TOP_WORDS_SQL = "WITH c AS (" + WORD_COUNTS_WHITESPACE_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 100"""

DOCUMENT_WORD_TOKENS_SQL = _D + f""",
k AS (SELECT line_id, doc, {tokens(WORD_TOKENS, 'text')} AS toks FROM d)
SELECT line_id, CAST(unnest(generate_series(1, len(toks))) AS INTEGER) AS pos, doc, unnest(toks) AS word
FROM k WHERE len(toks) > 0"""

_OCC = _D + f""",
o AS (SELECT doc, unnest({tokens(WORD_TOKENS, 'text')}) AS word FROM d)"""

WORD_INDEX_OCCURRENCES_SQL = _OCC + "\nSELECT word, list(doc ORDER BY doc) AS docs FROM o GROUP BY word"

_SPACE_OCC = _D + f""",
o AS (SELECT doc, unnest({tokens(SPACE_TOKENS, 'text')}) AS word FROM d)"""

WORD_INDEX_DOCUMENTS_SQL = _SPACE_OCC + "\nSELECT word, list_sort(list_distinct(list(doc))) AS docs FROM o GROUP BY word"

WORD_DOCUMENT_FREQUENCY_SQL = _OCC + """
SELECT word, count(DISTINCT doc) AS n_docs, count(*) AS n_occurrences FROM o GROUP BY word"""

WORD_INDEX_JOB_SQL = _OCC + """
SELECT word || chr(9) || string_agg(doc || ', ', '' ORDER BY doc) AS line FROM o GROUP BY word"""

WORD_INDEX_TUPLE_JOB_SQL = _OCC + """
SELECT '(' || word || ',' || string_agg(doc, ', ' ORDER BY doc) || ')' AS line FROM o GROUP BY word"""

TOKEN_DOCUMENT_INDEX_JOB_SQL = _SPACE_OCC + """
SELECT word || chr(9) || '[' || array_to_string(list_sort(list_distinct(list(doc))), ', ') || ']' AS line
FROM o GROUP BY word"""

WORD_COUNT_WHITESPACE_JOB_SQL = "WITH c AS (" + WORD_COUNTS_WHITESPACE_SQL + ")\nSELECT word || chr(9) || n AS line FROM c"
WORD_COUNT_SPACE_JOB_SQL = "WITH c AS (" + WORD_COUNTS_SPACE_SQL + ")\nSELECT word || chr(9) || n AS line FROM c"
WORD_COUNT_SPACE_TUPLE_JOB_SQL = "WITH c AS (" + WORD_COUNTS_SPACE_SQL + ")\nSELECT '(' || word || ',' || n || ')' AS line FROM c"
WORD_COUNT_TABLE_JOB_SQL = WORD_COUNTS_DELIMITED_SQL

DECODE_DOC_LINES_SQL = "WITH " + lines_cte("doc_lines") + """
SELECT line_id,
       CASE WHEN valid THEN json_extract_string(s, '$[0]') END AS doc,
       CASE WHEN valid THEN json_extract_string(s, '$[1]') END AS text,
       valid
FROM v"""

QUARANTINE_DOC_LINES_SQL = "WITH " + lines_cte("doc_lines") + """
SELECT line_id, source_file, line FROM v WHERE NOT valid"""

DOCUMENT_KEYWORDS_SQL = "WITH " + docs_cte() + f""",
o AS (SELECT doc, unnest({tokens(WORD_TOKENS, 'text')}) AS word FROM d),
c AS (SELECT doc, word, count(*) AS n FROM o GROUP BY 1, 2),
f AS (SELECT word, count(*) AS n_docs FROM c GROUP BY 1),
s AS (SELECT doc, word, n, n_docs, round(n * ln((SELECT count(DISTINCT doc) FROM d) / n_docs), 6) AS score
      FROM c JOIN f USING (word))
SELECT doc, CAST(row_number() OVER (PARTITION BY doc ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, n_docs, score
FROM s QUALIFY rank <= 10"""

DOCUMENT_SEARCH_JOB_SQL = "WITH " + docs_cte() + f""",
o AS (SELECT doc, unnest({tokens(WORD_TOKENS, 'text')}) AS word FROM d)
SELECT doc, count(*) AS n_hits FROM o WHERE word IN ('they', 'from', 'her') GROUP BY 1 HAVING count(DISTINCT word) = 3"""

WORD_COLLOCATIONS_SQL = "WITH " + text_cte() + f""",
k AS (SELECT {tokens(WS_TOKENS, 'lower(s)')} AS w FROM t),
x AS (SELECT unnest(w[:-2]) AS first, unnest(w[2:]) AS second FROM k WHERE len(w) > 1),
p AS (SELECT first, second, count(*) AS n FROM x
      WHERE regexp_full_match(first, '[a-z0-9_]+') AND regexp_full_match(second, '[a-z0-9_]+') GROUP BY 1, 2),
q AS (SELECT *, CAST(sum(n) OVER () AS DOUBLE) AS t, CAST(sum(n) OVER (PARTITION BY first) AS DOUBLE) AS a,
             CAST(sum(n) OVER (PARTITION BY second) AS DOUBLE) AS b FROM p),
s AS (SELECT *, 2 * (n * ln(n * t / (a * b))
    + CASE WHEN a > n THEN (a - n) * ln((a - n) * t / (a * (t - b))) ELSE 0 END
    + CASE WHEN b > n THEN (b - n) * ln((b - n) * t / ((t - a) * b)) ELSE 0 END
    + CASE WHEN t - a - b + n > 0 THEN (t - a - b + n) * ln((t - a - b + n) * t / ((t - a) * (t - b))) ELSE 0 END) AS score
      FROM q WHERE n >= 2 AND n * t > a * b)
SELECT first, second, n, score FROM s WHERE score >= 10.83"""

TEXT_SQL = {
    "document_search_job": DOCUMENT_SEARCH_JOB_SQL,
    "word_collocations": WORD_COLLOCATIONS_SQL,
    "document_keywords": DOCUMENT_KEYWORDS_SQL,
    "text_line_tokens": TEXT_LINE_TOKENS_SQL,
    "word_counts_whitespace": WORD_COUNTS_WHITESPACE_SQL,
    "word_counts_space": WORD_COUNTS_SPACE_SQL,
    "word_counts_delimited": WORD_COUNTS_DELIMITED_SQL,
    "word_counts_by_file": WORD_COUNTS_BY_FILE_SQL,
    "top_words": TOP_WORDS_SQL,
    "document_word_tokens": DOCUMENT_WORD_TOKENS_SQL,
    "word_index_occurrences": WORD_INDEX_OCCURRENCES_SQL,
    "word_index_documents": WORD_INDEX_DOCUMENTS_SQL,
    "word_document_frequency": WORD_DOCUMENT_FREQUENCY_SQL,
    "word_index_job": WORD_INDEX_JOB_SQL,
    "word_index_tuple_job": WORD_INDEX_TUPLE_JOB_SQL,
    "token_document_index_job": TOKEN_DOCUMENT_INDEX_JOB_SQL,
    "word_count_whitespace_job": WORD_COUNT_WHITESPACE_JOB_SQL,
    "word_count_space_job": WORD_COUNT_SPACE_JOB_SQL,
    "word_count_space_tuple_job": WORD_COUNT_SPACE_TUPLE_JOB_SQL,
    "word_count_table_job": WORD_COUNT_TABLE_JOB_SQL,
    "decode_doc_lines": DECODE_DOC_LINES_SQL,
    "quarantine_doc_lines": QUARANTINE_DOC_LINES_SQL,
}
