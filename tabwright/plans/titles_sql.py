"""DuckDB reference queries for the text jobs that produce exact results."""

from tabwright.plans.inputs_sql import GAMES_CTE, union_all
from tabwright.plans.titles import NGRAM_RANGES

_TITLES_CTE = f"{GAMES_CTE}, texts AS (SELECT is_train, line_no, coalesce(name, 'unknown') AS text FROM games)"
_DOCUMENTS_CTE = (
    "texts AS (SELECT 1 AS is_train, doc_id AS line_no, text FROM documents)"
)


def _build_term_counts_cte(texts_cte: str, ngram_sizes: list[int]) -> str:
    return rf"""{texts_cte}, tokenized AS (
    SELECT *, regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}_]{{2,}}') AS tokens FROM texts
), words AS (
    SELECT is_train, line_no, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM tokenized
), runs AS (
    SELECT is_train, line_no,
           list(word) OVER (PARTITION BY is_train, line_no ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND {max(ngram_sizes) - 1} FOLLOWING) AS run
    FROM words
), counts AS (
    SELECT is_train, line_no, array_to_string(run[1:n], ' ') AS term, n, count(*) AS term_count
    FROM (SELECT *, unnest({ngram_sizes}) AS n FROM runs) WHERE len(run) >= n GROUP BY ALL
)"""


def _build_tfidf_cte(fit_predicate: str, max_terms: int) -> str:
    return f"""vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM texts WHERE {fit_predicate})) / (1 + count(*))) + 1 AS idf
    FROM counts WHERE {fit_predicate} GROUP BY term ORDER BY sum(term_count) DESC, term LIMIT {max_terms}
), weights AS (
    SELECT *, term_count * idf
              / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY is_train, line_no)) AS weight
    FROM counts JOIN vocabulary USING (term)
)"""


_TITLE_COUNTS_CTE = _build_term_counts_cte(_TITLES_CTE, [1, 2, 3])

TITLE_NGRAM_COUNTS = f"WITH {_TITLE_COUNTS_CTE} SELECT * FROM counts"

TITLE_VOCABULARY = f"WITH {_TITLE_COUNTS_CTE} " + union_all(
    f"""SELECT '{min_n}_{max_n}' AS ngram_range, term, sum(term_count)::BIGINT AS total_count,
               count(*) AS row_count, row_number() OVER (ORDER BY total_count DESC, term)::INT AS term_rank
        FROM counts WHERE n BETWEEN {min_n} AND {max_n} GROUP BY term QUALIFY term_rank <= 60000"""
    for min_n, max_n in NGRAM_RANGES
)

TITLE_TFIDF = f"""
WITH {_TITLE_COUNTS_CTE}, {_build_tfidf_cte("true", 60000)} SELECT is_train, line_no, term, weight FROM weights
"""

TEST_TITLE_TFIDF = f"""
WITH {_TITLE_COUNTS_CTE}, {_build_tfidf_cte("is_train = 1", 60000)}
SELECT line_no, term, weight FROM weights WHERE is_train = 0
"""

DOCUMENT_TFIDF = f"""
WITH {_build_term_counts_cte(_DOCUMENTS_CTE, [1])}, {_build_tfidf_cte("true", 1000)}
SELECT line_no AS doc_id, term, term_count, weight FROM weights
"""
