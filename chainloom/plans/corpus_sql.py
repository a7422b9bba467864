"""Reference SQL (DuckDB) stating the results of the plain-line jobs in ``corpus``.

Each constant reads the input tables as views named after them and returns the
job's columns. Tests compare the job's rows with these.
"""

from __future__ import annotations

from chainloom.plans.grammar_sql import compat_tokens, lossless_tokens, occurrences_cte, padded

_LINES = f"""lines AS (SELECT ord, line AS text, {lossless_tokens("line")} AS tokens FROM text_lines),
padded_lines AS (SELECT ord, {padded("tokens")} AS s FROM lines)"""

_FORWARD = f"""{_LINES},
{occurrences_cte("occ", "padded_lines", extra="ord")},
{occurrences_cte("rocc", "(SELECT ord, list_reverse(s) AS s FROM padded_lines)", extra="ord")}"""

READ_PLAIN_LINES = "SELECT ord, line AS text FROM text_lines"

TOKENIZE_LOSSLESS = f"SELECT ord, {lossless_tokens('line')} AS tokens FROM text_lines"

TOKENIZE_COMPAT = f"SELECT ord, {compat_tokens('line')} AS tokens FROM text_lines"

CAP_TOKEN_LENGTH = f"""WITH {_LINES}
SELECT ord, flatten(list_transform(tokens, lambda t: CASE WHEN length(t) <= 255 THEN [t]
  ELSE list_transform(generate_series(0, (length(t) - 1) // 255), lambda i: substr(t, i * 255 + 1, 255)) END)) AS tokens
FROM lines"""

PAD_SEQUENCES = f"WITH {_LINES} SELECT ord, s AS padded FROM padded_lines"

REVERSE_SEQUENCES = f"WITH {_LINES} SELECT ord, list_reverse(s) AS reversed FROM padded_lines"

EXPAND_NGRAMS = f"""WITH {_LINES}, {occurrences_cte("occ", "padded_lines", extra="ord")}
SELECT ord, pos::INTEGER AS pos, n::INTEGER AS n, gram FROM occ"""

FORWARD_NGRAM_COUNTS = f"""WITH {_FORWARD}
SELECT n::INTEGER AS n, gram, count(*)::BIGINT AS cnt FROM occ GROUP BY n, gram"""

REVERSE_NGRAM_COUNTS = f"""WITH {_FORWARD}
SELECT n::INTEGER AS n, gram, count(*)::BIGINT AS cnt FROM rocc GROUP BY n, gram"""

TOKEN_COUNTERS = f"""WITH {_FORWARD},
grams AS (SELECT 1 AS dir, gram, count(*) AS cnt FROM occ GROUP BY gram
          UNION ALL SELECT -1, gram, count(*) FROM rocc GROUP BY gram)
SELECT gram[-1] AS ttext, sum(cnt)::BIGINT AS rcnt, count(*)::BIGINT AS ncnt FROM grams GROUP BY gram[-1]"""

NGRAM_COUNT_SPECTRUM = f"""WITH {_FORWARD},
grams AS (SELECT 1 AS dir, n, gram, count(*) AS cnt FROM occ GROUP BY n, gram
          UNION ALL SELECT -1, n, gram, count(*) FROM rocc GROUP BY n, gram)
SELECT dir::INTEGER AS dir, n::INTEGER AS n, cnt::BIGINT AS cnt, count(*)::BIGINT AS grams
FROM grams GROUP BY dir, n, cnt"""

BUILD_TRIE = f"""WITH {_FORWARD}
SELECT gram, gram[1 : len(gram) - 1] AS parent, gram[-1] AS last, count(*)::BIGINT AS myval
FROM occ GROUP BY gram"""

TOP_FORWARD_4GRAMS = f"""WITH {_FORWARD},
c AS (SELECT gram, count(*)::BIGINT AS cnt FROM occ WHERE n = 4 GROUP BY gram)
SELECT (row_number() OVER (ORDER BY cnt DESC, gram ASC))::INTEGER AS rank, gram, cnt
FROM c ORDER BY cnt DESC, gram ASC LIMIT 20"""

TOKEN_FREQUENCY = f"""WITH {_LINES}, t AS (SELECT ord, unnest(tokens) AS ttext FROM lines)
SELECT ttext, count(*)::BIGINT AS occurrences, count(DISTINCT ord)::BIGINT AS lines FROM t GROUP BY ttext"""

COMPAT_TOKEN_LOSS = f"""WITH t AS (SELECT ord, {lossless_tokens("line")} AS lo, {compat_tokens("line")} AS co FROM text_lines)
SELECT ord, len(lo)::INTEGER AS lossless, len(co)::INTEGER AS compat, lo = co AS same FROM t"""

_CELLS = [("cnt", "r", "s"), ("r - cnt", "r", "n - s"), ("s - cnt", "n - r", "s"), ("n - r - s + cnt", "n - r", "n - s")]

COLLOCATIONS = f"""WITH lines AS (SELECT {lossless_tokens("line")} AS t FROM text_lines),
pairs AS (SELECT t[i] AS left_token, t[i + 1] AS right_token, count(*) AS cnt
          FROM (SELECT t, unnest(generate_series(1, len(t) - 1)) AS i FROM lines) GROUP BY ALL),
sums AS (SELECT *, sum(cnt) OVER (PARTITION BY left_token)::DOUBLE AS r, sum(cnt) OVER (PARTITION BY right_token)::DOUBLE AS s,
                sum(cnt) OVER ()::DOUBLE AS n FROM pairs)
SELECT left_token, right_token, cnt::BIGINT AS cnt, r * s / n AS expected,
       2 * ({" + ".join(f"CASE WHEN {k} = 0 THEN 0 ELSE ({k}) * ln(({k}) / (({a}) * ({b}) / n)) END" for k, a, b in _CELLS)}) AS g2
FROM sums"""
