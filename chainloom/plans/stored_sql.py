"""Reference SQL (DuckDB) stating the results of the stored-model jobs in ``stored``.

Each constant reads the input tables as views named after them and returns the
job's columns. Tests compare the job's rows with these.
"""

from __future__ import annotations

from chainloom.plans.grammar_sql import STORED_GRAMS_CTE, lossless_tokens, padded

_CHILDREN = f"""{STORED_GRAMS_CTE},
kids AS (SELECT dir, gram[1 : len(gram) - 1] AS context, gram[-1] AS nxt, myval AS cnt FROM sg WHERE len(gram) >= 2)"""

TRANSITION_PROBABILITIES = f"""WITH RECURSIVE {_CHILDREN},
tot AS (SELECT dir, context, sum(cnt) AS t FROM kids GROUP BY dir, context)
SELECT k.dir::INTEGER AS dir, k.context, k.nxt AS next, k.cnt::BIGINT AS cnt, tot.t::BIGINT AS context_total,
       CASE WHEN tot.t > 0 THEN k.cnt / tot.t END AS prob
FROM kids k JOIN tot ON tot.dir = k.dir AND tot.context = k.context"""

CONTEXT_ENTROPY = f"""WITH RECURSIVE {_CHILDREN},
agg AS (SELECT dir, context, count(*) AS children, sum(cnt) AS total,
               sum(CASE WHEN cnt > 0 THEN cnt * ln(cnt) ELSE 0 END) AS s
        FROM kids GROUP BY dir, context)
SELECT dir::INTEGER AS dir, context, children::BIGINT AS children, total::BIGINT AS total,
       CASE WHEN total <= 0 THEN NULL WHEN children = 1 THEN 0.0 ELSE ln(total) - s / total END AS entropy
FROM agg"""

TOP_NEXT_TOKENS = f"""WITH RECURSIVE {_CHILDREN},
r AS (SELECT context, row_number() OVER (PARTITION BY context ORDER BY cnt DESC, nxt ASC) AS rank, nxt, cnt
      FROM kids WHERE dir = 1)
SELECT context, rank::INTEGER AS rank, nxt AS next, cnt::BIGINT AS cnt FROM r WHERE rank <= 5"""

TOP_PREVIOUS_TOKENS = f"""WITH RECURSIVE {_CHILDREN},
r AS (SELECT context, row_number() OVER (PARTITION BY context ORDER BY cnt DESC, nxt ASC) AS rank, nxt, cnt
      FROM kids WHERE dir = -1)
SELECT context, rank::INTEGER AS rank, nxt AS previous, cnt::BIGINT AS cnt FROM r WHERE rank <= 5"""

MODEL_SYMMETRY_CHECK = f"""WITH RECURSIVE {STORED_GRAMS_CTE},
f AS (SELECT gram, myval FROM sg WHERE dir = 1),
r AS (SELECT list_reverse(gram) AS gram, myval FROM sg WHERE dir = -1),
b AS (SELECT coalesce(f.gram, r.gram) AS gram, coalesce(f.myval, 0)::BIGINT AS fwd_cnt,
             coalesce(r.myval, 0)::BIGINT AS rev_cnt
      FROM f FULL OUTER JOIN r ON f.gram = r.gram)
SELECT gram, fwd_cnt, rev_cnt FROM b WHERE fwd_cnt <> rev_cnt"""

PRUNE_MODEL_MIN_COUNT = f"""WITH RECURSIVE {STORED_GRAMS_CTE}
SELECT dir::INTEGER AS dir, gram, myval::BIGINT AS myval FROM sg WHERE path_min >= 2"""

# Current post texts: ranks below the lowest rank holding token 1 (<END>).
_CURRENT = """pos AS (SELECT DISTINCT ON (post_seq, rnk) post_seq, rnk, tok_id FROM post_positions),
named AS (SELECT pos.post_seq, pos.rnk, pos.tok_id, l.ttext FROM pos LEFT JOIN lex_entries l ON l.seq = pos.tok_id),
ends AS (SELECT post_seq, min(rnk) FILTER (WHERE tok_id = 1) AS e, min(rnk) AS low FROM named GROUP BY post_seq),
texts AS (SELECT n.post_seq,
            CASE WHEN ends.low = 1 THEN coalesce(list(n.ttext ORDER BY n.rnk) FILTER (WHERE ends.e IS NULL OR n.rnk < ends.e), [])
                 ELSE [] END AS tokens,
            count(*) FILTER (WHERE ends.e IS NOT NULL AND n.rnk > ends.e) AS n_tail
          FROM named n JOIN ends ON ends.post_seq = n.post_seq GROUP BY n.post_seq, ends.low),
current AS (SELECT p.post_id, p.post_date, p.seq AS post_seq, coalesce(t.tokens, []) AS tokens,
                   coalesce(t.n_tail, 0)::INTEGER AS n_tail
            FROM post_registry p LEFT JOIN texts t ON t.post_seq = p.seq WHERE p.post_id IS NOT NULL)"""

_TERMS = """terms AS (SELECT ttext FROM (SELECT ttext FROM lex_entries WHERE seq > 2 ORDER BY rcnt DESC, ttext ASC LIMIT 50)
          UNION ALL SELECT '∅absent')"""

# Breadth-first search keyed on the token: a token keeps the level that first reached it.
TOKENS_REACHABLE_FROM_START = f"""WITH RECURSIVE {STORED_GRAMS_CTE},
edges AS (SELECT DISTINCT gram[1] AS src, gram[2] AS dst FROM sg WHERE dir = 1 AND len(gram) = 2 AND myval > 0),
reach(ttext, steps) USING KEY (ttext) AS (
  SELECT DISTINCT dst, 1 FROM edges WHERE src = '<END>'
  UNION
  SELECT DISTINCT e.dst, r.steps + 1 FROM reach r JOIN edges e ON e.src = r.ttext
  WHERE e.dst NOT IN (SELECT ttext FROM recurring.reach))
SELECT ttext, steps::INTEGER AS steps FROM reach"""

CURRENT_POST_TEXT = f"""WITH {_CURRENT}
SELECT post_id, post_date, tokens, n_tail FROM current"""

POSTS_PER_TOKEN = f"""WITH {_CURRENT},
u AS (SELECT t.post_seq, unnest(t.tokens) AS ttext FROM texts t WHERE t.post_seq IN (SELECT seq FROM post_registry))
SELECT ttext, count(DISTINCT post_seq)::BIGINT AS posts, count(*)::BIGINT AS occurrences
FROM u WHERE ttext IS NOT NULL GROUP BY ttext"""

TOKEN_POSTINGS = f"""WITH {_TERMS}
SELECT l.ttext, p.post_id, pp.rnk
FROM (SELECT DISTINCT ON (post_seq, rnk) * FROM post_positions) pp
JOIN lex_entries l ON l.seq = pp.tok_id JOIN terms t ON t.ttext = l.ttext
LEFT JOIN post_registry p ON p.seq = pp.post_seq"""

POSTINGS_AT_RANK = f"""WITH {_TERMS}
SELECT l.ttext, p.post_id
FROM (SELECT DISTINCT ON (post_seq, rnk) * FROM post_positions) pp
JOIN lex_entries l ON l.seq = pp.tok_id JOIN terms t ON t.ttext = l.ttext
LEFT JOIN post_registry p ON p.seq = pp.post_seq WHERE pp.rnk = 1"""

PHRASE_SEARCH = f"""WITH {_CURRENT},
phrase AS (SELECT tokens[2 : 3] AS ph FROM current WHERE len(tokens) >= 3 ORDER BY post_id LIMIT 1),
w AS (SELECT post_id, tokens, unnest(generate_series(1, len(tokens))) AS start FROM current)
SELECT post_id, start::INTEGER AS start FROM w, phrase WHERE tokens[start : start + len(ph) - 1] = ph"""

_TOP_TEXTS = """top AS (SELECT ttext, row_number() OVER (ORDER BY rcnt DESC, ttext ASC) AS r FROM lex_entries WHERE seq > 2)"""

POSTS_WITH_ALL_TERMS = f"""WITH {_CURRENT}, {_TOP_TEXTS},
u AS (SELECT post_id, unnest(tokens) AS ttext FROM current),
hits AS (SELECT u.post_id, count(*) AS hits, count(DISTINCT u.ttext) AS kinds FROM u JOIN top ON top.ttext = u.ttext
         WHERE top.r <= 2 GROUP BY u.post_id)
SELECT post_id, hits::BIGINT AS hits FROM hits WHERE kinds = 2"""

KEYWORD_IN_CONTEXT = f"""WITH {_CURRENT}, {_TOP_TEXTS},
w AS (SELECT post_id, tokens, unnest(generate_series(1, len(tokens))) AS r FROM current)
SELECT post_id, r::INTEGER AS rnk, tokens[greatest(1, r - 3) : r - 1] AS "left", tokens[r + 1 : least(r + 3, len(tokens))] AS "right"
FROM w WHERE tokens[r] = (SELECT ttext FROM top WHERE r = 1)"""

CHECK_INTEGRITY = """WITH rules AS (
  SELECT 'token_seq_unique' AS rule, (SELECT count(seq) - count(DISTINCT seq) FROM lex_entries) AS v
  UNION ALL SELECT 'token_text_unique', (SELECT count(ttext) - count(DISTINCT ttext) FROM lex_entries)
  UNION ALL SELECT 'token_not_null', (SELECT count(*) FROM lex_entries
            WHERE seq IS NULL OR ttext IS NULL OR rcnt IS NULL OR ncnt IS NULL)
  UNION ALL SELECT 'node_seq_unique', (SELECT count(seq) - count(DISTINCT seq) FROM chain_nodes)
  UNION ALL SELECT 'node_par_tok_unique', (SELECT count(*) - count(DISTINCT (par, tok)) FROM chain_nodes
            WHERE par IS NOT NULL AND tok IS NOT NULL)
  UNION ALL SELECT 'node_not_null', (SELECT count(*) FROM chain_nodes
            WHERE seq IS NULL OR par IS NULL OR tok IS NULL OR myval IS NULL OR sumval IS NULL)
  UNION ALL SELECT 'node_par_exists', (SELECT count(*) FROM chain_nodes n
            WHERE NOT EXISTS (SELECT 1 FROM chain_nodes m WHERE m.seq = n.par))
  UNION ALL SELECT 'node_tok_exists', (SELECT count(*) FROM chain_nodes n
            WHERE NOT EXISTS (SELECT 1 FROM lex_entries t WHERE t.seq = n.tok))
  UNION ALL SELECT 'post_seq_unique', (SELECT count(seq) - count(DISTINCT seq) FROM post_registry)
  UNION ALL SELECT 'post_id_unique', (SELECT count(post_id) - count(DISTINCT post_id) FROM post_registry)
  UNION ALL SELECT 'position_key_unique', (SELECT count(*) - count(DISTINCT (post_seq, rnk)) FILTER (WHERE post_seq IS NOT NULL AND rnk IS NOT NULL)
            FROM post_positions)
  UNION ALL SELECT 'position_refs_exist', (SELECT count(*) FROM post_positions pp
            WHERE NOT EXISTS (SELECT 1 FROM post_registry p WHERE p.seq = pp.post_seq)
               OR (pp.tok_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lex_entries t WHERE t.seq = pp.tok_id))))
SELECT rule, v::BIGINT AS violations FROM rules"""

EXPORT_NODES_TSV = """SELECT 'seq' || chr(9) || 'par' || chr(9) || 'tok' || chr(9) || 'myval' || chr(9) || 'sumval' AS line
UNION ALL
SELECT concat_ws(chr(9), seq, par, tok, myval, sumval) FROM chain_nodes"""

PUBLISH_MODEL_VERSION = """SELECT 'token' AS table_name, count(*)::BIGINT AS row_count FROM lex_entries
UNION ALL SELECT 'node', count(*) FROM chain_nodes
UNION ALL SELECT 'posts', count(*) FROM post_registry
UNION ALL SELECT 'posts_token', count(*) FROM post_positions"""

SCORE_LINES_MLE = f"""WITH RECURSIVE {STORED_GRAMS_CTE},
fwd AS (SELECT gram, myval FROM sg WHERE dir = 1),
lines AS (SELECT ord, {padded(lossless_tokens("line"))} AS s FROM text_lines),
p AS (SELECT ord, s, unnest(generate_series(2, len(s))) AS i FROM lines),
h AS (SELECT ord, len(s) - 1 AS n_scored, s[greatest(1, i - 3) : i - 1] AS hist, s[greatest(1, i - 3) : i] AS full FROM p),
scored AS (SELECT h.ord, h.n_scored, num.myval AS c_full, den.myval AS c_hist
           FROM h LEFT JOIN fwd num ON num.gram = h.full LEFT JOIN fwd den ON den.gram = h.hist)
SELECT ord, n_scored::INTEGER AS n_scored,
       CASE WHEN bool_and(coalesce(c_full, 0) > 0 AND coalesce(c_hist, 0) > 0)
            THEN sum(ln(c_full::DOUBLE / c_hist)) END AS logprob
FROM scored GROUP BY ord, n_scored"""

# Stupid back-off: the longest history (up to three tokens) whose extension and
# itself have positive counts, scaled by 0.4 per shorter step; else add-one unigram.
SCORE_LINES_BACKOFF = f"""WITH RECURSIVE {STORED_GRAMS_CTE},
fwd AS (SELECT gram, myval FROM sg WHERE dir = 1),
stats AS (SELECT greatest(coalesce(sum(myval), 0) + count(*), 1)::DOUBLE AS nv FROM fwd WHERE len(gram) = 1),
lines AS (SELECT ord, {padded(lossless_tokens("line"))} AS s FROM text_lines),
p AS (SELECT ord, s, unnest(generate_series(2, len(s))) AS i FROM lines),
c AS (SELECT ord, i, s[i] AS w, least(i - 1, 3) AS avail, j, s[i - j : i - 1] AS h
      FROM p, generate_series(1, 3) g(j) WHERE j <= i - 1),
cj AS (SELECT c.ord, c.i, c.w, c.avail, c.j, num.myval AS cf, den.myval AS ch
       FROM c LEFT JOIN fwd num ON num.gram = list_append(c.h, c.w) LEFT JOIN fwd den ON den.gram = c.h),
best AS (SELECT ord, i, any_value(w) AS w, any_value(avail) AS avail,
                max(j) FILTER (WHERE coalesce(cf, 0) > 0 AND coalesce(ch, 0) > 0) AS j
         FROM cj GROUP BY ord, i),
scored AS (SELECT b.ord, b.avail, coalesce(b.j, 0) AS j, u.myval AS uni,
                  CASE WHEN b.j IS NOT NULL THEN x.cf::DOUBLE / x.ch
                       ELSE (coalesce(u.myval, 0) + 1) / stats.nv END AS prob
           FROM best b CROSS JOIN stats
           LEFT JOIN cj x ON x.ord = b.ord AND x.i = b.i AND x.j = b.j
           LEFT JOIN fwd u ON u.gram = [b.w])
SELECT ord, count(*)::INTEGER AS n_scored, sum(ln(prob) + (avail - j) * ln(0.4)) AS logprob,
       sum(avail - j)::BIGINT AS backoffs, count(*) FILTER (WHERE j = 0 AND uni IS NULL)::BIGINT AS unseen
FROM scored GROUP BY ord"""
