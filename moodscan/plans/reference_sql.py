"""Reference SQL (DuckDB dialect) stating what each batch job returns, used to test the Spark jobs.

Each constant is one self-contained query over the input tables registered as views under their own names. The
statements are deliberately brute force (window functions over whole groups, nested-loop search) and share no
code with the Spark plans, so agreement between the two is a meaningful check.
"""

from __future__ import annotations

from moodscan.functions.numbers import PLAIN_NUMBER
from moodscan.functions.text import TOKEN_PATTERN, WHITE_SPACE, WHITE_SPACE_RUN


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_TOK = _lit(TOKEN_PATTERN)
_RUN = _lit(WHITE_SPACE_RUN)
_NUM = _lit(PLAIN_NUMBER.replace(r"\z", "$"))
_WORD_TAG = _lit(r"^(.+)_([^_]+)$")
_EDGE = _lit(rf"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$")
_BLANK = _lit(rf"^[{WHITE_SPACE}]*$")
_PUNCT = _lit("'.:!`;*")

_MOOD = """CASE WHEN {p} IS NULL THEN NULL WHEN {p} >= 1 THEN 'excited' WHEN {p} >= 0 THEN 'happy'
  WHEN {p} >= -1 THEN 'upset' ELSE 'angry' END"""


def mood_sql(p: str) -> str:
    return _MOOD.format(p=p)


def _mass(p: str, m: str) -> str:
    return f"coalesce(sum(CASE WHEN {mood_sql(p)} = '{m}' THEN abs({p}) END), 0.0)"


MASSES = ", ".join(f"{_mass('polarity', m)} AS {m}" for m in ("excited", "happy", "upset", "angry"))
_TOTAL = "nullif(excited + happy + upset + angry, 0)"
SHARES = ", ".join(f"{m} / {_TOTAL} AS {m}" for m in ("excited", "happy", "upset", "angry"))

_CTES = {
    "posts": f"""SELECT post_id, created_at, ingested_at, author_id, author_handle, content, lang, is_repost, repost_of,
  place, strftime(created_at AT TIME ZONE 'UTC', '%b-%-d') AS date_label
FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY ingested_at, content NULLS LAST, created_at NULLS LAST,
  author_id NULLS LAST, author_handle NULLS LAST, lang NULLS LAST, is_repost NULLS LAST, repost_of NULLS LAST,
  place NULLS LAST) AS rn FROM post_feed) WHERE rn = 1""",
    "originals": "SELECT * FROM posts WHERE NOT coalesce(is_repost, content IS NULL OR starts_with(content, 'RT @'))",
    "tok_arrays": f"SELECT post_id, regexp_extract_all(lower(content), {_TOK}) AS toks FROM posts",
    "tok_idx": "SELECT post_id, toks, unnest(generate_series(1, len(toks))) AS i FROM tok_arrays WHERE len(toks) > 0",
    "post_tokens": """SELECT post_id, CAST(i - 1 AS BIGINT) AS idx, toks[i] AS token,
  CASE WHEN i > 1 THEN toks[i - 1] ELSE '<s>' END AS prev,
  CASE WHEN i < len(toks) THEN toks[i + 1] ELSE '</s>' END AS next FROM tok_idx""",
    "lines": "SELECT line_id, any_value(corpus) AS corpus, any_value(tagged_text) AS tagged_text FROM tagged_lines GROUP BY line_id",
    "pieces": f"""SELECT line_id, list_filter(regexp_split_to_array(tagged_text, {_RUN}), lambda x: x <> '') AS ps
FROM lines""",
    "train_arrays": f"""SELECT line_id, list_transform(list_filter(ps, lambda x: regexp_matches(x, {_WORD_TAG})),
  lambda x: {{'word': lower(regexp_extract(x, {_WORD_TAG}, 1)), 'tag': regexp_extract(x, {_WORD_TAG}, 2)}}) AS toks
FROM pieces""",
    "train_idx": "SELECT line_id, toks, unnest(generate_series(1, len(toks))) AS i FROM train_arrays WHERE len(toks) > 0",
    "train_tokens": """SELECT line_id, CAST(i - 1 AS BIGINT) AS idx, toks[i].word AS word, toks[i].tag AS tag,
  CASE WHEN i > 1 THEN toks[i - 1].word ELSE '<s>' END AS prev,
  CASE WHEN i < len(toks) THEN toks[i + 1].word ELSE '</s>' END AS next FROM train_idx""",
    "model_counts": """SELECT 'prev_word' AS level, prev || ' ' || word AS key, tag, count(*) AS n FROM train_tokens GROUP BY ALL
UNION ALL SELECT 'word_next', word || ' ' || next, tag, count(*) FROM train_tokens GROUP BY ALL
UNION ALL SELECT 'word', word, tag, count(*) FROM train_tokens GROUP BY ALL
UNION ALL SELECT 'suffix3', right(word, 3), tag, count(*) FROM train_tokens GROUP BY ALL
UNION ALL SELECT 'suffix2', right(word, 2), tag, count(*) FROM train_tokens GROUP BY ALL""",
    "tag_model": """SELECT level, key, tag, n FROM (SELECT *, row_number() OVER (PARTITION BY level, key ORDER BY n DESC, tag)
  AS rn FROM model_counts) WHERE rn = 1 AND (level NOT IN ('prev_word', 'word_next') OR n >= 2)""",
    "tagged": """SELECT t.post_id, t.idx, t.token, coalesce(m1.tag, m2.tag, m3.tag, m4.tag, m5.tag, 'NN') AS tag
FROM post_tokens t
LEFT JOIN tag_model m1 ON m1.level = 'prev_word' AND m1.key = t.prev || ' ' || t.token
LEFT JOIN tag_model m2 ON m2.level = 'word_next' AND m2.key = t.token || ' ' || t.next
LEFT JOIN tag_model m3 ON m3.level = 'word' AND m3.key = t.token
LEFT JOIN tag_model m4 ON m4.level = 'suffix3' AND m4.key = right(t.token, 3)
LEFT JOIN tag_model m5 ON m5.level = 'suffix2' AND m5.key = right(t.token, 2)""",
    "adjectives": f"SELECT post_id, idx, translate(token, {_PUNCT}, '') AS term FROM tagged WHERE tag = 'JJ'",
    "sense_fields": f"""SELECT line_id, line, f,
  CASE WHEN regexp_matches(f[2], {_NUM}) THEN TRY_CAST(trim(f[2]) AS DOUBLE) END AS p0,
  CASE WHEN regexp_matches(f[3], {_NUM}) THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS p1
FROM (SELECT line_id, line, string_split(line, chr(9)) AS f FROM sense_lines)""",
    "sense_kinds": """SELECT line_id, line, f, p0, p1,
  CASE WHEN regexp_matches(line, '^[ \t\r]*$') THEN 'blank' WHEN starts_with(line, '#') THEN 'comment'
       WHEN coalesce(isfinite(p0) AND isfinite(p1), false) AND len(f) >= 4 THEN 'data' ELSE 'malformed' END AS kind
FROM sense_fields""",
    "senses": """SELECT line_id, f[1] AS synset_id, p0 AS pos_score, p1 AS neg_score, f[4] AS terms
FROM sense_kinds WHERE kind = 'data'""",
    "sense_terms": """SELECT line_id, trim(regexp_replace(frag, '[0-9]', '', 'g'), ' ') AS term, net
FROM (SELECT line_id, pos_score - neg_score AS net, unnest(string_split(terms, '#')) AS frag FROM senses)
WHERE length(frag) > 2""",
    "term_means": "SELECT term, avg(net) AS mean_net, count(*) AS n_senses FROM sense_terms GROUP BY term",
    "term_levels": """SELECT term, mean_net, level, level <> 0 AND length(term) > 1 AS kept FROM (SELECT term, mean_net,
  CASE WHEN isnan(mean_net) THEN 0.0 WHEN mean_net >= 0.5 THEN 1.0 WHEN mean_net > 0 THEN 0.5
       WHEN mean_net <= -0.5 THEN -1.0 WHEN mean_net < 0 THEN -0.5 ELSE 0.0 END AS level FROM term_means)""",
    "lexicon": "SELECT term, level AS score FROM term_levels WHERE kept",
    "supplied": "SELECT term, score FROM lexicon_terms WHERE term <> '' AND score IS NOT NULL AND NOT isnan(score)",
    "term_scores": "SELECT a.post_id, a.idx, a.term, l.score FROM adjectives a JOIN lexicon l ON a.term = l.term",
    "polarity": "SELECT post_id, sum(score) AS polarity, count(*) AS n_terms FROM term_scores GROUP BY post_id",
    "scored": "SELECT p.post_id, p.date_label, p.content, s.polarity FROM posts p JOIN polarity s USING (post_id)",
    "place_keys": f"SELECT *, lower(regexp_replace(name, {_EDGE}, '', 'g')) AS place_key FROM places",
    "place_names": "SELECT place_key, min(name) AS place_name FROM place_keys GROUP BY place_key",
    "post_places": f"""SELECT p.post_id, n.place_name AS place FROM posts p
JOIN place_names n ON lower(regexp_replace(p.place, {_EDGE}, '', 'g')) = n.place_key""",
    "matches_places": f"""SELECT p.post_id, k.* EXCLUDE (place_key) FROM posts p
JOIN place_keys k ON lower(regexp_replace(p.place, {_EDGE}, '', 'g')) = k.place_key""",
    "hashtags": "SELECT DISTINCT post_id, token AS topic FROM post_tokens WHERE starts_with(token, '#')",
    "req": f"""SELECT request_id, requested_at, session_id, query_text, max_posts,
  coalesce(regexp_extract_all(lower(query_text), {_TOK}), []::VARCHAR[]) AS tokens FROM search_requests""",
    "guard": """SELECT request_id, requested_at, session_id, query_text, tokens,
  coalesce(query_text IS NOT NULL AND length(query_text) >= 3 AND len(tokens) > 0, false) AS query_ok,
  CAST(coalesce(max_posts, 100) AS INTEGER) AS page,
  array_to_string(list_sort(list_distinct(tokens)), ' ') AS query FROM req""",
    "post_sets": f"""SELECT post_id, created_at, list_distinct(regexp_extract_all(lower(content), {_TOK})) AS toks
FROM originals""",
    "all_hits": """SELECT g.request_id, p.post_id, p.created_at,
  row_number() OVER (PARTITION BY g.request_id ORDER BY p.created_at DESC, p.post_id DESC) AS rank, g.page
FROM guard g JOIN post_sets p ON list_has_all(p.toks, g.tokens) AND p.created_at <= g.requested_at
WHERE g.query_ok""",
    "hits": "SELECT request_id, CAST(rank AS INTEGER) AS rank, post_id, created_at FROM all_hits WHERE rank <= page",
}


def _with(*names: str) -> str:
    """A WITH clause defining every shared view (DuckDB only evaluates the ones a query uses)."""
    return "WITH " + ",\n".join(f"{n} AS ({_CTES[n]})" for n in _CTES) + "\n"


BASE = _with()

_summary_per_request = """SELECT g.request_id, g.query_ok,
  CASE WHEN g.query_ok THEN coalesce(s.n_hits, 0) ELSE 0 END AS n_hits,
  CASE WHEN g.query_ok THEN coalesce(s.n_scored, 0) ELSE 0 END AS n_scored,
  CASE WHEN g.query_ok THEN coalesce(s.excited, 0) / nullif(coalesce(s.excited + s.happy + s.upset + s.angry, 0), 0) ELSE 0 END AS excited,
  CASE WHEN g.query_ok THEN coalesce(s.happy, 0) / nullif(coalesce(s.excited + s.happy + s.upset + s.angry, 0), 0) ELSE 0 END AS happy,
  CASE WHEN g.query_ok THEN coalesce(s.upset, 0) / nullif(coalesce(s.excited + s.happy + s.upset + s.angry, 0), 0) ELSE 0 END AS upset,
  CASE WHEN g.query_ok THEN coalesce(s.angry, 0) / nullif(coalesce(s.excited + s.happy + s.upset + s.angry, 0), 0) ELSE 0 END AS angry,
  CASE WHEN g.query_ok THEN 100 * coalesce(s.excited + s.happy, 0) / nullif(coalesce(s.excited + s.happy + s.upset + s.angry, 0), 0) ELSE 0 END
    AS positive_percent
FROM guard g LEFT JOIN ({inner}) s USING (request_id)"""

POSTS_INGEST = BASE + "SELECT * FROM posts"
ORIGINAL_POSTS = BASE + "SELECT post_id, created_at, content FROM originals"
DATE_LABELS = BASE + "SELECT post_id, date_label FROM posts"
DUPLICATE_POSTS = BASE + """SELECT post_id, count(*) AS copies, count(*) - count(DISTINCT (post_id, created_at, ingested_at,
  author_id, author_handle, content, lang, is_repost, repost_of, place)) AS exact_copies,
  min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM post_feed GROUP BY post_id HAVING count(*) > 1"""
POST_TOKENS = BASE + "SELECT post_id, idx, token FROM post_tokens"
TAGGED_TEXT_TOKENS = BASE + """SELECT line_id, CAST(i - 1 AS BIGINT) AS idx,
  CASE WHEN contains(ps[i], '_') THEN regexp_extract(ps[i], '^(.*)_([^_]*)$', 1) ELSE ps[i] END AS word,
  CASE WHEN contains(ps[i], '_') THEN regexp_extract(ps[i], '^(.*)_([^_]*)$', 2) END AS tag
FROM (SELECT line_id, ps, unnest(generate_series(1, len(ps))) AS i FROM pieces WHERE len(ps) > 0)"""
TAG_MODEL_FIT = BASE + "SELECT * FROM tag_model"
POS_TAG_POSTS = BASE + "SELECT * FROM tagged"
TAG_DISTRIBUTION = BASE + """SELECT source, tag, n, n / sum(n) OVER (PARTITION BY source) AS share FROM (
  SELECT 'corpus' AS source, tag, count(*) AS n FROM train_tokens GROUP BY tag
  UNION ALL SELECT 'posts', tag, count(*) FROM tagged GROUP BY tag)"""
SENSE_LINES_PARSE = BASE + """SELECT line_id, kind,
  CASE WHEN kind = 'data' THEN f[1] END AS synset_id, CASE WHEN kind = 'data' THEN p0 END AS pos_score,
  CASE WHEN kind = 'data' THEN p1 END AS neg_score, CASE WHEN kind = 'data' THEN f[4] END AS terms FROM sense_kinds"""
SENSE_LINES_QUARANTINE = BASE + """SELECT line_id, CASE WHEN len(f) < 4 THEN 'missing_field' ELSE 'bad_score' END AS reason, line
FROM sense_kinds WHERE kind = 'malformed'"""
SENSE_TERMS = BASE + "SELECT * FROM sense_terms"
TERM_MEANS = BASE + "SELECT * FROM term_means"
TERM_LEVELS = BASE + "SELECT * FROM term_levels"
LEXICON_BUILD = BASE + "SELECT * FROM lexicon"
LEXICON_EXPORT = BASE + "SELECT CAST(row_number() OVER (ORDER BY term) AS BIGINT) AS line_no, term, score FROM lexicon"
LEXICON_PROFILE = BASE + """SELECT score, contains(term, '_') AS is_phrase, count(*) AS n_terms,
  CAST(min(length(term)) AS INTEGER) AS min_len, CAST(max(length(term)) AS INTEGER) AS max_len FROM lexicon GROUP BY ALL"""
AMBIGUOUS_TERMS = BASE + """SELECT term, count(*) FILTER (WHERE net > 0) AS n_pos, count(*) FILTER (WHERE net < 0) AS n_neg,
  count(*) FILTER (WHERE net = 0) AS n_neutral, avg(net) AS mean_net FROM sense_terms GROUP BY term
HAVING count(*) FILTER (WHERE net > 0) >= 1 AND count(*) FILTER (WHERE net < 0) >= 1"""
SENSE_DUPLICATES = BASE + """SELECT synset_id, count(*) AS n_lines, count(DISTINCT (pos_score, neg_score, terms)) AS n_variants,
  CASE WHEN count(DISTINCT (pos_score, neg_score, terms)) = 1 THEN 'repeated' ELSE 'conflicting' END AS status
FROM senses GROUP BY synset_id HAVING count(*) > 1"""
LEXICON_LOAD = BASE + "SELECT * FROM supplied"
LEXICON_LOAD_QUARANTINE = BASE + """SELECT term, score, reason FROM (
  SELECT t.term, t.score, r.n,
    [CASE WHEN t.term = '' THEN 'empty_term' END,
     CASE WHEN t.score IS NULL OR isnan(t.score) THEN 'no_score' END,
     CASE WHEN isfinite(t.score) AND t.score NOT IN (-1, -0.5, 0.5, 1) THEN 'odd_score' END,
     CASE WHEN t.term <> trim(t.term, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) THEN 'padded' END,
     CASE WHEN t.term <> lower(t.term) THEN 'upper_case' END,
     CASE WHEN r.n > 1 THEN 'repeated' END] AS reasons
  FROM lexicon_terms t JOIN (SELECT term, count(*) AS n FROM lexicon_terms GROUP BY term) r USING (term)),
  unnest(reasons) AS u(reason) WHERE reason IS NOT NULL"""
LEXICON_DIFF = BASE + """SELECT coalesce(b.term, s.term) AS term,
  CASE WHEN s.term IS NULL THEN 'only_built' WHEN b.term IS NULL THEN 'only_supplied' ELSE 'changed' END AS status,
  b.score AS built_score, s.supplied_score, coalesce(s.supplied_rows, 0) AS supplied_rows
FROM lexicon b FULL JOIN (SELECT term, sum(score) AS supplied_score, count(*) AS supplied_rows FROM supplied GROUP BY term) s
  ON b.term = s.term
WHERE b.term IS NULL OR s.term IS NULL OR b.score IS DISTINCT FROM s.supplied_score"""
ADJECTIVE_TERMS = BASE + "SELECT * FROM adjectives"
TERM_SCORES = BASE + "SELECT * FROM term_scores"
POST_POLARITY = BASE + "SELECT * FROM polarity"
SCORE_POSTS = BASE + "SELECT * FROM scored"
SCORE_PRETAGGED_LINES = BASE + f"""SELECT line_id, sum(l.score) AS polarity FROM (
  SELECT line_id, translate(left(piece, length(piece) - 3), {_PUNCT}, '') AS term
  FROM (SELECT line_id, unnest(list_filter(regexp_split_to_array(lower(tagged_text), {_RUN}), lambda x: x <> '')) AS piece
        FROM lines) WHERE ends_with(piece, '_jj')) t JOIN lexicon l USING (term) GROUP BY line_id"""
POST_MOODS = BASE + f"SELECT post_id, polarity, {mood_sql('polarity')} AS mood FROM scored"
MOOD_MASS = BASE + f"SELECT {MASSES}, count(*) AS n_posts FROM scored"
MOOD_SHARES = BASE + f"""SELECT {SHARES}, 100 * (excited + happy) / {_TOTAL} AS positive_percent
FROM (SELECT {MASSES} FROM scored)"""
POLARITY_TOTALS = BASE + """SELECT coalesce(sum(polarity) FILTER (WHERE polarity > 0), 0.0) AS positive,
  coalesce(sum(-polarity) FILTER (WHERE polarity < 0), 0.0) AS negative FROM scored"""
POLARITY_HISTOGRAM = BASE + f"SELECT polarity, count(*) AS n_posts, {mood_sql('polarity')} AS mood FROM scored GROUP BY polarity"
LEXICON_COMPARISON_SCORES = BASE + f"""SELECT coalesce(b.post_id, s.post_id) AS post_id, b.polarity AS polarity_built,
  s.polarity AS polarity_supplied, {mood_sql('b.polarity')} AS mood_built, {mood_sql('s.polarity')} AS mood_supplied,
  coalesce({mood_sql('b.polarity')} = {mood_sql('s.polarity')}, false) AS same_mood
FROM polarity b FULL JOIN (SELECT a.post_id, sum(l.score) AS polarity FROM adjectives a JOIN supplied l USING (term)
  GROUP BY a.post_id) s ON b.post_id = s.post_id"""
PLACE_LOOKUP = BASE + "SELECT post_id, place_id, name, country_code FROM matches_places"
PLACE_NAME_AUDIT = BASE + f"""SELECT place, CASE WHEN n_rows = 0 THEN 'unmatched' ELSE 'ambiguous' END AS status, n_posts, n_rows
FROM (SELECT p.place, count(DISTINCT p.post_id) AS n_posts,
  (SELECT count(*) FROM place_keys k WHERE k.place_key = lower(regexp_replace(p.place, {_EDGE}, '', 'g'))) AS n_rows
  FROM posts p WHERE p.place IS NOT NULL GROUP BY p.place) WHERE n_rows <> 1"""
_TOP = """SELECT place, topic, n_posts, CAST(rank AS INTEGER) AS rank FROM (SELECT place, topic, n_posts,
  row_number() OVER (PARTITION BY place ORDER BY n_posts DESC, topic) AS rank FROM (
  SELECT place, topic, count(DISTINCT post_id) AS n_posts FROM ({src}) GROUP BY place, topic)) WHERE rank <= 10"""
TRENDING_TOPICS = BASE + _TOP.format(src="SELECT pp.place, h.topic, h.post_id FROM post_places pp JOIN hashtags h USING (post_id)")
TRENDING_TOPICS_DAILY = BASE + """SELECT day, place, topic, n_posts, CAST(rank AS INTEGER) AS rank FROM (
  SELECT day, place, topic, n_posts, row_number() OVER (PARTITION BY day, place ORDER BY n_posts DESC, topic) AS rank
  FROM (SELECT CAST(p.created_at AT TIME ZONE 'UTC' AS DATE) AS day, pp.place, h.topic, count(DISTINCT h.post_id) AS n_posts
        FROM posts p JOIN post_places pp USING (post_id) JOIN hashtags h USING (post_id) GROUP BY ALL))
WHERE rank <= 10"""
TRENDING_ADJECTIVES = BASE + _TOP.format(
    src="SELECT pp.place, a.term AS topic, a.post_id FROM post_places pp JOIN adjectives a USING (post_id) WHERE a.term <> ''"
)
TRENDING_TOPICS_WITH_MOOD = BASE + f"""SELECT t.place, t.rank, t.topic, t.n_posts, coalesce(m.n_scored, 0) AS n_scored,
  m.positive_percent FROM ({_TOP.format(src="SELECT pp.place, h.topic, h.post_id FROM post_places pp JOIN hashtags h USING (post_id)")}) t
LEFT JOIN (SELECT place, topic, n_scored, 100 * (excited + happy) / {_TOTAL} AS positive_percent FROM (
  SELECT place, topic, count(*) AS n_scored, {MASSES} FROM (SELECT DISTINCT pp.place, h.topic, h.post_id, s.polarity
    FROM post_places pp JOIN hashtags h USING (post_id) JOIN polarity s USING (post_id)) GROUP BY place, topic)
  ) m USING (place, topic)"""
COUNTRY_MOOD_ROLLUP = BASE + f"""SELECT c.country_id AS place_id, k.name, count(*) AS n_posts,
  {_mass('polarity', 'excited')} AS excited_mass, {_mass('polarity', 'happy')} AS happy_mass,
  {_mass('polarity', 'upset')} AS upset_mass, {_mass('polarity', 'angry')} AS angry_mass
FROM (SELECT DISTINCT post_id, CASE WHEN place_type = 'town' THEN parent_id ELSE place_id END AS country_id
      FROM matches_places) c JOIN polarity s USING (post_id) LEFT JOIN places k ON k.place_id = c.country_id
WHERE c.country_id IS NOT NULL GROUP BY c.country_id, k.name"""
DAILY_MOOD_BY_PLACE = BASE + """SELECT day, place, n_posts, excited AS excited_mass, happy AS happy_mass,
  upset AS upset_mass, angry AS angry_mass, """ + SHARES + f""" FROM (
  SELECT CAST(o.created_at AT TIME ZONE 'UTC' AS DATE) AS day, pp.place, count(*) AS n_posts, {MASSES}
  FROM originals o JOIN polarity s USING (post_id) JOIN post_places pp USING (post_id) GROUP BY ALL)"""
HOURLY_POLARITY_SERIES = BASE + """SELECT date_trunc('hour', p.created_at AT TIME ZONE 'UTC') AS hour, count(*) AS n_posts,
  count(s.polarity) AS n_scored, avg(s.polarity) AS mean_polarity,
  coalesce(sum(s.polarity) FILTER (WHERE s.polarity > 0), 0.0) AS positive,
  coalesce(sum(-s.polarity) FILTER (WHERE s.polarity < 0), 0.0) AS negative
FROM posts p LEFT JOIN polarity s USING (post_id) GROUP BY ALL"""
HASHTAG_SENTIMENT = BASE + f"""SELECT hashtag, n_posts, n_scored, mean_polarity, 100 * (excited + happy) / {_TOTAL} AS positive_percent
FROM (SELECT h.topic AS hashtag, count(*) AS n_posts, count(s.polarity) AS n_scored, avg(s.polarity) AS mean_polarity,
  {MASSES} FROM hashtags h LEFT JOIN polarity s USING (post_id) GROUP BY h.topic)"""
MENTION_SENTIMENT = BASE + f"""SELECT m.token AS mention, count(*) AS n_posts, count(s.polarity) AS n_scored,
  coalesce(sum(s.polarity), 0.0) AS polarity_sum, count(*) FILTER (WHERE {mood_sql('s.polarity')} = 'angry') AS n_angry
FROM (SELECT DISTINCT post_id, token FROM post_tokens WHERE starts_with(token, '@')) m LEFT JOIN polarity s USING (post_id)
GROUP BY m.token"""
AUTHOR_SENTIMENT = BASE + f"""SELECT p.author_id, arg_max(p.author_handle, (p.created_at, p.post_id)) AS handle,
  count(*) AS n_posts, count(s.polarity) AS n_scored, coalesce(sum(s.polarity), 0.0) AS polarity_sum,
  count(*) FILTER (WHERE {mood_sql('s.polarity')} = 'excited') AS n_excited,
  count(*) FILTER (WHERE {mood_sql('s.polarity')} = 'happy') AS n_happy,
  count(*) FILTER (WHERE {mood_sql('s.polarity')} = 'upset') AS n_upset,
  count(*) FILTER (WHERE {mood_sql('s.polarity')} = 'angry') AS n_angry
FROM posts p LEFT JOIN polarity s USING (post_id) GROUP BY p.author_id"""
TOP_POSTS_DAILY = BASE + """SELECT day, side, CAST(rank AS INTEGER) AS rank, post_id, polarity, content FROM (
  SELECT day, side, post_id, polarity, content, row_number() OVER (PARTITION BY day, side
    ORDER BY CASE WHEN side = 'positive' THEN -polarity ELSE polarity END, post_id) AS rank FROM (
    SELECT CAST(o.created_at AT TIME ZONE 'UTC' AS DATE) AS day, CASE WHEN s.polarity > 0 THEN 'positive' ELSE 'negative' END AS side,
      o.post_id, s.polarity, o.content FROM originals o JOIN polarity s USING (post_id) WHERE s.polarity <> 0))
WHERE rank <= 10"""
TERM_CONTRIBUTIONS = BASE + """SELECT term, max(score) AS score, count(*) AS occurrences, count(DISTINCT post_id) AS n_posts,
  max(score) * count(*) AS contribution FROM term_scores GROUP BY term"""
UNMATCHED_ADJECTIVES = BASE + """SELECT term, count(*) AS occurrences, count(DISTINCT post_id) AS n_posts FROM adjectives
WHERE term <> '' AND term NOT IN (SELECT term FROM lexicon) GROUP BY term"""
LEXICON_COVERAGE_DAILY = BASE + """SELECT day, n_posts, n_with_adjective, n_scored, n_scored / nullif(n_with_adjective, 0) AS coverage
FROM (SELECT CAST(p.created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_posts,
  count(*) FILTER (WHERE p.post_id IN (SELECT post_id FROM adjectives)) AS n_with_adjective, count(s.polarity) AS n_scored
  FROM posts p LEFT JOIN polarity s USING (post_id) GROUP BY ALL)"""
MOOD_BY_LANG = BASE + f"""SELECT lang, n_scored, {SHARES} FROM (
  SELECT p.lang, count(*) AS n_scored, {MASSES} FROM posts p JOIN polarity s USING (post_id) GROUP BY p.lang)"""
REPOST_AMPLIFICATION = BASE + """SELECT r.post_id, r.n_reposts, r.first_repost_at, p.post_id IS NOT NULL AS in_feed, s.polarity
FROM (SELECT repost_of AS post_id, count(DISTINCT post_id) AS n_reposts, min(created_at) AS first_repost_at FROM posts
      WHERE repost_of IS NOT NULL GROUP BY repost_of) r
LEFT JOIN posts p USING (post_id) LEFT JOIN polarity s ON s.post_id = r.post_id"""
FEED_QUALITY_REPORT = BASE + f"""SELECT CAST(f.created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
  count(DISTINCT post_id) AS posts, count(*) - count(DISTINCT post_id) AS redelivered,
  count(DISTINCT post_id) FILTER (WHERE epoch_us(p.ingested_at) - epoch_us(p.created_at) > 3600000000) AS late,
  count(DISTINCT post_id) FILTER (WHERE p.content IS NULL OR regexp_matches(p.content, {_BLANK})) AS no_text,
  count(DISTINCT post_id) FILTER (WHERE p.is_repost IS NULL) AS no_flag,
  count(DISTINCT post_id) FILTER (WHERE p.place IS NOT NULL AND post_id NOT IN (SELECT post_id FROM matches_places))
    AS unmatched_place
FROM post_feed f JOIN posts p USING (post_id) GROUP BY ALL"""
QUERY_GUARD = BASE + "SELECT request_id, query_ok, tokens, page FROM guard"
POSTS_SEARCH = BASE + """SELECT request_id, rank, post_id, created_at,
  strftime(created_at AT TIME ZONE 'UTC', '%b-%-d') AS date_label FROM hits"""
SENTIMENT_REPORT = BASE + _summary_per_request.format(
    inner=f"""SELECT h.request_id, count(*) AS n_hits, count(s.polarity) AS n_scored, {MASSES}
FROM hits h LEFT JOIN polarity s USING (post_id) GROUP BY h.request_id"""
)
KEYWORD_REPORT_UNCAPPED = BASE + _summary_per_request.format(
    inner=f"""SELECT h.request_id, count(*) AS n_hits, count(s.polarity) AS n_scored, {MASSES}
FROM all_hits h LEFT JOIN polarity s USING (post_id) GROUP BY h.request_id"""
)
REPORT_DETAIL_ROWS = BASE + f"""SELECT h.request_id, h.rank, h.post_id, s.date_label, s.content, s.polarity,
  {mood_sql('s.polarity')} AS mood FROM hits h JOIN scored s USING (post_id)"""
SCORE_POSTS_EXCLUDING = BASE + f"""SELECT h.request_id, h.post_id, sum(t.score) AS polarity
FROM hits h JOIN term_scores t USING (post_id) JOIN guard g ON g.request_id = h.request_id
WHERE NOT list_contains(list_filter(regexp_split_to_array(lower(g.query_text), {_RUN}), lambda x: x <> ''), t.term)
GROUP BY h.request_id, h.post_id"""
KEYWORD_MOOD_DAILY = BASE + f"""SELECT query, day, n_scored, {SHARES} FROM (
  SELECT q.query, CAST(p.created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_scored, {MASSES}
  FROM (SELECT DISTINCT query, list_distinct(tokens) AS tokens FROM guard WHERE query_ok) q
  JOIN post_sets p ON list_has_all(p.toks, q.tokens) JOIN polarity s ON s.post_id = p.post_id GROUP BY ALL)"""
SEARCH_REQUEST_STATS = BASE + """SELECT t.day, t.n_requests, t.n_rejected, t.n_sessions, q.query AS top_query, q.n AS top_query_n
FROM (SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_requests,
  count(*) FILTER (WHERE NOT query_ok) AS n_rejected, count(DISTINCT session_id) AS n_sessions FROM guard GROUP BY ALL) t
LEFT JOIN (SELECT day, query, n FROM (SELECT day, query, n, row_number() OVER (PARTITION BY day ORDER BY n DESC, query) AS r
  FROM (SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, query, count(*) AS n FROM guard WHERE query_ok
        GROUP BY ALL)) WHERE r = 1) q USING (day)"""
TAGGED_LINES_QUARANTINE = BASE + """SELECT line_id, idx, token, reason FROM (
  SELECT line_id, CAST(i - 1 AS BIGINT) AS idx, ps[i] AS token,
    CASE WHEN NOT contains(ps[i], '_') OR regexp_extract(ps[i], '^(.*)_([^_]*)$', 2) = '' THEN 'no_tag'
         WHEN regexp_extract(ps[i], '^(.*)_([^_]*)$', 1) = '' THEN 'empty_word'
         WHEN regexp_matches(regexp_extract(ps[i], '^(.*)_([^_]*)$', 2), '\\p{Ll}') THEN 'lower_tag' END AS reason
  FROM (SELECT line_id, ps, unnest(generate_series(1, len(ps))) AS i FROM pieces WHERE len(ps) > 0))
WHERE reason IS NOT NULL
UNION ALL SELECT line_id, NULL, NULL, 'empty_line' FROM pieces WHERE ps IS NULL OR len(ps) = 0"""
_SPLIT_MODEL = {
    "train_part": "SELECT * FROM train_tokens WHERE line_id % 2 = 0",
    "part_counts": _CTES["model_counts"].replace("FROM train_tokens", "FROM train_part"),
    "part_model": _CTES["tag_model"].replace("FROM model_counts", "FROM part_counts"),
}
TAGGER_ACCURACY = BASE.rstrip("\n") + ",\n" + ",\n".join(f"{n} AS ({q})" for n, q in _SPLIT_MODEL.items()) + """
SELECT s.subset, coalesce(n_tokens, 0) AS n_tokens, coalesce(n_correct, 0) AS n_correct,
  n_correct / nullif(n_tokens, 0) AS accuracy
FROM (VALUES ('all'), ('known'), ('unknown')) s(subset) LEFT JOIN (
  SELECT subset, count(*) AS n_tokens, count(*) FILTER (WHERE predicted = tag) AS n_correct FROM (
    SELECT t.tag, coalesce(m1.tag, m2.tag, m3.tag, m4.tag, m5.tag, 'NN') AS predicted,
      unnest(['all', CASE WHEN t.word IN (SELECT word FROM train_part) THEN 'known' ELSE 'unknown' END]) AS subset
    FROM train_tokens t
    LEFT JOIN part_model m1 ON m1.level = 'prev_word' AND m1.key = t.prev || ' ' || t.word
    LEFT JOIN part_model m2 ON m2.level = 'word_next' AND m2.key = t.word || ' ' || t.next
    LEFT JOIN part_model m3 ON m3.level = 'word' AND m3.key = t.word
    LEFT JOIN part_model m4 ON m4.level = 'suffix3' AND m4.key = right(t.word, 3)
    LEFT JOIN part_model m5 ON m5.level = 'suffix2' AND m5.key = right(t.word, 2)
    WHERE t.line_id % 2 = 1)
  GROUP BY subset) c USING (subset)"""
_PERCENT = f"100 * (excited + happy) / {_TOTAL}"
_WEEK = "CAST(date_trunc('week', p.created_at AT TIME ZONE 'UTC') AS DATE)"
REPOST_CASCADES = BASE.replace("WITH", "WITH RECURSIVE", 1) + """, walk AS (
  SELECT post_id, repost_of AS up, [post_id] AS seen, 1 AS steps FROM posts WHERE repost_of IS NOT NULL
  UNION ALL SELECT w.post_id, p.repost_of, list_append(w.seen, w.up), w.steps + 1 FROM walk w JOIN posts p ON p.post_id = w.up
  WHERE p.repost_of IS NOT NULL AND NOT list_contains(w.seen, w.up)),
ends AS (SELECT * FROM walk w WHERE up NOT IN (SELECT post_id FROM posts WHERE repost_of IS NOT NULL))
SELECT e.up AS post_id, count(*) AS n_reposts, count(*) FILTER (WHERE steps = 1) AS n_direct, max(steps) AS depth,
  count(DISTINCT r.author_id) AS n_authors, max(r.created_at) AS last_repost_at,
  e.up IN (SELECT post_id FROM posts) AS in_feed, any_value(s.polarity) AS polarity
FROM ends e JOIN posts r ON r.post_id = e.post_id LEFT JOIN polarity s ON s.post_id = e.up GROUP BY e.up"""
PHRASE_MATCHES = BASE + """SELECT t.post_id, CAST(t.i - 1 AS BIGINT) AS idx, p.term, p.score FROM tok_idx t
JOIN (SELECT term, score, string_split(term, '_') AS words FROM lexicon WHERE contains(term, '_')) p
  ON t.toks[t.i] = p.words[1] AND t.toks[t.i : t.i + len(p.words) - 1] = p.words
WHERE NOT list_contains(p.words, '')"""
COPIED_TEXTS = BASE + """SELECT text, n_tokens, count(*) AS n_posts, count(DISTINCT author_id) AS n_authors,
  arg_min(post_id, (created_at, post_id)) AS first_post_id, min(created_at) AS first_at, max(created_at) AS last_at,
  coalesce(sum(abs(polarity)), 0.0) AS mass
FROM (SELECT o.post_id, o.author_id, o.created_at, len(kept) AS n_tokens, array_to_string(kept, ' ') AS text
  FROM originals o JOIN (SELECT post_id, list_filter(toks, lambda x: NOT (starts_with(x, '@') OR starts_with(x, 'http://')
    OR starts_with(x, 'https://'))) AS kept FROM tok_arrays) k USING (post_id) WHERE len(kept) > 0)
LEFT JOIN polarity USING (post_id) GROUP BY text, n_tokens HAVING count(DISTINCT author_id) > 1"""
LEXICON_TERM_USAGE_DRIFT = BASE + f"""SELECT term, week, occurrences, n_posts, share, share - lag(share) OVER (PARTITION BY term ORDER BY week) AS change
FROM (SELECT g.term, g.week, count(u.post_id) AS occurrences, count(DISTINCT u.post_id) AS n_posts,
  count(u.post_id) / nullif(sum(count(u.post_id)) OVER (PARTITION BY g.week), 0) AS share
  FROM (SELECT term, week FROM (SELECT DISTINCT term FROM term_scores), (SELECT DISTINCT {_WEEK} AS week FROM posts p)) g
  LEFT JOIN (SELECT t.term, t.post_id, {_WEEK} AS week FROM term_scores t JOIN posts p USING (post_id)) u USING (term, week)
  GROUP BY g.term, g.week)"""
AUTHOR_MOOD_DRIFT = BASE + f"""SELECT *, last_value(positive_percent IGNORE NULLS) OVER (PARTITION BY author_id ORDER BY week
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_percent
FROM (SELECT author_id, week, n_scored, {SHARES}, {_PERCENT} AS positive_percent FROM (
  SELECT p.author_id, {_WEEK} AS week, count(*) AS n_scored, {MASSES} FROM posts p JOIN polarity USING (post_id) GROUP BY ALL))"""
LEXICON_EXPANSION = BASE + """SELECT term, n_posts, mean_polarity, CASE WHEN mean_polarity >= 0.5 THEN 1.0 WHEN mean_polarity > 0 THEN 0.5
  WHEN mean_polarity <= -0.5 THEN -1.0 WHEN mean_polarity < 0 THEN -0.5 ELSE 0.0 END AS suggested_score
FROM (SELECT term, count(*) AS n_posts, avg(polarity) AS mean_polarity FROM (SELECT DISTINCT term, post_id FROM adjectives)
  JOIN originals USING (post_id) JOIN polarity USING (post_id)
  WHERE term <> '' AND term NOT IN (SELECT term FROM lexicon) GROUP BY term)"""
PLACE_KEYWORD_REPORT = BASE + f"""SELECT request_id, place, n_hits, n_scored, {SHARES}, {_PERCENT} AS positive_percent FROM (
  SELECT h.request_id, n.name AS place, count(*) AS n_hits, count(polarity) AS n_scored, {MASSES}
  FROM all_hits h JOIN posts p USING (post_id) LEFT JOIN polarity s USING (post_id)
  LEFT JOIN (SELECT DISTINCT place_key, name FROM place_keys) n ON lower(regexp_replace(p.place, {_EDGE}, '', 'g')) = n.place_key
  GROUP BY h.request_id, n.name)"""
KEYWORD_MOOD_ALERTS = BASE + f""", days AS (SELECT query, day, n_scored, excited + happy AS good, excited + happy + upset + angry AS mass FROM (
  SELECT q.query, CAST(p.created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_scored, {MASSES}
  FROM (SELECT DISTINCT query, list_distinct(tokens) AS tokens FROM guard WHERE query_ok) q
  JOIN post_sets p ON list_has_all(p.toks, q.tokens) JOIN polarity s ON s.post_id = p.post_id GROUP BY ALL))
SELECT *, positive_percent - usual_percent AS change FROM (
  SELECT d.query, d.day, d.n_scored, CAST(sum(b.n_scored) AS BIGINT) AS n_before,
    100 * d.good / nullif(d.mass, 0) AS positive_percent, 100 * sum(b.good) / nullif(sum(b.mass), 0) AS usual_percent
  FROM days d JOIN days b ON b.query = d.query AND b.day BETWEEN d.day - 7 AND d.day - 1
  GROUP BY d.query, d.day, d.n_scored, d.good, d.mass)
WHERE n_scored >= 10 AND n_before >= 10 AND abs(positive_percent - usual_percent) >= 20 - 0.000001"""
SEARCH_INDEX = BASE + """SELECT token, batch, block, list(post_id ORDER BY post_id) AS post_ids FROM (
  SELECT token, batch, post_id, CAST((row_number() OVER (PARTITION BY token, batch ORDER BY post_id) - 1) // 10000 AS INTEGER) AS block
  FROM (SELECT DISTINCT t.token, o.post_id, CAST(o.ingested_at AT TIME ZONE 'UTC' AS DATE) AS batch FROM post_tokens t JOIN originals o USING (post_id)))
GROUP BY token, batch, block"""
POSTS_SEARCH_INDEXED = POSTS_SEARCH
SCORING_ACCURACY = BASE + f""", compared AS ({LEXICON_COMPARISON_SCORES}),
votes AS (SELECT post_id, lower(regexp_replace(label, {_EDGE}, '', 'g')) AS vote FROM (SELECT *, row_number() OVER (
  PARTITION BY post_id, annotator ORDER BY labelled_at DESC, label_id DESC) AS rn FROM post_labels) WHERE rn = 1),
ranked AS (SELECT post_id, vote, rank() OVER (PARTITION BY post_id ORDER BY count(*) DESC) AS place FROM votes
  WHERE vote IN ('positive', 'neutral', 'negative') GROUP BY post_id, vote),
truths AS (SELECT post_id, min(vote) AS truth FROM ranked WHERE place = 1 AND post_id IN (SELECT post_id FROM posts)
  GROUP BY post_id HAVING count(*) = 1),
readings AS (SELECT x.lexicon, t.truth, CASE sign(if(x.lexicon = 'built', polarity_built, polarity_supplied)) WHEN 1 THEN 'positive'
  WHEN -1 THEN 'negative' ELSE 'neutral' END AS read FROM truths t LEFT JOIN compared USING (post_id), (VALUES ('built'), ('supplied')) x(lexicon))
SELECT x.lexicon, v.truth, count(r.truth) FILTER (r.truth = v.truth) AS n_posts,
  count(*) FILTER (r.truth = v.truth AND read = 'positive') AS n_positive, count(*) FILTER (r.truth = v.truth AND read = 'neutral') AS n_neutral,
  count(*) FILTER (r.truth = v.truth AND read = 'negative') AS n_negative,
  count(*) FILTER (r.truth = v.truth AND read = v.truth) / nullif(count(*) FILTER (r.truth = v.truth), 0) AS recall,
  count(*) FILTER (r.truth = v.truth AND read = v.truth) / nullif(count(*) FILTER (read = v.truth), 0) AS precision
FROM (VALUES ('built'), ('supplied')) x(lexicon) CROSS JOIN (VALUES ('positive'), ('neutral'), ('negative')) v(truth)
LEFT JOIN readings r ON r.lexicon = x.lexicon GROUP BY x.lexicon, v.truth"""
SEARCH_SUGGESTIONS = BASE + """, known AS (SELECT token, count(DISTINCT post_id) AS n_posts FROM post_tokens
  WHERE post_id IN (SELECT post_id FROM originals) GROUP BY token),
missing AS (SELECT word, count(DISTINCT request_id) AS n_requests FROM (SELECT request_id, unnest(tokens) AS word FROM guard WHERE query_ok)
  WHERE word NOT IN (SELECT token FROM known) GROUP BY word),
close AS (SELECT word, token, n_posts FROM missing JOIN known ON abs(length(word) - length(token)) <= 1
  AND len(list_filter(generate_series(0, length(word)), lambda i: left(word, i) = left(token, i) AND (
    (length(word) = length(token) AND substr(word, i + 2) = substr(token, i + 2))
    OR (length(word) < length(token) AND substr(word, i + 1) = substr(token, i + 2))
    OR (length(word) > length(token) AND substr(word, i + 2) = substr(token, i + 1))))) > 0)
SELECT word, any_value(n_requests) AS n_requests, count(token) AS n_candidates,
  first(token ORDER BY n_posts DESC, token) AS suggestion, coalesce(max(n_posts), 0) AS n_posts
FROM missing LEFT JOIN close USING (word) GROUP BY word"""
