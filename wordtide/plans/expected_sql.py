"""Independent statements of what the jobs return, as DuckDB SQL over the same tables.

Each constant is a complete query over views named like the input tables (posts_raw,
stop_words, stored_baskets, watch_topics, export_lines). The tests run them in DuckDB and
compare with the Spark jobs. Mining is written as a recursive CTE that extends each frequent
set with a greater word of the same basket, so no size cap is needed.
"""

from __future__ import annotations

# ----------------------------------------------------------------- shared fragments


def _day_from_parts(y: str, m: str, d: str) -> str:
    return (
        f"CASE WHEN try_cast({y} AS INTEGER) IS NOT NULL AND try_cast({m} AS INTEGER) IS NOT NULL "
        f"AND try_cast({d} AS INTEGER) IS NOT NULL THEN try_cast(printf('%04d-%02d-%02d', "
        f"try_cast({y} AS INTEGER), try_cast({m} AS INTEGER), try_cast({d} AS INTEGER)) AS DATE) END"
    )


_P = "string_split(split_part(date, ' ', 1), '-')"
_P3 = f"split_part({_P}[3], 'T', 1)"
_POST_DAY = (
    f"CASE WHEN len({_P}) = 3 AND regexp_full_match({_P}[1], '[0-9]+') "
    f"AND regexp_full_match({_P}[2], '[0-9]+') AND regexp_full_match({_P}[3], '(?s)[0-9]+(T.*)?') "
    f"THEN {_day_from_parts(_P + '[1]', _P + '[2]', _P3)} END"
)
_B = "string_split(date, '-')"
_BASKET_DAY = (
    f"CASE WHEN len({_B}) = 3 AND regexp_full_match({_B}[1], '[0-9]+') "
    f"AND regexp_full_match({_B}[2], '[0-9]+') AND regexp_full_match({_B}[3], '[0-9]+') "
    f"THEN {_day_from_parts(_B + '[1]', _B + '[2]', _B + '[3]')} END"
)
# Lower-casing as Spark (and Python) do it: dotted capital I becomes 'i' plus a combining dot,
# and a capital sigma ending a word becomes the final form. DuckDB's lower() does neither.
_LOWER = (
    "lower(regexp_replace(replace(text, '\u0130', 'i\u0307'), "
    "'(\\p{L})\u03a3(\\P{L}|$)', '\\1\u03c2\\2', 'g'))"
)
_NORMALIZED = (
    f"replace(replace(replace(replace(replace(replace({_LOWER}, 'covid19', 'covid'), '/', ''), "
    "'t.co', 'tco'), '.', ' '), '@', ' '), '#', ' ')"
)
_TOKENS = (
    f"list_sort(list_distinct(list_filter(string_split({_NORMALIZED}, ' '), "
    r"lambda w: regexp_full_match(w, '[\p{L}\p{N}]+') AND NOT list_contains(sw, w))))"
)
_IN_PERIOD = "(year(day) = 2020 AND month(day) BETWEEN 7 AND 8)"

# Raw posts with day and tokens computed (all rows).
_POSTS_ANNOTATED = f"""
sw AS (SELECT list(word) AS sw FROM stop_words),
annotated AS (
  SELECT p.*, {_POST_DAY} AS day, {_TOKENS} AS tokens
  FROM posts_raw p, sw
)"""

# Cleaned baskets of raw posts.
_CLEANED = f"""{_POSTS_ANNOTATED},
cleaned AS (
  SELECT * FROM annotated
  WHERE text IS NOT NULL AND date IS NOT NULL AND day IS NOT NULL AND {_IN_PERIOD}
    AND len(tokens) > 0
)"""

# Stored baskets: distinct sorted words and the parsed day.
_BASKETS = f"""
baskets AS (
  SELECT row_index,
         list_sort(list_distinct(list_filter(string_split(tokens, ' '), lambda w: w <> ''))) AS words,
         {_BASKET_DAY} AS day
  FROM stored_baskets
)"""


def _mine(groups: str, thresholds: str, p: str = "") -> str:
    """CTEs mining ``groups(g, bid, words)`` against ``thresholds(g, min_count)`` into ``{p}sets``."""
    return f"""
{p}grp AS ({groups}),
{p}thr AS ({thresholds}),
{p}gw AS (SELECT g, bid, unnest(words) AS w FROM {p}grp),
{p}rec(g, bid, items, last) AS (
  SELECT gw.g, gw.bid, [gw.w], gw.w
  FROM {p}gw gw JOIN {p}thr thr ON thr.g = gw.g
  QUALIFY count(*) OVER (PARTITION BY gw.g, gw.w) >= any_value(thr.min_count) OVER (PARTITION BY gw.g)
  UNION ALL
  SELECT r.g, r.bid, list_append(r.items, gw.w), gw.w
  FROM {p}rec r JOIN {p}gw gw ON gw.g = r.g AND gw.bid = r.bid AND gw.w > r.last
       JOIN {p}thr thr ON thr.g = r.g
  QUALIFY count(*) OVER (PARTITION BY r.g, list_append(r.items, gw.w))
          >= any_value(thr.min_count) OVER (PARTITION BY r.g)
),
{p}sets AS (SELECT g, items, count(*)::BIGINT AS freq FROM {p}rec GROUP BY g, items)"""


_GLOBAL_SETS = f"""{_BASKETS},
n_all AS (SELECT count(*) AS n FROM baskets),
{_mine("SELECT 0 AS g, row_index AS bid, words FROM baskets",
       "SELECT 0 AS g, ceil(0.006::DOUBLE * n)::BIGINT AS min_count FROM n_all WHERE n > 0")}"""

_CALENDAR = f"""{_BASKETS},
dated AS (SELECT * FROM baskets WHERE day IS NOT NULL),
bounds AS (SELECT min(day) AS f, max(day) AS l FROM dated),
starts AS (
  SELECT unnest(generate_series(f, l - INTERVAL 2 DAY, INTERVAL 1 DAY))::DATE AS window_start
  FROM bounds WHERE f IS NOT NULL AND l - INTERVAL 2 DAY >= f
),
calendar AS (
  SELECT s.window_start, (s.window_start + INTERVAL 3 DAY)::DATE AS window_end,
         count(d.row_index)::BIGINT AS n_baskets,
         CASE WHEN count(d.row_index) > 0
              THEN ceil(0.004::DOUBLE * count(d.row_index))::BIGINT END AS min_count
  FROM starts s LEFT JOIN dated d
    ON d.day BETWEEN s.window_start AND s.window_start + INTERVAL 3 DAY
  GROUP BY s.window_start
)"""

_WINDOWED = f"""{_CALENDAR},
{_mine('''SELECT c.window_start AS g, d.row_index AS bid, d.words
          FROM calendar c JOIN dated d ON d.day BETWEEN c.window_start AND c.window_start + INTERVAL 3 DAY''',
       "SELECT window_start AS g, min_count FROM calendar WHERE min_count IS NOT NULL")},
windowed AS (
  SELECT s.g AS window_start, s.items, s.freq, s.freq / c.n_baskets AS support
  FROM sets s JOIN calendar c ON c.window_start = s.g
  WHERE len(s.items) >= 2
)"""

# ----------------------------------------------------------------- the queries

CLEAN_POSTS_SQL = f"""WITH RECURSIVE {_CLEANED}
SELECT post_id, day, tokens FROM cleaned"""

EXTRACTION_FUNNEL_SQL = f"""WITH RECURSIVE {_POSTS_ANNOTATED}
SELECT count(*)::BIGINT AS n_total,
  count(*) FILTER (WHERE text IS NOT NULL AND date IS NOT NULL)::BIGINT AS n_complete,
  count(*) FILTER (WHERE text IS NOT NULL AND date IS NOT NULL AND len({_P}) = 3)::BIGINT AS n_three_part,
  count(*) FILTER (WHERE text IS NOT NULL AND date IS NOT NULL AND day IS NOT NULL AND {_IN_PERIOD})::BIGINT
    AS n_in_period,
  count(*) FILTER (WHERE text IS NOT NULL AND date IS NOT NULL AND day IS NOT NULL AND {_IN_PERIOD}
                   AND len(tokens) > 0)::BIGINT AS n_baskets
FROM annotated"""

QUARANTINE_BAD_POSTS_SQL = f"""WITH RECURSIVE {_POSTS_ANNOTATED}
SELECT post_id, ingest_ts, reason FROM (
  SELECT post_id, ingest_ts,
    CASE WHEN text IS NULL THEN 'missing_text'
         WHEN date IS NULL THEN 'missing_date'
         WHEN day IS NULL THEN 'bad_date'
         WHEN NOT {_IN_PERIOD} THEN 'out_of_period'
         WHEN len(tokens) = 0 THEN 'no_words' END AS reason
  FROM annotated)
WHERE reason IS NOT NULL"""

READ_BASKETS_CSV_SQL = f"""SELECT row_index,
  list_filter(string_split(tokens, ' '), lambda w: w <> '') AS tokens,
  {_BASKET_DAY} AS day
FROM stored_baskets"""

GLOBAL_TOPICS_SQL = f"""WITH RECURSIVE {_GLOBAL_SETS}
SELECT (row_number() OVER (ORDER BY freq DESC, items ASC) - 1)::BIGINT AS rank, items, freq
FROM sets WHERE len(items) >= 2"""

TOP_GLOBAL_TOPICS_PREVIEW_SQL = f"""SELECT * FROM ({GLOBAL_TOPICS_SQL}) WHERE rank < 200"""

FREQUENT_ITEMSETS_SQL = f"""WITH RECURSIVE {_GLOBAL_SETS}
SELECT items, freq FROM sets"""

WATCHED_GLOBAL_TOPICS_SQL = f"""WITH RECURSIVE {_GLOBAL_SETS}
SELECT w.topic, s.items, s.freq
FROM sets s JOIN watch_topics w
  ON len(s.items) >= 2
 AND (CASE WHEN w.exact THEN s.items = list_sort(list_distinct(w.terms))
           ELSE list_has_all(s.items, w.terms) END)"""

RAW_TO_GLOBAL_TOPICS_SQL = f"""WITH RECURSIVE {_CLEANED},
n_all AS (SELECT count(*) AS n FROM cleaned),
{_mine("SELECT 0 AS g, row_number() OVER () AS bid, tokens AS words FROM cleaned",
       "SELECT 0 AS g, ceil(0.006::DOUBLE * n)::BIGINT AS min_count FROM n_all WHERE n > 0")}
SELECT (row_number() OVER (ORDER BY freq DESC, items ASC) - 1)::BIGINT AS rank, items, freq
FROM sets WHERE len(items) >= 2"""

DAY_BOUNDS_SQL = f"""WITH RECURSIVE {_BASKETS}
SELECT min(day) AS first_day, max(day) AS last_day, count(DISTINCT day)::BIGINT AS n_days,
  count(day)::BIGINT AS n_baskets,
  coalesce(greatest(date_diff('day', min(day), max(day)) + 1 - 2, 0), 0)::BIGINT AS n_windows
FROM baskets"""

WINDOW_CALENDAR_SQL = f"""WITH RECURSIVE {_CALENDAR}
SELECT window_start, window_end, n_baskets, min_count FROM calendar"""

WINDOWED_FREQUENT_ITEMSETS_SQL = f"""WITH RECURSIVE {_WINDOWED}
SELECT window_start, items, freq, support FROM windowed"""

ITEMSET_WINDOW_COUNTS_SQL = f"""WITH RECURSIVE {_WINDOWED}
SELECT items, count(*)::BIGINT AS n_windows, min(window_start) AS first_window,
  max(window_start) AS last_window, max(freq)::BIGINT AS max_freq
FROM windowed GROUP BY items"""

PERSISTENT_TOPICS_SQL = f"""WITH RECURSIVE {_WINDOWED},
counts AS (SELECT items, count(*)::BIGINT AS n_windows FROM windowed GROUP BY items)
SELECT (row_number() OVER (ORDER BY n_windows DESC, items ASC) - 1)::BIGINT AS rank, items, n_windows
FROM counts WHERE n_windows BETWEEN 8 AND 13"""

TRACK_TOPICS_SQL = f"""WITH RECURSIVE {_WINDOWED},
matched AS (
  SELECT w.topic, x.window_start, max(x.freq) AS freq
  FROM windowed x JOIN watch_topics w
    ON (CASE WHEN w.exact THEN x.items = list_sort(list_distinct(w.terms))
             ELSE list_has_all(x.items, w.terms) END)
  GROUP BY w.topic, x.window_start
)
SELECT w.topic, c.window_start, coalesce(m.freq, 0)::BIGINT AS freq
FROM watch_topics w CROSS JOIN calendar c
LEFT JOIN matched m ON m.topic = w.topic AND m.window_start = c.window_start"""

TOPICS_IN_DATE_RANGE_SQL = f"""WITH RECURSIVE {_BASKETS},
dated AS (SELECT * FROM baskets WHERE day IS NOT NULL),
chosen AS (SELECT * FROM dated WHERE day BETWEEN (SELECT min(day) FROM dated)
                                           AND (SELECT min(day) FROM dated) + INTERVAL 3 DAY),
n_all AS (SELECT count(*) AS n FROM chosen),
{_mine("SELECT 0 AS g, row_index AS bid, words FROM chosen",
       "SELECT 0 AS g, ceil(0.004::DOUBLE * n)::BIGINT AS min_count FROM n_all WHERE n > 0")}
SELECT items, freq FROM sets WHERE len(items) >= 2"""

RAW_TO_PERSISTENT_TOPICS_SQL = f"""WITH RECURSIVE {_CLEANED},
dated AS (SELECT row_number() OVER () AS row_index, tokens AS words, day FROM cleaned),
bounds AS (SELECT min(day) AS f, max(day) AS l FROM dated),
starts AS (
  SELECT unnest(generate_series(f, l - INTERVAL 2 DAY, INTERVAL 1 DAY))::DATE AS window_start
  FROM bounds WHERE f IS NOT NULL AND l - INTERVAL 2 DAY >= f
),
calendar AS (
  SELECT s.window_start, count(d.row_index)::BIGINT AS n_baskets,
         CASE WHEN count(d.row_index) > 0
              THEN ceil(0.004::DOUBLE * count(d.row_index))::BIGINT END AS min_count
  FROM starts s LEFT JOIN dated d
    ON d.day BETWEEN s.window_start AND s.window_start + INTERVAL 3 DAY
  GROUP BY s.window_start
),
{_mine('''SELECT c.window_start AS g, d.row_index AS bid, d.words
          FROM calendar c JOIN dated d ON d.day BETWEEN c.window_start AND c.window_start + INTERVAL 3 DAY''',
       "SELECT window_start AS g, min_count FROM calendar WHERE min_count IS NOT NULL")},
counts AS (SELECT items, count(*)::BIGINT AS n_windows FROM sets WHERE len(items) >= 2 GROUP BY items)
SELECT (row_number() OVER (ORDER BY n_windows DESC, items ASC) - 1)::BIGINT AS rank, items, n_windows
FROM counts WHERE n_windows BETWEEN 8 AND 13"""

# ----------------------------------------------------------------- vocabulary

_WORDS = f"""{_BASKETS},
bw AS (SELECT row_index, day, unnest(words) AS word FROM baskets)"""

WORD_COUNTS_SQL = f"""WITH RECURSIVE {_WORDS}
SELECT word, count(*)::BIGINT AS n_baskets, count(DISTINCT day)::BIGINT AS n_days,
  min(day) AS first_day, max(day) AS last_day
FROM bw GROUP BY word"""

DAILY_WORD_COUNTS_SQL = f"""WITH RECURSIVE {_WORDS},
per_day AS (SELECT day, count(*) AS n FROM baskets WHERE day IS NOT NULL GROUP BY day)
SELECT w.day, w.word, count(*)::BIGINT AS n_baskets, count(*) / any_value(p.n) AS share
FROM bw w JOIN per_day p ON p.day = w.day GROUP BY w.day, w.word"""

NEW_WORDS_PER_DAY_SQL = f"""WITH RECURSIVE {_WORDS},
dw AS (SELECT DISTINCT day, word FROM bw WHERE day IS NOT NULL),
firsts AS (SELECT word, min(day) AS day FROM dw GROUP BY word)
SELECT d.day, d.n_baskets,
  (SELECT count(*) FROM dw WHERE dw.day = d.day)::BIGINT AS n_words,
  (SELECT count(*) FROM firsts f WHERE f.day = d.day)::BIGINT AS n_new_words
FROM (SELECT day, count(*)::BIGINT AS n_baskets FROM baskets WHERE day IS NOT NULL GROUP BY day) d"""

BURSTY_WORDS_SQL = f"""WITH RECURSIVE {_WORDS},
span AS (SELECT date_diff('day', min(day), max(day)) + 1 AS s FROM baskets WHERE day IS NOT NULL),
daily AS (SELECT word, day, count(*)::BIGINT AS n_baskets FROM bw WHERE day IS NOT NULL GROUP BY word, day),
means AS (SELECT word, sum(n_baskets) / any_value(s) AS mean_daily FROM daily, span GROUP BY word)
SELECT d.word, d.day, d.n_baskets, m.mean_daily, d.n_baskets / m.mean_daily AS burst_ratio
FROM daily d JOIN means m USING (word)
WHERE d.n_baskets >= 20 AND d.n_baskets >= 5 * m.mean_daily"""

REPEATED_BASKETS_SQL = f"""WITH RECURSIVE {_BASKETS}
SELECT words AS items, count(*)::BIGINT AS n_rows, count(DISTINCT day)::BIGINT AS n_days,
  min(day) AS first_day, max(day) AS last_day
FROM baskets GROUP BY words HAVING count(*) >= 2"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH RECURSIVE {_BASKETS}
SELECT day, len(words)::BIGINT AS n_words, count(*)::BIGINT AS n_baskets
FROM baskets WHERE day IS NOT NULL GROUP BY day, len(words)"""

WORD_PAIR_COUNTS_SQL = f"""WITH RECURSIVE {_WORDS},
n_all AS (SELECT count(*) AS n FROM baskets),
singles AS (SELECT word, count(*) AS c FROM bw GROUP BY word),
pairs AS (SELECT a.word AS word_a, b.word AS word_b, count(*) AS n_both
          FROM bw a JOIN bw b ON a.row_index = b.row_index AND a.word < b.word
          GROUP BY a.word, b.word HAVING count(*) >= 50)
SELECT p.word_a, p.word_b, p.n_both::BIGINT AS n_both, sa.c::BIGINT AS n_a, sb.c::BIGINT AS n_b,
  p.n_both * (SELECT n FROM n_all) / (sa.c * sb.c) AS lift
FROM pairs p JOIN singles sa ON sa.word = p.word_a JOIN singles sb ON sb.word = p.word_b"""

TOP_WORDS_PER_WINDOW_SQL = f"""WITH RECURSIVE {_CALENDAR},
ww AS (SELECT c.window_start, unnest(d.words) AS word
       FROM calendar c JOIN dated d ON d.day BETWEEN c.window_start AND c.window_start + INTERVAL 3 DAY),
counts AS (SELECT window_start, word, count(*)::BIGINT AS n_baskets FROM ww GROUP BY window_start, word)
SELECT window_start, rank, word, n_baskets FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n_baskets DESC, word ASC)::BIGINT AS rank
  FROM counts) WHERE rank <= 20"""

# ----------------------------------------------------------------- windowed reports

_COUNTS = f"""{_WINDOWED},
wcounts AS (SELECT items, count(*)::BIGINT AS n_windows FROM windowed GROUP BY items)"""

TOPIC_PERSISTENCE_CLASSES_SQL = f"""WITH RECURSIVE {_COUNTS}
SELECT items, n_windows, CASE WHEN n_windows <= 7 THEN 'burst' WHEN n_windows <= 13 THEN 'persistent'
  ELSE 'evergreen' END AS class FROM wcounts"""

TOPIC_WINDOW_RUNS_SQL = f"""WITH RECURSIVE {_WINDOWED},
isl AS (SELECT items, window_start,
               window_start - (row_number() OVER (PARTITION BY items ORDER BY window_start))::INTEGER AS k
        FROM windowed),
runs AS (SELECT items, k, count(*) AS len FROM isl GROUP BY items, k)
SELECT r.items, any_value(w.n_windows)::BIGINT AS n_windows, count(*)::BIGINT AS n_runs,
  max(r.len)::BIGINT AS longest_run, any_value(w.first_window) AS first_window,
  any_value(w.last_window) AS last_window
FROM runs r JOIN (SELECT items, count(*) AS n_windows, min(window_start) AS first_window,
                         max(window_start) AS last_window FROM windowed GROUP BY items) w USING (items)
GROUP BY r.items"""

WINDOW_TOPIC_DRIFT_SQL = f"""WITH RECURSIVE {_WINDOWED},
pairs AS (
  SELECT c.window_start,
    (SELECT count(*) FROM windowed x WHERE x.window_start = c.window_start) AS n_frequent,
    (SELECT count(*) FROM windowed x WHERE x.window_start = c.window_start AND NOT EXISTS (
        SELECT 1 FROM windowed y WHERE y.window_start = c.window_start - INTERVAL 1 DAY AND y.items = x.items)) AS n_new,
    (SELECT count(*) FROM windowed y WHERE y.window_start = c.window_start - INTERVAL 1 DAY AND NOT EXISTS (
        SELECT 1 FROM windowed x WHERE x.window_start = c.window_start AND y.items = x.items)) AS n_gone,
    (SELECT count(*) FROM windowed x JOIN windowed y ON y.items = x.items
       WHERE x.window_start = c.window_start AND y.window_start = c.window_start - INTERVAL 1 DAY) AS n_both
  FROM calendar c WHERE c.window_start > (SELECT min(window_start) FROM calendar))
SELECT window_start, n_frequent::BIGINT AS n_frequent, n_new::BIGINT AS n_new, n_gone::BIGINT AS n_gone,
  CASE WHEN n_frequent + n_gone > 0 THEN n_both / (n_frequent + n_gone) END AS jaccard
FROM pairs"""

WINDOW_TOP_TOPICS_SQL = f"""WITH RECURSIVE {_WINDOWED}
SELECT window_start, rank, items, freq, support FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY freq DESC, items ASC)::BIGINT AS rank
  FROM windowed) WHERE rank <= 10"""

WINDOW_ITEMSET_SIZE_PROFILE_SQL = f"""WITH RECURSIVE {_WINDOWED}
SELECT window_start, len(items)::BIGINT AS size, count(*)::BIGINT AS n_sets, max(freq)::BIGINT AS max_freq
FROM windowed GROUP BY window_start, len(items)"""

PERSISTENT_TOPIC_SERIES_SQL = f"""WITH RECURSIVE {_COUNTS}
SELECT p.items, c.window_start, coalesce(x.freq, 0)::BIGINT AS freq
FROM (SELECT items FROM wcounts WHERE n_windows BETWEEN 8 AND 13) p CROSS JOIN calendar c
LEFT JOIN windowed x ON x.items = p.items AND x.window_start = c.window_start"""

POST_TOPIC_ASSIGNMENT_SQL = f"""WITH RECURSIVE {_COUNTS}
SELECT d.row_index, d.day, p.items
FROM dated d JOIN (SELECT items FROM wcounts WHERE n_windows BETWEEN 8 AND 13) p
  ON list_has_all(d.words, p.items)"""

BASELINE_COMPARISON_SQL = f"""WITH RECURSIVE {_COUNTS},
n_all AS (SELECT count(*) AS n FROM baskets),
{_mine("SELECT 0 AS g, row_index AS bid, words FROM baskets",
       "SELECT 0 AS g, ceil(0.006::DOUBLE * n)::BIGINT AS min_count FROM n_all WHERE n > 0", "g_")},
corpus AS (SELECT items, freq FROM g_sets WHERE len(items) >= 2),
pers AS (SELECT items FROM wcounts WHERE n_windows BETWEEN 8 AND 13),
keys AS (SELECT items FROM corpus UNION SELECT items FROM pers)
SELECT k.items, g.freq AS global_freq, coalesce(w.n_windows, 0)::BIGINT AS n_windows,
  CASE WHEN g.items IS NOT NULL AND p.items IS NOT NULL THEN 'both'
       WHEN g.items IS NOT NULL THEN 'global_only' ELSE 'persistent_only' END AS kind
FROM keys k LEFT JOIN corpus g ON g.items = k.items LEFT JOIN pers p ON p.items = k.items
LEFT JOIN wcounts w ON w.items = k.items"""

WATCH_TOPIC_DAILY_COUNTS_SQL = f"""WITH RECURSIVE {_BASKETS},
dated AS (SELECT * FROM baskets WHERE day IS NOT NULL),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated)
SELECT w.topic, d.day,
  (SELECT count(*) FROM dated x WHERE x.day = d.day)::BIGINT AS n_baskets,
  (SELECT count(*) FROM dated x WHERE x.day = d.day AND list_has_all(x.words, w.terms))::BIGINT AS n_with_terms
FROM watch_topics w CROSS JOIN days d"""

WATCH_TOPIC_WINDOW_COUNTS_SQL = f"""WITH RECURSIVE {_WINDOWED},
matched AS (
  SELECT w.topic, x.window_start, max(x.freq) AS freq
  FROM windowed x JOIN watch_topics w
    ON (CASE WHEN w.exact THEN x.items = list_sort(list_distinct(w.terms))
             ELSE list_has_all(x.items, w.terms) END)
  GROUP BY w.topic, x.window_start
),
hits AS (
  SELECT w.topic, c.window_start, count(*) AS n
  FROM watch_topics w CROSS JOIN calendar c
  JOIN dated d ON d.day BETWEEN c.window_start AND c.window_start + INTERVAL 3 DAY
   AND list_has_all(d.words, w.terms)
  GROUP BY w.topic, c.window_start
)
SELECT w.topic, c.window_start, c.n_baskets, coalesce(h.n, 0)::BIGINT AS n_with_terms,
  coalesce(m.freq, 0)::BIGINT AS tracked_freq
FROM watch_topics w CROSS JOIN calendar c
LEFT JOIN hits h ON h.topic = w.topic AND h.window_start = c.window_start
LEFT JOIN matched m ON m.topic = w.topic AND m.window_start = c.window_start"""

# ----------------------------------------------------------------- whole-corpus derived

CLOSED_FREQUENT_ITEMSETS_SQL = f"""WITH RECURSIVE {_GLOBAL_SETS}
SELECT s.items, s.freq FROM sets s
WHERE len(s.items) >= 2 AND NOT EXISTS (
  SELECT 1 FROM sets t WHERE len(t.items) > len(s.items) AND t.freq = s.freq AND list_has_all(t.items, s.items))"""

MAXIMAL_FREQUENT_ITEMSETS_SQL = f"""WITH RECURSIVE {_GLOBAL_SETS}
SELECT s.items, s.freq FROM sets s
WHERE len(s.items) >= 2 AND NOT EXISTS (
  SELECT 1 FROM sets t WHERE len(t.items) > len(s.items) AND list_has_all(t.items, s.items))"""

_RULES = f"""{_GLOBAL_SETS},
parts AS (SELECT s.items, s.freq, unnest(s.items) AS y FROM sets s WHERE len(s.items) >= 2),
rules AS (
  SELECT list_filter(p.items, lambda w: w <> p.y) AS antecedent, p.y AS consequent,
    p.freq / a.freq AS confidence, (p.freq / a.freq) / (c.freq / (SELECT n FROM n_all)) AS lift,
    p.freq / (SELECT n FROM n_all) AS support
  FROM parts p JOIN sets a ON a.items = list_filter(p.items, lambda w: w <> p.y)
  JOIN sets c ON c.items = [p.y]
  WHERE p.freq / a.freq >= 0.005
)"""

ASSOCIATION_RULES_SQL = f"""WITH RECURSIVE {_RULES}
SELECT antecedent, consequent, confidence, lift, support FROM rules"""

RULE_PREDICTIONS_SQL = f"""WITH RECURSIVE {_RULES},
hit AS (SELECT b.row_index, r.consequent FROM baskets b JOIN rules r
        ON list_has_all(b.words, r.antecedent) AND NOT list_contains(b.words, r.consequent))
SELECT b.row_index,
  coalesce((SELECT list_sort(list_distinct(list(h.consequent))) FROM hit h WHERE h.row_index = b.row_index),
           []::VARCHAR[]) AS prediction
FROM baskets b"""

DAILY_GLOBAL_TOPIC_COUNTS_SQL = f"""WITH RECURSIVE {_GLOBAL_SETS},
dated AS (SELECT * FROM baskets WHERE day IS NOT NULL),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated),
topics AS (SELECT items FROM sets WHERE len(items) >= 2),
hits AS (SELECT t.items, d.day, count(*) AS n FROM topics t JOIN dated d ON list_has_all(d.words, t.items)
         GROUP BY t.items, d.day)
SELECT t.items, y.day, coalesce(h.n, 0)::BIGINT AS n_baskets
FROM topics t CROSS JOIN days y LEFT JOIN hits h ON h.items = t.items AND h.day = y.day"""

# ----------------------------------------------------------------- raw posts

MERGE_POST_VERSIONS_SQL = """SELECT post_id,
  arg_min(user_name, ingest_ts) AS user_name, arg_min(user_location, ingest_ts) AS user_location,
  arg_min(user_followers, ingest_ts) AS user_followers, arg_min(date, ingest_ts) AS date,
  arg_min(text, ingest_ts) AS text, arg_min(hashtags, ingest_ts) AS hashtags,
  arg_min(source, ingest_ts) AS source, arg_min(is_retweet, ingest_ts) AS is_retweet,
  min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts,
  count(DISTINCT ingest_ts)::BIGINT AS n_deliveries
FROM posts_raw GROUP BY post_id"""

USER_ACTIVITY_SQL = """SELECT user_name, count(DISTINCT post_id)::BIGINT AS n_posts, count(*)::BIGINT AS n_rows,
  count(DISTINCT post_id) FILTER (WHERE is_retweet)::BIGINT AS n_retweets,
  min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest,
  count(DISTINCT post_id) / (SELECT count(DISTINCT post_id) FROM posts_raw) AS share
FROM posts_raw WHERE user_name IS NOT NULL GROUP BY user_name"""

HASHTAG_COUNTS_SQL = f"""WITH tagged AS (
  SELECT post_id, user_name, {_POST_DAY} AS day,
    unnest(regexp_extract_all(hashtags, '''([^'']*)''', 1)) AS tag
  FROM posts_raw WHERE date IS NOT NULL)
SELECT day, lower(tag) AS tag, count(DISTINCT post_id)::BIGINT AS n_posts,
  count(DISTINCT user_name)::BIGINT AS n_users
FROM tagged WHERE day IS NOT NULL AND year(day) = 2020 AND month(day) BETWEEN 7 AND 8
GROUP BY day, lower(tag)"""

_POST_TIME_RE = r"([0-9]+)-([0-9]+)-([0-9]+)(?:[ T]([0-9]+):([0-9]+)(?::([0-9]+))?)?"


def _post_time(col: str) -> str:
    def part(i: int) -> str:
        return f"regexp_extract({col}, '{_POST_TIME_RE}', {i})"

    def num(i: int) -> str:
        return f"coalesce(try_cast(nullif({part(i)}, '') AS INTEGER), 0)"

    return (f"CASE WHEN regexp_full_match({col}, '{_POST_TIME_RE}') AND {num(4)} BETWEEN 0 AND 23 "
            f"AND {num(5)} BETWEEN 0 AND 59 AND {num(6)} BETWEEN 0 AND 59 "
            f"THEN try_cast(printf('%04d-%02d-%02d %02d:%02d:%02d', try_cast({part(1)} AS INTEGER), "
            f"try_cast({part(2)} AS INTEGER), try_cast({part(3)} AS INTEGER), {num(4)}, {num(5)}, {num(6)}) "
            f"AS TIMESTAMP) END")


_FIRSTS = """firsts AS (
  SELECT post_id, arg_min(user_name, ingest_ts) AS user_name, arg_min(date, ingest_ts) AS date,
    arg_min(text, ingest_ts) AS text, arg_min(is_retweet, ingest_ts) AS is_retweet,
    min(ingest_ts) AS ingest_ts
  FROM posts_raw GROUP BY post_id)"""

ARRIVAL_LAG_PROFILE_SQL = f"""WITH {_FIRSTS},
lags AS (SELECT epoch_us(ingest_ts) - epoch_us({_post_time('date')}) AS lag FROM firsts),
b AS (SELECT lag, CASE WHEN lag < 0 THEN 'negative' WHEN lag < 60000000 THEN 'under_1m'
        WHEN lag < 3600000000 THEN '1m_1h' WHEN lag < 86400000000 THEN '1h_1d'
        WHEN lag < 604800000000 THEN '1d_7d' ELSE 'over_7d' END AS bucket
      FROM lags WHERE lag IS NOT NULL)
SELECT bucket, count(*)::BIGINT AS n_posts, floor(max(lag) / 1000000)::BIGINT AS max_lag_seconds
FROM b GROUP BY bucket"""

# ----------------------------------------------------------------- stream results

_STREAM_BASKETS = f"""{_FIRSTS},
sw AS (SELECT list(word) AS sw FROM stop_words),
fa AS (SELECT f.*, {_POST_DAY} AS day, {_TOKENS} AS tokens FROM firsts f, sw),
fclean AS (SELECT * FROM fa WHERE text IS NOT NULL AND date IS NOT NULL AND day IS NOT NULL
           AND {_IN_PERIOD} AND len(tokens) > 0),
ontime AS (SELECT * FROM fclean WHERE epoch_us(ingest_ts) < epoch_us((day + INTERVAL 4 DAY)::TIMESTAMP))"""

STREAM_CLEAN_POSTS_SQL = f"""WITH {_STREAM_BASKETS}
SELECT post_id, day, tokens, ingest_ts FROM fclean"""

STREAM_INGEST_FUNNEL_SQL = f"""WITH {_POSTS_ANNOTATED}
SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS ingest_day, count(*)::BIGINT AS n_total,
  count(*) FILTER (WHERE text IS NOT NULL AND date IS NOT NULL)::BIGINT AS n_complete,
  count(*) FILTER (WHERE text IS NOT NULL AND date IS NOT NULL AND len({_P}) = 3)::BIGINT AS n_three_part,
  count(*) FILTER (WHERE text IS NOT NULL AND date IS NOT NULL AND day IS NOT NULL AND {_IN_PERIOD})::BIGINT
    AS n_in_period,
  count(*) FILTER (WHERE text IS NOT NULL AND date IS NOT NULL AND day IS NOT NULL AND {_IN_PERIOD}
                   AND len(tokens) > 0)::BIGINT AS n_baskets
FROM annotated GROUP BY 1"""

STREAM_DAILY_WORD_COUNTS_SQL = f"""WITH {_STREAM_BASKETS},
w AS (SELECT day, unnest(tokens) AS word FROM ontime)
SELECT day, word, count(*)::BIGINT AS n_posts FROM w GROUP BY day, word"""

STREAM_HOURLY_POST_VOLUME_SQL = f"""WITH {_FIRSTS},
timed AS (SELECT *, date_trunc('hour', {_post_time('date')}) AS hour_start FROM firsts),
ontime AS (SELECT * FROM timed WHERE hour_start IS NOT NULL
           AND epoch_us(ingest_ts) < epoch_us(hour_start) + 7 * 3600000000)
SELECT hour_start, count(*)::BIGINT AS n_posts, count(DISTINCT user_name)::BIGINT AS n_users,
  count(*) FILTER (WHERE is_retweet)::BIGINT AS n_retweets
FROM ontime GROUP BY hour_start"""

_STREAM_WINDOWED = f"""{_STREAM_BASKETS},
dated AS (SELECT row_number() OVER () AS row_index, tokens AS words, day FROM ontime),
bounds AS (SELECT min(day) AS f, max(day) AS l FROM dated),
starts AS (
  SELECT unnest(generate_series(f, l - INTERVAL 2 DAY, INTERVAL 1 DAY))::DATE AS window_start
  FROM bounds WHERE f IS NOT NULL AND l - INTERVAL 2 DAY >= f
),
calendar AS (
  SELECT s.window_start, count(d.row_index)::BIGINT AS n_baskets,
         CASE WHEN count(d.row_index) > 0 THEN ceil(0.004::DOUBLE * count(d.row_index))::BIGINT END AS min_count
  FROM starts s LEFT JOIN dated d ON d.day BETWEEN s.window_start AND s.window_start + INTERVAL 3 DAY
  GROUP BY s.window_start
),
{_mine('''SELECT c.window_start AS g, d.row_index AS bid, d.words
          FROM calendar c JOIN dated d ON d.day BETWEEN c.window_start AND c.window_start + INTERVAL 3 DAY''',
       "SELECT window_start AS g, min_count FROM calendar WHERE min_count IS NOT NULL")},
windowed AS (
  SELECT s.g AS window_start, s.items, s.freq, s.freq / c.n_baskets AS support
  FROM sets s JOIN calendar c ON c.window_start = s.g WHERE len(s.items) >= 2
)"""

STREAM_WINDOW_TOPICS_SQL = f"""WITH RECURSIVE {_STREAM_WINDOWED}
SELECT window_start, items, freq, support FROM windowed"""

STREAM_TOPIC_ONSETS_SQL = f"""WITH RECURSIVE {_STREAM_WINDOWED},
present AS (
  SELECT w.topic, x.window_start, max(x.freq)::BIGINT AS freq
  FROM windowed x JOIN watch_topics w
    ON (CASE WHEN w.exact THEN x.items = list_sort(list_distinct(w.terms)) ELSE list_has_all(x.items, w.terms) END)
  GROUP BY w.topic, x.window_start)
SELECT p.topic, p.window_start, p.freq FROM present p
WHERE p.window_start = (SELECT min(window_start) FROM calendar)
   OR NOT EXISTS (SELECT 1 FROM present q WHERE q.topic = p.topic AND q.window_start = p.window_start - INTERVAL 1 DAY)"""

INCREMENTAL_WINDOW_TOPICS_SQL = WINDOWED_FREQUENT_ITEMSETS_SQL

STREAM_LATE_POSTS_SQL = f"""WITH {_STREAM_BASKETS}
SELECT day, count(*)::BIGINT AS n_late FROM fclean
WHERE epoch_us(ingest_ts) >= epoch_us((day + INTERVAL 4 DAY)::TIMESTAMP) GROUP BY day"""
