"""DuckDB SQL stating what the jobs return, used to test them.

Each constant is a complete query over the raw tables registered as views
under their own names (inbound_messages, message_vectors, run_log, ...).
Shared steps are common table expressions composed below.
"""

from __future__ import annotations

from convorec.functions.text import OUTER_WHITESPACE

_WS = "'" + OUTER_WHITESPACE.replace("'", "''") + "'"
_UTC_TEXT = "strftime(timezone('UTC', {c}), '%Y-%m-%dT%H:%M:%S.%f+00:00')"
_EVENT_TIME = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
    "THEN timezone('UTC', try_cast(replace({c}, 'T', ' ') AS TIMESTAMP)) "
    "WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:\\d{{2}})') "
    "THEN try_cast({c} AS TIMESTAMPTZ) END"
)


def _uuid(ns: str) -> str:
    h = f"md5('{ns}:' || CAST(seq AS VARCHAR))"
    return (f"substr({h},1,8) || '-' || substr({h},9,4) || '-' || substr({h},13,4) || '-' || "
            f"substr({h},17,4) || '-' || substr({h},21,12)")


def _id_rule(f: str) -> str:
    return (f"CASE WHEN {f} IS NULL THEN '{f}: Field required' "
            f"WHEN length({f}) = 0 THEN '{f}: String should have at least 1 character' "
            f"WHEN length({f}) > 64 THEN '{f}: String should have at most 64 characters' "
            f"WHEN contains({f}, ' ') THEN '{f}: Value error, IDs must not contain spaces' END")


_MESSAGE_RULE = (
    "CASE WHEN message IS NULL THEN 'message: Field required' "
    "WHEN length(message) = 0 THEN 'message: String should have at least 1 character' "
    f"WHEN length(trim(message, {_WS})) = 0 THEN "
    "'message: Value error, message must not be blank or whitespace only' END"
)
_INTENT_RULE = (
    "CASE WHEN intent IS NULL THEN 'intent: Field required' "
    "WHEN length(intent) = 0 THEN 'intent: String should have at least 1 character' "
    "WHEN length(intent) > 128 THEN 'intent: String should have at most 128 characters' END"
)

# Distinct arrivals with their validation error (null when accepted).
CHECKED_ARRIVALS_CTE = f"""
arrivals AS (SELECT DISTINCT ON (seq) * FROM inbound_messages ORDER BY seq),
checked AS (
  SELECT *, NULLIF(concat_ws('; ', {_id_rule('user_id')}, {_MESSAGE_RULE}, {_id_rule('campaign_id')},
                              {_INTENT_RULE}), '') AS error
  FROM arrivals
),
accepted AS (SELECT * FROM checked WHERE error IS NULL)"""

# Cleaned interactions of accepted arrivals.
INTERACTIONS_CTE = CHECKED_ARRIVALS_CTE + f""",
interactions AS (
  SELECT seq, run_id, received_at, user_id, trim(message, {_WS}) AS message, campaign_id, intent,
         coalesce(channel, 'web') AS channel,
         coalesce("timestamp", {_UTC_TEXT.format(c='received_at')}) AS "timestamp",
         coalesce(message_id, {_uuid('message')}) AS message_id,
         coalesce(lineage_id, {_uuid('lineage')}) AS lineage_id
  FROM accepted
),
interactions_t AS (
  SELECT *, {_EVENT_TIME.format(c='"timestamp"')} AS event_time FROM interactions
),
pairs AS (
  SELECT user_id, campaign_id, count(*) AS interaction_count, min(seq) AS first_seq, max(seq) AS last_seq,
         arg_max("timestamp", seq) AS last_seen, arg_min(channel, seq) AS channel,
         min(received_at) AS first_seen, max(received_at) AS last_received,
         arg_max(received_at, seq) AS last_arrival_received, arg_min(lineage_id, seq) AS lineage_id
  FROM interactions GROUP BY user_id, campaign_id
),
edges AS (
  SELECT user_id, campaign_id, interaction_count AS weight, first_seen,
         CASE WHEN interaction_count > 1 THEN last_received END AS last_seen, first_seq, last_seq, lineage_id
  FROM pairs
),
engagement AS (SELECT campaign_id, count(*) AS engagement_score FROM interactions GROUP BY campaign_id)"""

# Usable unit vectors and each user's latest one.
VECTORS_CTE = INTERACTIONS_CTE + """,
vec AS (SELECT DISTINCT ON (seq) * FROM message_vectors ORDER BY seq),
vec_norm AS (
  SELECT seq, message_id, lineage_id, embedding,
         sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS norm
  FROM vec
),
vec_flag AS (
  SELECT *, CASE WHEN embedding IS NULL THEN 'null' WHEN len(embedding) <> 64 THEN 'length'
                 WHEN list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x))) THEN 'non_finite'
                 WHEN norm < 1e-6 THEN 'empty' END AS reason
  FROM vec_norm
),
store AS (
  SELECT f.seq, a.user_id, f.message_id, f.lineage_id,
         list_transform(f.embedding, lambda x: (x::DOUBLE / f.norm)::FLOAT) AS embedding
  FROM vec_flag f JOIN accepted a USING (seq) WHERE f.reason IS NULL
),
latest AS (SELECT user_id, max(seq) AS seq, arg_max(embedding, seq) AS embedding FROM store GROUP BY user_id),
hits AS (
  SELECT * FROM (
    SELECT q.user_id, v.seq AS hit_seq, v.user_id AS hit_user_id,
           list_dot_product(list_transform(q.embedding, lambda x: x::DOUBLE),
                            list_transform(v.embedding, lambda x: x::DOUBLE)) AS similarity,
           row_number() OVER (PARTITION BY q.user_id ORDER BY
               list_dot_product(list_transform(q.embedding, lambda x: x::DOUBLE),
                                list_transform(v.embedding, lambda x: x::DOUBLE)) DESC, v.seq) AS hit_rank
    FROM latest q CROSS JOIN store v
  ) WHERE hit_rank <= 15
),
neighbours AS (
  SELECT * FROM (
    SELECT user_id, hit_user_id AS neighbor_id, min(hit_rank) AS best_hit_rank,
           row_number() OVER (PARTITION BY user_id ORDER BY min(hit_rank)) AS neighbor_rank
    FROM hits GROUP BY user_id, hit_user_id
  ) WHERE neighbor_rank <= 5
),
candidates AS (
  SELECT n.user_id, e.campaign_id, sum(e.weight) AS graph_weight, count(*) AS neighbours
  FROM neighbours n JOIN edges e ON e.user_id = n.neighbor_id GROUP BY n.user_id, e.campaign_id
)"""

VALIDATE_MESSAGES = f"WITH {CHECKED_ARRIVALS_CTE} SELECT seq, user_id, error IS NULL AS accepted, error FROM checked"

WRITE_INTERACTIONS = f"""WITH {INTERACTIONS_CTE}
SELECT seq, run_id, received_at, user_id, message, campaign_id, intent, channel, "timestamp", message_id,
       lineage_id, event_time FROM interactions_t"""

VALIDATION_COUNTS_BY_RUN = f"""WITH {CHECKED_ARRIVALS_CTE}
SELECT run_id, count(*) AS records_in, count(*) FILTER (WHERE error IS NULL) AS records_ok,
       count(*) FILTER (WHERE error IS NOT NULL) AS records_dlq,
       CASE WHEN count(*) FILTER (WHERE error IS NOT NULL) = 0 THEN 'success' ELSE 'partial' END AS status
FROM checked GROUP BY run_id"""

INTERACTION_SUMMARY = f"""WITH {INTERACTIONS_CTE}
SELECT user_id, campaign_id, interaction_count, first_seq, last_seq, last_seen, channel FROM pairs"""

ENGAGED_WITH_EDGES = f"WITH {INTERACTIONS_CTE} SELECT * FROM edges"

CAMPAIGN_ENGAGEMENT = f"WITH {INTERACTIONS_CTE} SELECT * FROM engagement"

GRAPH_VERTICES = f"""WITH {INTERACTIONS_CTE}
SELECT DISTINCT 'user' AS kind, user_id AS id FROM interactions
UNION SELECT DISTINCT 'campaign', campaign_id FROM interactions
UNION SELECT DISTINCT 'intent', intent FROM interactions"""

TARGETS_EDGES = f"WITH {INTERACTIONS_CTE} SELECT DISTINCT campaign_id, intent FROM interactions"

EXPRESSED_EDGES = f"WITH {INTERACTIONS_CTE} SELECT DISTINCT user_id, intent FROM interactions"

INTENT_TWO_HOP = f"""WITH {INTERACTIONS_CTE},
ex AS (SELECT DISTINCT user_id, intent FROM interactions),
tg AS (SELECT DISTINCT campaign_id, intent FROM interactions)
SELECT ex.user_id, tg.campaign_id, count(*) AS shared_intents FROM ex JOIN tg USING (intent)
GROUP BY ex.user_id, tg.campaign_id"""

USER_ACTIVITY_TTL = f"""WITH {INTERACTIONS_CTE}
SELECT user_id, count(*) AS interactions, CAST(CASE WHEN count(*) >= 50 THEN 60 ELSE 900 END AS INTEGER) AS ttl_seconds
FROM interactions GROUP BY user_id"""

CAMPAIGN_DAILY_TOTALS = f"""WITH {INTERACTIONS_CTE}
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, campaign_id, count(*) AS interactions,
       count(DISTINCT user_id) AS users FROM interactions GROUP BY 1, 2"""

LATE_ARRIVAL_AUDIT = f"""WITH {INTERACTIONS_CTE},
p AS (SELECT user_id, campaign_id, arg_max(event_time, seq) AS last_arrived_time, max(event_time) AS max_event_time
      FROM interactions_t GROUP BY user_id, campaign_id)
SELECT user_id, campaign_id, last_arrived_time, max_event_time,
       CAST(floor(epoch_us(max_event_time) / 1e6 - epoch_us(last_arrived_time) / 1e6) AS BIGINT) AS lag_seconds
FROM p WHERE last_arrived_time < max_event_time"""

ACTIVE_CAMPAIGNS = f"WITH {INTERACTIONS_CTE} SELECT count(DISTINCT campaign_id) AS active_campaigns FROM interactions"

TOP_CAMPAIGNS = f"""WITH {INTERACTIONS_CTE},
t AS (SELECT campaign_id, sum(interaction_count)::BIGINT AS total_interactions,
             count(DISTINCT user_id) AS unique_users FROM pairs GROUP BY campaign_id)
SELECT CAST(row_number() OVER (ORDER BY total_interactions DESC, campaign_id) AS INTEGER) AS position, *
FROM t ORDER BY total_interactions DESC, campaign_id LIMIT 10"""

KNOWN_USERS = f"""WITH {INTERACTIONS_CTE}
SELECT row_number() OVER (ORDER BY user_id) AS position, user_id FROM (SELECT DISTINCT user_id FROM interactions)"""

FLAG_EMPTY_EMBEDDINGS = f"WITH {VECTORS_CTE} SELECT seq, reason IS NOT NULL AS anomaly, reason FROM vec_flag"

WRITE_MESSAGE_VECTORS = f"WITH {VECTORS_CTE} SELECT * FROM store"

LATEST_MESSAGE_VECTORS = f"WITH {VECTORS_CTE} SELECT * FROM latest"

COSINE_TOP_K = f"WITH {VECTORS_CTE} SELECT user_id, hit_rank, hit_seq, hit_user_id, similarity FROM hits"

SIMILAR_USERS = f"WITH {VECTORS_CTE} SELECT user_id, neighbor_rank, neighbor_id, best_hit_rank FROM neighbours"

NEIGHBOR_CAMPAIGNS = f"WITH {VECTORS_CTE} SELECT * FROM candidates"

MISSING_RELATIONSHIPS = f"""WITH {VECTORS_CTE},
u AS (SELECT user_id, count(*) AS arrivals FROM accepted GROUP BY user_id),
fl AS (SELECT a.user_id, count(*) AS flagged_vectors FROM accepted a JOIN vec_flag f USING (seq)
       WHERE f.reason IS NOT NULL GROUP BY a.user_id)
SELECT u.user_id, u.arrivals, coalesce(fl.flagged_vectors, 0) AS flagged_vectors
FROM u LEFT JOIN fl USING (user_id) WHERE u.user_id NOT IN (SELECT user_id FROM store)"""


def _ranked(engagement_expr: str) -> str:
    return f"""WITH {VECTORS_CTE},
scored AS (
  SELECT c.user_id, c.campaign_id, {engagement_expr} AS engagement_score, c.graph_weight,
         {engagement_expr} + c.graph_weight AS total_score
  FROM candidates c LEFT JOIN engagement g USING (campaign_id)
)
SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY total_score DESC, graph_weight DESC,
                                          campaign_id) AS INTEGER) AS rank,
         campaign_id, engagement_score, graph_weight, total_score FROM scored
) WHERE rank <= 5"""


RECOMMEND_CAMPAIGNS = _ranked("coalesce(g.engagement_score, 0)")

RECOMMEND_GRAPH_ONLY = _ranked("0")

RUN_LEDGER = """WITH e AS (SELECT DISTINCT ON (entry_id) * FROM run_log ORDER BY entry_id)
SELECT run_id, c.started_at, c.finished_at, c.records_in, c.records_ok, c.records_dlq, c.status FROM (
  SELECT run_id, arg_max({'started_at': started_at, 'finished_at': finished_at, 'records_in': records_in,
                          'records_ok': records_ok, 'records_dlq': records_dlq, 'status': status},
                         (finished_at IS NOT NULL, entry_id)) AS c
  FROM e GROUP BY run_id)"""

RUN_KPIS = f"""WITH l AS ({RUN_LEDGER})
SELECT count(*) AS total_runs, coalesce(sum(records_ok), 0)::BIGINT AS total_ok,
       coalesce(sum(records_dlq), 0)::BIGINT AS total_dlq FROM l"""

RECENT_RUNS = f"""WITH l AS ({RUN_LEDGER})
SELECT CAST(row_number() OVER (ORDER BY started_at DESC, run_id) AS INTEGER) AS position, run_id,
       substr(run_id, 1, 8) || '...' AS run_label, started_at, finished_at, records_in, records_ok, records_dlq, status
FROM l ORDER BY started_at DESC, run_id LIMIT 10"""

RUN_HEALTH = f"""WITH l AS ({RUN_LEDGER}),
d AS (SELECT run_id, started_at, records_ok, records_dlq,
             avg(records_ok) OVER w AS prev_ok_mean, avg(records_dlq) OVER w AS prev_dlq_mean
      FROM l WHERE status <> 'running'
      WINDOW w AS (ORDER BY started_at, run_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT *, coalesce(records_ok < 0.5 * prev_ok_mean, false) AS throughput_drop,
       coalesce(records_dlq > 2 * prev_dlq_mean, false) AS reject_spike FROM d"""

CACHE_HIT_RATE = """SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE cache_hit) AS hits, (count(*) FILTER (WHERE cache_hit)) / count(*) AS hit_rate
FROM response_log GROUP BY 1"""

CAMPAIGN_CTR = """WITH f AS (SELECT DISTINCT ON (feedback_id) feedback_id, campaign_id, lower(action) AS action
                   FROM campaign_feedback ORDER BY feedback_id)
SELECT campaign_id, count(*) FILTER (WHERE action = 'impression') AS impressions,
       count(*) FILTER (WHERE action = 'click') AS clicks, count(*) FILTER (WHERE action = 'dismiss') AS dismissals,
       CASE WHEN count(*) FILTER (WHERE action = 'impression') = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE action = 'click')) / (count(*) FILTER (WHERE action = 'impression')) END AS ctr
FROM f GROUP BY campaign_id"""

MATERIALIZE_RECOMMENDATIONS = """SELECT user_id, top_k, w.request_id, w.requested_at AS stored_at,
       w.requested_at + INTERVAL 300 SECOND AS expires_at, w.recommendations, w.similar_user_ids
FROM (SELECT user_id, top_k,
             arg_max({'request_id': request_id, 'requested_at': requested_at, 'recommendations': recommendations,
                      'similar_user_ids': similar_user_ids}, (requested_at, request_id)) AS w
      FROM response_log WHERE NOT cache_hit AND top_k >= 1 AND len(recommendations) > 0 GROUP BY user_id, top_k)"""

SESSION_CONTEXT = """WITH w AS (
  SELECT user_id, arg_max({'write_id': write_id, 'written_at': written_at, 'ttl_seconds': ttl_seconds,
                           'context': context}, write_id) AS w
  FROM session_writes WHERE written_at <= TIMESTAMPTZ '2026-06-30 12:00:00+00' GROUP BY user_id)
SELECT user_id, w.write_id, w.context, w.written_at + to_seconds(w.ttl_seconds) AS expires_at FROM w
WHERE w.context IS NOT NULL AND json_valid(w.context) AND w.ttl_seconds > 0
  AND TIMESTAMPTZ '2026-06-30 12:00:00+00' < w.written_at + to_seconds(w.ttl_seconds)"""

REJECT_REASON_COUNTS = f"""WITH {CHECKED_ARRIVALS_CTE},
e AS (SELECT seq, CAST(timezone('UTC', received_at) AS DATE) AS day, unnest(string_split(error, '; ')) AS entry
      FROM checked WHERE error IS NOT NULL)
SELECT day, substr(entry, 1, strpos(entry, ': ') - 1) AS field, substr(entry, strpos(entry, ': ') + 2) AS reason,
       count(DISTINCT seq) AS rejects FROM e GROUP BY 1, 2, 3"""

EMBEDDING_ANOMALY_SUMMARY = f"""WITH {VECTORS_CTE}
SELECT a.run_id, count(*) AS vectors, count(*) FILTER (WHERE f.reason IS NOT NULL) AS anomalies,
       (count(*) FILTER (WHERE f.reason IS NOT NULL)) / count(*) AS anomaly_rate
FROM vec_flag f JOIN arrivals a USING (seq) GROUP BY a.run_id"""

RECENCY_DECAY_SCORES = f"""WITH {INTERACTIONS_CTE},
m AS (SELECT max(received_at) AS as_of FROM inbound_messages)
SELECT campaign_id, count(*) AS interactions,
       sum(pow(0.5, (epoch_us(m.as_of) - epoch_us(received_at)) / 1e6 / (7 * 86400.0))) AS decayed_engagement
FROM interactions, m WHERE received_at <= m.as_of GROUP BY campaign_id"""

MERGE_SUMMARY_INCREMENT = INTERACTION_SUMMARY

RETENTION_SPLIT = f"""WITH {INTERACTIONS_CTE}
SELECT seq, run_id, CASE WHEN received_at < TIMESTAMPTZ '2026-04-02 00:00:00+00' THEN 'archive' ELSE 'hot' END AS tier
FROM interactions"""

PARTITIONED_SUMMARY = f"""WITH {INTERACTIONS_CTE}
SELECT user_id, campaign_id, interaction_count, last_seq, last_seen, channel,
       CAST(timezone('UTC', last_arrival_received) AS DATE) AS last_date FROM pairs"""

RECOMMENDATION_EXPOSURE = f"""WITH r AS ({RECOMMEND_CAMPAIGNS})
SELECT campaign_id, count(*) AS users, count(*) FILTER (WHERE rank = 1) AS top1_users,
       max(engagement_score) AS engagement_score FROM r GROUP BY campaign_id"""

LINEAGE_TRACE = f"""WITH {VECTORS_CTE},
scored AS (
  SELECT c.user_id, c.campaign_id, coalesce(g.engagement_score, 0) + c.graph_weight AS total_score, c.graph_weight
  FROM candidates c LEFT JOIN engagement g USING (campaign_id)),
recs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total_score DESC,
                                                     graph_weight DESC, campaign_id) AS rank FROM scored)
         WHERE rank <= 5)
SELECT r.user_id, r.campaign_id, i.seq, i.user_id AS neighbor_id, i.lineage_id,
       i.seq IN (SELECT seq FROM store) AS has_vector
FROM recs r JOIN neighbours n ON n.user_id = r.user_id
JOIN interactions i ON i.user_id = n.neighbor_id AND i.campaign_id = r.campaign_id"""

CTR_BY_RANK = """WITH f AS (SELECT DISTINCT ON (feedback_id) feedback_id, request_id, campaign_id, lower(action) AS action
                   FROM campaign_feedback ORDER BY feedback_id),
shown AS (SELECT request_id, r.campaign_id, min(r.rank) AS rank
          FROM (SELECT request_id, unnest(recommendations) AS r FROM response_log) GROUP BY 1, 2)
SELECT s.rank, count(*) FILTER (WHERE action = 'impression') AS impressions,
       count(*) FILTER (WHERE action = 'click') AS clicks,
       CASE WHEN count(*) FILTER (WHERE action = 'impression') = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE action = 'click')) / (count(*) FILTER (WHERE action = 'impression')) END AS ctr
FROM f JOIN shown s ON s.request_id = f.request_id AND s.campaign_id = f.campaign_id GROUP BY s.rank"""

RECOMMENDATION_REPORT = """SELECT request_id, CAST(coalesce(pos, 1) AS INTEGER) AS position, user_id,
       CASE WHEN r IS NOT NULL THEN '#' || CAST(r.rank AS VARCHAR) END AS rank_label, r.campaign_id AS campaign_id,
       r.engagement_score AS engagement_score, r.graph_weight AS graph_weight,
       CAST(len(similar_user_ids) AS INTEGER) AS neighbour_count,
       CASE WHEN len(similar_user_ids) > 0 THEN array_to_string(similar_user_ids, ', ') ELSE 'none' END AS neighbours
FROM (SELECT request_id, user_id, similar_user_ids, unnest(recommendations) AS r,
             generate_subscripts(recommendations, 1) AS pos FROM response_log WHERE len(recommendations) > 0
      UNION ALL
      SELECT request_id, user_id, similar_user_ids, NULL, NULL FROM response_log WHERE len(recommendations) = 0)"""

INVALIDATE_USERS = f"""WITH {CHECKED_ARRIVALS_CTE},
stored AS (
  SELECT user_id, top_k, w.request_id, w.requested_at + INTERVAL 300 SECOND AS expires_at
  FROM (SELECT user_id, top_k, arg_max({{'request_id': request_id, 'requested_at': requested_at}},
                                       (requested_at, request_id)) AS w
        FROM response_log WHERE NOT cache_hit AND top_k >= 1 AND len(recommendations) > 0
          AND requested_at < TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY user_id, top_k))
SELECT * FROM stored WHERE user_id NOT IN (
  SELECT user_id FROM accepted WHERE received_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00')"""

# Streams: the final rows equal these batch statements.
INGEST_MESSAGE_STREAM = INTERACTION_SUMMARY

STREAM_DEDUP = """WITH a AS (SELECT DISTINCT ON (seq) seq, run_id, message_id, received_at FROM inbound_messages ORDER BY seq),
l AS (SELECT *, lag(received_at) OVER (PARTITION BY message_id ORDER BY seq) AS prev FROM a)
SELECT seq, run_id, message_id FROM l
WHERE message_id IS NULL OR prev IS NULL OR epoch_us(received_at) - epoch_us(prev) > 86400000000"""

STREAM_INTERACTION_ROLLUP = f"""WITH {INTERACTIONS_CTE},
b AS (SELECT to_timestamp(floor(epoch_us(event_time) / 300000000) * 300) AS window_start, user_id, campaign_id
      FROM interactions_t WHERE event_time IS NOT NULL)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, user_id, campaign_id, count(*) AS interactions
FROM b GROUP BY 1, 3, 4"""

STREAM_SESSIONS = f"""WITH {INTERACTIONS_CTE},
e AS (SELECT user_id, event_time, campaign_id,
             lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev
      FROM interactions_t WHERE event_time IS NOT NULL),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 300000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS grp FROM e)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 300 SECOND AS session_end,
       count(*) AS messages, count(DISTINCT campaign_id) AS campaigns FROM g GROUP BY user_id, grp"""

STREAM_INVALIDATE_RESULTS = f"""WITH {CHECKED_ARRIVALS_CTE},
stored AS ({MATERIALIZE_RECOMMENDATIONS})
SELECT s.user_id, s.top_k, s.request_id, s.stored_at, s.expires_at FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM accepted a WHERE a.user_id = s.user_id AND a.received_at >= s.stored_at
                  AND a.received_at < s.expires_at)"""

CAMPAIGN_INTENT_MIX = f"""WITH {INTERACTIONS_CTE},
c AS (SELECT campaign_id, intent, count(*) AS interactions FROM interactions GROUP BY 1, 2)
SELECT *, interactions / sum(interactions) OVER (PARTITION BY campaign_id) AS share FROM c"""

USER_CHANNEL_MIX = f"""WITH {INTERACTIONS_CTE},
c AS (SELECT user_id, channel, count(*) AS interactions FROM interactions GROUP BY 1, 2)
SELECT *, interactions / sum(interactions) OVER (PARTITION BY user_id) AS share FROM c"""

INTERACTIONS_WRITTEN_PER_RUN = f"""WITH {INTERACTIONS_CTE}
SELECT run_id, count(*) AS "rows" FROM interactions GROUP BY run_id"""

STREAM_ENGAGED_WITH_EDGES = ENGAGED_WITH_EDGES

NEIGHBOUR_DRIFT = f"""WITH {VECTORS_CTE},
cur AS (SELECT user_id, list(neighbor_id) AS cur FROM neighbours GROUP BY user_id),
s AS (SELECT request_id, user_id, list_distinct(similar_user_ids) AS served FROM response_log
      WHERE NOT cache_hit AND len(similar_user_ids) > 0)
SELECT request_id, s.user_id, len(served) AS served,
       len(list_intersect(served, coalesce(cur, []))) AS kept,
       len(list_intersect(served, coalesce(cur, []))) / len(served) AS overlap
FROM s LEFT JOIN cur USING (user_id)"""

RECOMMENDATION_CONVERSIONS = f"""WITH {CHECKED_ARRIVALS_CTE},
served AS (SELECT DISTINCT request_id, user_id, requested_at, unnest(recommendations).campaign_id AS campaign_id FROM response_log),
judged AS (SELECT s.*, EXISTS (SELECT 1 FROM accepted a WHERE a.user_id = s.user_id AND a.campaign_id = s.campaign_id
                               AND a.received_at > s.requested_at AND a.received_at <= s.requested_at + INTERVAL 7 DAY) AS converts
           FROM served s WHERE campaign_id IS NOT NULL)
SELECT campaign_id, count(*) AS servings, count(*) FILTER (converts) AS conversions,
       count(DISTINCT user_id) FILTER (converts) AS users, avg(converts::INT) AS conversion_rate
FROM judged GROUP BY campaign_id"""

CAMPAIGN_FATIGUE = """WITH f AS (SELECT DISTINCT * REPLACE (lower(action) AS action) FROM campaign_feedback),
c AS (SELECT user_id, campaign_id, max("at") AS last_click_at FROM f WHERE action = 'click' GROUP BY 1, 2)
SELECT f.user_id, f.campaign_id, count(DISTINCT feedback_id) AS impressions, any_value(last_click_at) AS last_click_at,
       count(DISTINCT feedback_id) FILTER (last_click_at IS NULL OR "at" > last_click_at) AS ignored,
       min("at") FILTER (last_click_at IS NULL OR "at" > last_click_at) AS ignored_since
FROM f LEFT JOIN c ON f.user_id = c.user_id AND f.campaign_id = c.campaign_id WHERE action = 'impression' GROUP BY 1, 2"""

INTENT_SHIFT = f"""WITH {INTERACTIONS_CTE},
e AS (SELECT user_id, event_time, seq, intent, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, seq) AS prev
      FROM interactions_t WHERE event_time IS NOT NULL),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 300000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY event_time, seq ROWS UNBOUNDED PRECEDING) AS grp FROM e),
i AS (SELECT user_id, grp, intent, count(*) AS n, max((event_time, seq)) AS latest, min(event_time) AS first FROM g GROUP BY 1, 2, 3),
s AS (SELECT user_id, min(first) AS session_start, arg_max(intent, (n, latest)) AS intent FROM i GROUP BY user_id, grp),
l AS (SELECT user_id, session_start, lag(session_start) OVER w AS previous_start, lag(intent) OVER w AS previous_intent, intent
      FROM s WINDOW w AS (PARTITION BY user_id ORDER BY session_start))
SELECT *, intent <> previous_intent AS shifted FROM l WHERE previous_start IS NOT NULL"""

PUBLISH_RUN_BATCHES = f"""WITH {CHECKED_ARRIVALS_CTE},
usable AS ({WRITE_MESSAGE_VECTORS})
SELECT run_id, count(*) FILTER (error IS NULL) AS documents, count(usable.seq) AS vectors,
       count(*) FILTER (error IS NULL) AS graph, count(*) FILTER (error IS NULL) AS summary
FROM checked LEFT JOIN usable USING (seq) GROUP BY run_id"""

RECOVER_CRASHED_RUNS = f"""WITH {CHECKED_ARRIVALS_CTE},
ledger AS ({RUN_LEDGER})
SELECT l.run_id, l.started_at, count(c.seq) AS records_in, count(c.seq) FILTER (error IS NULL) AS records_ok,
       count(error) AS records_dlq, CASE WHEN count(error) = 0 THEN 'success' ELSE 'partial' END AS status
FROM ledger l LEFT JOIN checked c ON c.run_id = l.run_id WHERE l.status = 'running' GROUP BY l.run_id, l.started_at"""

CAMPAIGN_OVERLAP = f"""WITH {INTERACTIONS_CTE},
e AS (SELECT DISTINCT user_id, campaign_id FROM edges),
u AS (SELECT campaign_id, count(*) AS n FROM e GROUP BY 1),
s AS (SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_users
      FROM e a JOIN e b ON a.user_id = b.user_id AND a.campaign_id < b.campaign_id GROUP BY 1, 2)
SELECT campaign_a, campaign_b, ua.n AS users_a, ub.n AS users_b, shared_users,
       shared_users / (ua.n + ub.n - shared_users) AS overlap
FROM s JOIN u ua ON ua.campaign_id = campaign_a JOIN u ub ON ub.campaign_id = campaign_b"""
