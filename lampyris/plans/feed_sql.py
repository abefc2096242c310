"""DuckDB statements for the feed jobs, used as independent tests."""

_REASONS = """
classified AS (
  SELECT msg_seq, partition_no, arrived_at, body,
    CASE WHEN body IS NULL THEN 'null_body'
         WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
         WHEN json_type(json_extract(body, '$.UrbanDataset')) IS DISTINCT FROM 'OBJECT' THEN 'no_dataset'
         WHEN json_type(json_extract(body, '$.UrbanDataset.values.line')) IS DISTINCT FROM 'ARRAY'
              OR json_array_length(json_extract(body, '$.UrbanDataset.values.line')) = 0 THEN 'no_lines'
         WHEN NOT list_bool_or(list_transform(
                json_extract(body, '$.UrbanDataset.values.line[*].property'),
                lambda p: json_type(p) = 'ARRAY' AND json_array_length(p) > 0)) THEN 'no_properties'
    END AS reason
  FROM feed_messages
)"""

QUARANTINE_FEED_MESSAGES = f"""WITH {_REASONS}
SELECT msg_seq, arrived_at, reason FROM classified WHERE reason IS NOT NULL"""

FEED_PARTITION_HEALTH = f"""WITH {_REASONS},
firsts AS (SELECT body, arg_min(msg_seq, (arrived_at, msg_seq)) AS first_seq
           FROM feed_messages WHERE body IS NOT NULL GROUP BY body)
SELECT c.partition_no, count(*) AS messages,
       count(*) FILTER (WHERE c.body IS NOT NULL AND c.msg_seq <> f.first_seq) AS redelivered,
       count(*) FILTER (WHERE c.reason IS NOT NULL) AS quarantined,
       min(c.arrived_at) AS first_arrival, max(c.arrived_at) AS last_arrival
FROM classified c LEFT JOIN firsts f ON f.body = c.body
GROUP BY c.partition_no"""
