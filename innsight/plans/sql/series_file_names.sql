-- File-safe names of the series labels, flagging collisions within a kind.
WITH labels AS (
  SELECT DISTINCT 'channel_type' AS kind, name AS label FROM channel_type WHERE name IS NOT NULL
  UNION SELECT DISTINCT 'source', name FROM traffic_source WHERE name IS NOT NULL
  UNION SELECT DISTINCT 'domain', domain FROM top_ref_domain WHERE domain IS NOT NULL
),
named AS (SELECT kind, label, regexp_replace(label, '[^\pL\pN_.\-]', '_', 'g') AS safe_name FROM labels)
SELECT kind, label, safe_name, COUNT(*) OVER (PARTITION BY kind, safe_name) > 1 AS collides FROM named
