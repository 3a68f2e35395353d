-- The catalog texts within one edit of an unresolved label. Two texts are that close when they
-- agree before some position and from just after it, counted from their ends.
-- uses: resolve_sample_events, sample_roster
WITH probes AS (
    SELECT DISTINCT delivery_id, sample_id, unnest(['VCSS', 'WEI']) AS protocol,
        translate(unnest([derived_event, sample_id]),
            'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS a
    FROM resolve_sample_events JOIN sample_roster USING (delivery_id, sample_id)
    WHERE event_name = 'TBD'
), entries AS (
    SELECT *, translate(candidate, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS b
    FROM (SELECT 'VCSS' AS protocol, event_name AS candidate FROM upland_events
          UNION SELECT 'WEI', chem FROM wetland_soil)
), near AS MATERIALIZED (
    -- levenshtein counts bytes, and a character has up to four.
    SELECT *, greatest(length(a), length(b)) AS longer
    FROM probes JOIN entries USING (protocol)
    WHERE abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4
)
SELECT delivery_id, sample_id, protocol, candidate, (a <> b)::INT AS distance
FROM near
WHERE a = b OR list_bool_or(list_transform(range(longer), lambda i:
    left(a, i) = left(b, i) AND right(a, longer - i - 1) = right(b, longer - i - 1)))
