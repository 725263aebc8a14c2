WITH parsed AS (
    SELECT update_id, fetched_at, if(json_valid(payload), payload, '{}')::JSON AS record
    FROM region_updates
)
SELECT update_id, fetched_at,
       record ->> 'region_id' AS region_id, record ->> 'provider' AS provider,
       record ->> 'geographic_zone' AS geographic_zone, record ->> 'timezone' AS timezone,
       record ->> 'status' AS status
FROM parsed
WHERE region_id IS NOT NULL AND status IN ('active', 'retired')
