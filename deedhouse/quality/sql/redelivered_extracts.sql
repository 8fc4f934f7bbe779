WITH named AS (
    SELECT *, substr(file_name, 9, 4)::INTEGER AS extract_year,
           regexp_extract(file_name, '_dep([0-9A-Z]+)', 1) AS extract_departement
    FROM landing_deliveries
    WHERE regexp_full_match(file_name, 'extract_[0-9]{4}_dep[0-9A-Z]{2,3}\.csv(\.gz)?')
), timed AS (
    SELECT *, delivered_at > (
        SELECT max(logged_at) FROM load_ledger l
        WHERE load_status = 'loaded' AND l.extract_year = named.extract_year AND code_departement = extract_departement
    ) AS later
    FROM named
), files AS (
    SELECT extract_year, extract_departement, file_name, count(*) AS deliveries, count(*) FILTER (later) AS since_load,
           count(later) > 0 AS loaded,
           last(size_bytes ORDER BY delivered_at, delivery_id) AS size_now,
           last(checksum ORDER BY delivered_at, delivery_id) AS checksum_now,
           last(size_bytes ORDER BY delivered_at, delivery_id) FILTER (NOT later) AS size_then,
           last(checksum ORDER BY delivered_at, delivery_id) FILTER (NOT later) AS checksum_then
    FROM timed
    GROUP BY ALL
)
SELECT extract_year, extract_departement, file_name, deliveries, since_load,
       CASE WHEN NOT loaded THEN 'unloaded'
            WHEN since_load = deliveries THEN 'added'
            WHEN size_now <> size_then OR checksum_now <> checksum_then THEN 'corrected'
            WHEN since_load = 0 OR checksum_now = checksum_then THEN 'unchanged'
            ELSE 'unverified' END AS state
FROM files
