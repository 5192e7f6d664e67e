-- Claims linked through shared VINs (any chain): reachability from each claim
-- over the claim-VIN graph; the cluster is the set of claims reached.
WITH RECURSIVE edges AS (
    SELECT DISTINCT v.ClaimID, v.VIN
    FROM vehicles v JOIN claims c ON v.ClaimID = c.ClaimID
    WHERE v.VIN IS NOT NULL AND v.VIN <> 'UNKNOWN'
), adj(a, b) AS (
    SELECT 'c' || ClaimID, 'v' || VIN FROM edges
    UNION ALL
    SELECT 'v' || VIN, 'c' || ClaimID FROM edges
), reach(src, node) AS (
    SELECT DISTINCT 'c' || ClaimID, 'c' || ClaimID FROM edges
    UNION
    SELECT r.src, a.b FROM reach r JOIN adj a ON r.node = a.a
)
SELECT CAST(substr(src, 2) AS BIGINT) AS ClaimID,
       min(TRY_CAST(substr(node, 2) AS BIGINT)) FILTER (WHERE node LIKE 'c%') AS ClusterID,
       count(*) FILTER (WHERE node LIKE 'c%') AS ClusterSize
FROM reach
GROUP BY src
