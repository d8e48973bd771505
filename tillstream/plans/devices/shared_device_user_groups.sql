WITH RECURSIVE links AS (
    SELECT DISTINCT common.mid, common.uid FROM start_log WHERE common.mid <> '' AND common.uid <> ''
),
shared AS (FROM links QUALIFY count(*) OVER (PARTITION BY mid) <= 20),
reach (uid, other) AS (
    SELECT uid, uid FROM links
    UNION
    SELECT r.uid, b.uid FROM reach r JOIN shared a ON a.uid = r.other JOIN shared b ON b.mid = a.mid
)
SELECT uid, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY uid
