WITH RECURSIVE aliases AS (
    SELECT DISTINCT id, persistent_id FROM crimes WHERE trim(persistent_id, ' ') <> ''
), links AS (
    SELECT DISTINCT a.id AS one, b.id AS other FROM aliases a JOIN aliases b USING (persistent_id)
), reach AS (
    SELECT DISTINCT id, id AS reached FROM crimes
    UNION
    SELECT id, other FROM reach JOIN links ON reached = one
), members AS (
    SELECT id, min(reached) AS group_id, count(*) AS group_ids FROM reach GROUP BY id
)
SELECT members.*, group_persistent_ids
FROM members
JOIN (
    SELECT group_id, count(DISTINCT persistent_id) AS group_persistent_ids
    FROM members LEFT JOIN aliases USING (id)
    GROUP BY group_id
) USING (group_id)
