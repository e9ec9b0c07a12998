WITH RECURSIVE sightings AS MATERIALIZED (
    SELECT DISTINCT app_id, {{normalized game_name}} AS Name
    FROM (
        SELECT app_id, game_name FROM games_raw UNION ALL SELECT app_id, game_name FROM games_next
    )
    WHERE app_id IS NOT NULL AND Name != ''
), links AS MATERIALIZED (
    SELECT DISTINCT a.app_id AS here, b.app_id AS there
    FROM sightings AS a JOIN sightings AS b ON a.Name = b.Name AND a.app_id != b.app_id
), reached AS (
    SELECT app_id, app_id AS other FROM sightings
    UNION
    SELECT app_id, there FROM reached JOIN links ON here = other
), clusters AS MATERIALIZED (
    SELECT app_id, min(other) AS cluster_id FROM reached GROUP BY app_id
), sizes AS (
    SELECT cluster_id, count(DISTINCT app_id) AS cluster_apps, count(DISTINCT Name) AS cluster_names
    FROM clusters JOIN sightings USING (app_id)
    GROUP BY cluster_id
)
SELECT app_id, cluster_id, cluster_apps, cluster_names FROM clusters JOIN sizes USING (cluster_id)
