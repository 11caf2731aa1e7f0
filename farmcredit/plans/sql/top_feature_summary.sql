-- Each stored model's five most important features, as a list and as numbered lines.
WITH lines AS (
    SELECT model_name, importance_rank, feature,
        array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(feature, '_')], ' ') AS title,
        printf('%d. %s: %.3f', importance_rank, title, importance) AS line
    FROM stored_feature_importances
    WHERE importance_rank <= 5
)
SELECT model_name, coalesce(string_agg(feature, ',' ORDER BY importance_rank), '') AS top_features,
    coalesce(string_agg(line, chr(10) ORDER BY importance_rank), 'Feature importance not available') AS feature_text
FROM (SELECT DISTINCT model_name FROM forest_nodes)
LEFT JOIN lines USING (model_name)
GROUP BY model_name
