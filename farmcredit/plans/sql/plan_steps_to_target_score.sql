-- Each low-scoring farmer's plan, grown one best action at a time.
WITH RECURSIVE plans AS (
    SELECT farmer_id, synthetic_agri_cibil AS start_score, synthetic_agri_cibil AS final_score, []::BIGINT[] AS taken,
        list(measure_value ORDER BY weight DESC) AS levels,
        list(struct_pack(measure_name, weight, minimum, span := maximum - minimum) ORDER BY weight DESC) AS scales
    FROM gold_farms
    JOIN farm_measures USING (record_no, farmer_id)
    WHERE synthetic_agri_cibil < 650
    GROUP BY farmer_id, synthetic_agri_cibil
    UNION ALL
    SELECT farmer_id, start_score, score, list_append(taken, action_id), raised, scales
    FROM (
        SELECT *, round(list_sum(list_transform(scales, lambda scale, place:
            scale.weight * if(scale.span = 0, 0.5, least(greatest((raised[place] - scale.minimum) / scale.span, 0), 1))
        )), 9) AS raw_score
        FROM (
            SELECT *, list_transform(levels, lambda level, place:
                level + if(scales[place].measure_name = measure_name, amount, 0)
            ) AS raised
            FROM plans, farm_actions
            WHERE final_score < 650 AND len(list_filter(taken, lambda id: id = action_id)) < max_uses
        )
    )
    JOIN (SELECT score, min(from_raw_score) AS needed FROM frozen_scores GROUP BY score) ON raw_score >= needed
    QUALIFY row_number() OVER (PARTITION BY farmer_id ORDER BY score DESC, action_id) = 1 AND score > final_score
)
SELECT farmer_id, start_score, final_score, len(taken)::INT AS step_count,
    coalesce(array_to_string(taken, ','), '') AS action_ids, final_score >= 650 AS reached
FROM plans
QUALIFY step_count = max(step_count) OVER (PARTITION BY farmer_id)
