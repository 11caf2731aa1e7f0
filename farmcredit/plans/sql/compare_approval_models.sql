-- Valid applications by their tiers under the forest in service and under the candidate.
SELECT application.tier AS current_tier, candidate.tier AS candidate_tier, count(*) AS applications,
    count(DISTINCT applicant_id) AS applicants, sum(loan_amount)::BIGINT AS total_amount,
    avg(application.p_approved) AS mean_current_p, avg(candidate.p_approved) AS mean_candidate_p
FROM assessed_applications AS application
JOIN approval_probabilities AS candidate USING (origin, form_id)
WHERE model_name = 'approval_candidate'
GROUP BY ALL
