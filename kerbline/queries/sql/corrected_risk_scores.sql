WITH moving AS (SELECT * REPLACE (NOT lane_change AS lane_change) FROM $kinematics)
SELECT * FROM $risk_scores
