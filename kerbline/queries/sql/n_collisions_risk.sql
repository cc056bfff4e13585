SELECT count(*) AS n_collisions_risk FROM $collision_risk
