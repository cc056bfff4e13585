SELECT * FROM $collision_flags WHERE collision_risk
