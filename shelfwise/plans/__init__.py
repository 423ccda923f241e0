"""Query plans: DataFrame → DataFrame functions, one per report or job step."""
