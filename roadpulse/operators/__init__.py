"""Reusable DataFrame operators: distinct accidents, study periods, top-k and
zero-filled totals, clearance episodes, update chains and sketches."""
