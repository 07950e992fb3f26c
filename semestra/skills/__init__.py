"""The staff skill graph: employee knowledge, derived competencies and position eligibility."""
