"""DataFrame operators: engagement, grading, feedback, audits and sketches."""
