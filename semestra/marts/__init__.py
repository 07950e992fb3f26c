"""The two data marts, with one row per student and course, and the jobs that maintain them."""
