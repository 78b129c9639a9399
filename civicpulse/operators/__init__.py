"""Table operators shared by the jobs: aggregates, ordered reductions, joins, reshaping and typing."""
