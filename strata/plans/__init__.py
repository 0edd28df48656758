"""Layer plans: silver transforms, gold star, reports, quality checks, jobs and named queries."""
