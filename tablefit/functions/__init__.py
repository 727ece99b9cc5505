"""Column expressions: numbers, formats, dates and seeded hashes. None of them starts a job."""
