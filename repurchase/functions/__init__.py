"""Column expressions shared by the jobs: key cleaning, calendar arithmetic,
gap features and key hashing. All are built-in Spark expressions."""
