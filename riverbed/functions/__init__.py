"""Column expressions shared by the jobs: no DataFrame is touched here."""
