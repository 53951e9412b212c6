"""End-to-end batch jobs that read inputs and save tables or files."""
